"""Read a directory of exported JSON Lines files, quarantining corrupt records instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.functions.json_text import is_json_object
from tillwatch.schemas import DOCUMENT
from tillwatch.sources.documents import parse_export_lines, read_export_lines
from tillwatch.sources.tables import PublishedTable


def read_export(folder: str, quarantine: PublishedTable) -> DataFrame:
    """Return one row per non-blank line, and overwrite ``quarantine`` with the corrupt lines."""
    lines = read_export_lines(quarantine.spark, folder)
    parsed = parse_export_lines(lines.withColumn("file", col("_metadata.file_path")))
    quarantine.replace(parsed.filter(~is_json_object("line")).select("file", "line"))
    return parsed.select(*DOCUMENT.names, "corrupt_line")
