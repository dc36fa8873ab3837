"""Reading and writing nested transaction documents."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, from_json, when
from pyspark.sql.types import StructType

from tillwatch.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    quote_numbers,
)
from tillwatch.functions.measures import row_count
from tillwatch.functions.times import parse_iso_time
from tillwatch.schemas import DOCUMENT, STORED_DOCUMENT, STRING, TIME, struct_of
from tillwatch.sources import files

# Spark's default JSON timestamp format truncates to milliseconds.
LOSSLESS_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WriteMetrics:
    """Counts of the documents passed to a write and of those read back from its output files."""

    offered: int
    written: int


def read_documents(
    spark: SparkSession,
    path: str | list[str] | None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read documents from files or any installed connector. Missing fields are null.

    JSON is parsed with :func:`parse_json_lines`, which adds a ``corrupt_line`` column.
    """
    if source_format == "json":
        return parse_json_lines(
            spark.read.options(**options).text(path), STORED_DOCUMENT
        )
    reader = spark.read.schema(STORED_DOCUMENT).format(source_format).options(**options)
    return reader.load(path)


def write_documents(
    documents_df: DataFrame, folder: str, file_format: str = "json"
) -> WriteMetrics:
    """Append all rows, including duplicates, to a directory of JSON Lines, Parquet or ORC files."""
    spark = documents_df.sparkSession
    existing_names = set(files.list_entry_names(spark, folder))
    observation = Observation()
    writer = documents_df.observe(observation, row_count().alias("rows")).write.format(
        file_format
    )
    writer.options(**LOSSLESS_JSON, **files.unique_attempt_options()).mode(
        "append"
    ).save(folder)
    new_files = [
        f"{folder}/{name}"
        for name in files.list_entry_names(spark, folder)
        if name.startswith("part-") and name not in existing_names
    ]
    written_count = (
        read_documents(spark, new_files, file_format).count() if new_files else 0
    )
    return WriteMetrics(observation.get["rows"], written_count)


def write_export_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files to a new directory, partitioned by export date."""
    lines_df.select("line", "export_date").write.partitionBy("export_date").text(folder)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's text files into a ``line`` column."""
    return spark.read.text(folder, lineSep="\n").withColumnRenamed("value", "line")


def parse_json_lines(text_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse text file lines with :func:`parse_export_lines`, accepting "NaN" and "Infinity" as numbers."""
    options = STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": "true"}
    return parse_export_lines(
        text_df.select(col("value").alias("line")), schema, options
    ).drop("line")


def parse_export_lines(
    lines_df: DataFrame,
    schema: StructType = DOCUMENT,
    options: Mapping[str, str] = STRICT_JSON_OPTIONS,
) -> DataFrame:
    """Drop blank lines and parse the rest, adding the document's fields and ``corrupt_line``.

    A line that is not a single JSON object is preserved in ``corrupt_line``. In any other line, a
    type mismatch or an unparseable timestamp sets only that field to null.
    """
    timestamp_fields = {
        field.name: STRING for field in schema if field.dataType == TIME
    }
    document = from_json(
        quote_numbers("line", schema), struct_of(schema, **timestamp_fields), options
    )
    fields = {name: col("_document")[name] for name in schema.names}
    fields |= {name: parse_iso_time(fields[name]) for name in timestamp_fields}
    fields["corrupt_line"] = when(col("_document").isNull(), col("line"))
    return (
        lines_df.filter(col("line").rlike(r"(?U)\S"))
        .withColumn("_document", when(is_json_object("line"), document))
        .withColumns(fields)
        .drop("_document")
    )
