"""The long-term archive of raw rows, stored as plain Parquet partitioned by event date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tillwatch.functions.measures import fraud_count, sum_amounts, row_count
from tillwatch.operators.merge import get_new_rows
from tillwatch.schemas import RAW
from tillwatch.sources.tables import AppendTable, LandingTable
from tillwatch.sources.versions import VersionLog
from tillwatch.warehouse import EVENT_DATE_LAYOUT


def aggregate_by_event_date(raw: DataFrame) -> DataFrame:
    """Compute row counts, total amount and timestamp range for each event date."""
    return raw.groupBy(to_date("timestamp").alias("event_date")).agg(
        row_count().alias("row_count"),
        fraud_count().alias("fraud_rows"),
        sum_amounts().alias("total_amount"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("created_at").alias("last_created_at"),
    )


class Archive:
    """An append-only archive. Late rows add files to their date partition; files are never rewritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = AppendTable(
            spark, folder, EVENT_DATE_LAYOUT, schema=RAW, key="source_id"
        )
        self._progress = VersionLog(spark, f"{folder}/_progress")

    def add(self, raw: DataFrame) -> int:
        """Append the rows that aren't archived yet and return their count.

        Raw rows are immutable, so only the input's date partitions are scanned for existing rows.
        """
        if not self._table.exists():
            return self._table.append(raw)
        partitions = raw.agg(EVENT_DATE_LAYOUT.partition_names()).first()[0]
        return self._table.append(
            get_new_rows(raw, self._table.read(partitions), self._table.key)
        )

    def catch_up(self, raw: LandingTable) -> int:
        """Incrementally archive rows added to a raw table since the last call, skipping older files."""
        checkpoint = self._progress.read()
        version = raw.version
        added_count = self.add(raw.changed_since(checkpoint.get(raw.path, 0)))
        self._progress.publish(checkpoint | {raw.path: version})
        return added_count

    def read(
        self, start_date: date | None = None, end_date: date = date.max
    ) -> DataFrame:
        """Read only the partitions in an inclusive date range, or all rows if ``start_date`` is None."""
        if start_date is None:
            return self._table.read()
        return self._table.read(
            day
            for day in self._table.partitions()
            if str(start_date) <= day <= str(end_date)
        )

    def manifest(self) -> DataFrame:
        """Summarize the archived rows by event date."""
        return aggregate_by_event_date(self._table.read())
