"""The input tables in a data directory, each read with its declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions.times import timestamp_literal


@dataclass(frozen=True)
class Inputs:
    """Reads a data directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    @property
    def raw(self) -> DataFrame:
        """The landing table: one row per loaded document."""
        return self._read("transactions_raw", schemas.RAW)

    @property
    def documents(self) -> DataFrame:
        """An extract of the document store. Rows with the same ``_id`` are duplicates."""
        return self._read("transaction_docs", schemas.STORED_DOCUMENT)

    @property
    def export_lines(self) -> DataFrame:
        """An export of the document store, one line of JSON per row."""
        return self._read("document_export", schemas.EXPORT_LINE)

    @property
    def submissions(self) -> DataFrame:
        """Logged API requests to create a transaction."""
        return self._read("api_submissions", schemas.SUBMISSION)

    @property
    def transfers(self) -> DataFrame:
        """Money transfers between users."""
        return self._read("user_transfers", schemas.TRANSFER)

    @property
    def check_rules(self) -> DataFrame:
        """Data quality check definitions."""
        return self._read("check_rules", schemas.CHECK_RULE)

    @property
    def check_results(self) -> DataFrame:
        """Data quality check results from previous runs."""
        return self._read("check_results", schemas.CHECK_RESULT)


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, run_times: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows by arrival time into one incremental batch per run, plus a final batch of the remaining rows."""
    batches = []
    for run_time in run_times:
        has_arrived = col(arrival_column) < timestamp_literal(run_time)
        batches.append(df.filter(has_arrived))
        df = df.filter(~has_arrived | col(arrival_column).isNull())
    return [*batches, df]
