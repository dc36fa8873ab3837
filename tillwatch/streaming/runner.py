"""Utilities for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.measures import row_count
from tillwatch.functions.times import utc_now
from tillwatch.operators.skew import estimate_partition_count
from tillwatch.session import clone_session
from tillwatch.sources import files
from tillwatch.sources.documents import parse_json_lines
from tillwatch.sources.inputs import split_by_arrival_time
from tillwatch.sources.scratch import allocate_scratch_folder

# By default, Spark skips files over a week older than the newest file. Moved or restored files keep their
# modification time, so they could be missed.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream files from a folder with an explicit schema, regardless of file age.

    JSON input adds a ``corrupt_line`` column. ``state_partitions`` only applies to a job's first run;
    after that, the partition count is fixed by the checkpoint.
    """
    if state_partitions:
        spark = clone_session(
            spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
        )
    reader = spark.readStream.options(**_NO_FILE_AGE_LIMIT_OPTIONS)
    if file_format == "json":
        return parse_json_lines(reader.text(folder), schema)
    return reader.schema(schema).load(folder, file_format).select(*schema.names)


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries with a given checkpoint location and trigger.

    An ``interval`` such as '30 seconds' keeps the query running on a processing-time trigger. Without one,
    the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def each_numbered_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The last batch is redelivered after a failure."""
        return self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(handler)
        )

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch. The handler must be idempotent without relying on a batch ID."""
        return self.each_numbered_batch(
            stream_df, lambda batch_df, _: handler(batch_df), output_mode
        )

    def append_files(self, stream_df: DataFrame, folder: str) -> StreamingQuery:
        """Append the stream to a Parquet folder with exactly-once semantics."""
        return self._start(
            stream_df.writeStream.format("parquet").option("path", folder)
        )

    def batch_time(self, spark: SparkSession, batch_id: int) -> datetime:
        """Return the timestamp of a batch's first attempt, persisted so that retries get the same value."""
        path = f"{self.checkpoint}/batch_times/{batch_id}"
        if not files.exists(spark, path):
            files.create_text(spark, path, utc_now().isoformat())
        return datetime.fromisoformat(files.read_text(spark, path))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


StreamJob = Callable[[DataFrame, StreamRun], StreamingQuery]


def replay_batches(
    batch_jobs: Iterable[tuple[DataFrame, StreamJob]],
    state_partitions: int | None = None,
) -> None:
    """Append each batch to a shared input folder and run its job until the batch is processed.

    The jobs share a checkpoint, so each resumes where the previous one stopped, as scheduled runs would.
    """
    folder = None
    for batch_df, job in batch_jobs:
        folder = folder or allocate_scratch_folder(batch_df.sparkSession, "replay")
        batch_df.write.options(**files.compression_options()).parquet(
            f"{folder}/inbox", "append"
        )
        stream_df = read_file_stream(
            batch_df.sparkSession,
            f"{folder}/inbox",
            batch_df.schema,
            "parquet",
            state_partitions,
        )
        job(stream_df, StreamRun(f"{folder}/checkpoint")).awaitTermination()


def replay(
    table: DataFrame, arrival_col: str, job: StreamJob, num_batches: int = 3
) -> None:
    """Replay a stored table through a streaming job in roughly equal batches, ordered by arrival time."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    num_rows, bounds = table.agg(
        row_count(), percentile_approx(arrival_col, quantiles)
    ).first()
    batch_jobs = (
        (batch_df, job)
        for batch_df in split_by_arrival_time(table, arrival_col, bounds or [])
    )
    replay_batches(batch_jobs, estimate_partition_count(table.sparkSession, num_rows))
