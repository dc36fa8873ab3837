"""Test helpers for measuring a job's shuffle size and rows per task."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from tests.builders import make_raw_row
from tillwatch.operators.skew import MAX_TASK_ROWS_CONF
from tillwatch.session import clone_session

_ROWS, _NOISE_BYTES = 200, 4_000


def generate_large_rows(prefix: str) -> list[dict]:
    """Generate synthetic raw rows whose long, random merchant names dominate the shuffle size."""
    rng = random.Random(prefix)
    return [
        make_raw_row(f"{prefix}{n}", merchant_name=rng.randbytes(_NOISE_BYTES).hex())
        for n in range(_ROWS)
    ]


def get_min_compressed_bytes() -> int:
    """Return the minimum compressed size, in bytes, of the rows from :func:`generate_large_rows`."""
    return _ROWS * _NOISE_BYTES


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle bytes its tasks wrote."""
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = executor_source.metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    job()
    return counter.getCount() - bytes_before


def make_session_with_task_rows(
    spark: SparkSession, max_task_rows: int
) -> SparkSession:
    """Clone the session with a per-task row limit, disabling AQE coalescing so small partitions aren't merged."""
    settings = {
        MAX_TASK_ROWS_CONF: str(max_task_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


def get_max_rows_per_file(df: DataFrame) -> int:
    """Return the largest row count among a table's files, as a measure of the most rows one task wrote."""
    return max(row["count"] for row in df.groupBy(input_file_name()).count().collect())
