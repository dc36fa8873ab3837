"""Data skew handling: detect hot keys and salt them across multiple tasks.

Sampling only affects partitioning. It never changes results or drops rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.functions import get_unique_column_name
from tillwatch.session import clone_session

# Session config key and default for the minimum row count that justifies a separate task.
MIN_SLICE_ROWS_CONF = "spark.tillwatch.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

# Session config key and default for the maximum number of rows a task should hold in memory.
MAX_TASK_ROWS_CONF = "spark.tillwatch.maxTaskRows"
_DEFAULT_MAX_TASK_ROWS = 500_000

# Spark config keys for the shuffle partition count and the minimum partition count of a large scan.
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"

SAMPLES_PER_SLICE = 16

# Slices are hash-partitioned, so the load is balanced only if there are many more slices than tasks.
SLICES_PER_TASK = 4
_FEWEST_SLICES, MOST_SLICES = 256, 50_000

# Above this many rows per slice, increase the slice count rather than the slice size.
_FULL_SLICE_ROWS = 25_000

# For tables of up to this many slices, the overhead of splitting outweighs the benefit.
_UNDIVIDED_SLICES = 5

LANE = "_lane"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_TASKS))


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))


def estimate_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate a partition count for ``num_rows`` rows where AQE doesn't apply: caches and streaming state."""
    return min(num_rows // _min_slice_rows(spark) + 1, get_shuffle_partitions(spark))


def _required_task_count(spark: SparkSession, rows_in_memory: int) -> int:
    return math.ceil(
        rows_in_memory
        / int(spark.conf.get(MAX_TASK_ROWS_CONF, str(_DEFAULT_MAX_TASK_ROWS)))
    )


def repartition_by_row_limit(
    df: DataFrame, rows_in_memory: int, *key: str
) -> DataFrame:
    """Repartition ``df`` by ``key`` for an operation that buffers ``rows_in_memory`` rows across all tasks.

    Spark sizes tasks by shuffle bytes and never exceeds the session's shuffle partition count.
    This scales the partition count with the row count instead, keeping task size bounded.
    """
    spark = df.sparkSession
    num_tasks = _required_task_count(spark, rows_in_memory)
    if num_tasks <= 1:
        return df.repartition(*key)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *key)


def session_with_task_row_limit(
    spark: SparkSession, rows_in_memory: int
) -> SparkSession:
    """Return a session with enough scan and shuffle partitions for ``rows_in_memory``, reusing ``spark`` if possible.

    Unlike :func:`repartition_by_row_limit`, this leaves query plans unchanged, so hot keys are still reduced map-side.
    """
    num_tasks = _required_task_count(spark, rows_in_memory)
    current_conf = {
        _SHUFFLE_TASKS: get_shuffle_partitions(spark),
        _SCAN_TASKS: int(
            spark.conf.get(_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
        ),
    }
    conf_overrides = {
        name: str(num_tasks)
        for name, count in current_conf.items()
        if count < num_tasks
    }
    return clone_session(spark, conf_overrides) if conf_overrides else spark


def is_large(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` is large enough to justify an extra pass that reduces shuffle cost."""
    return num_rows > _UNDIVIDED_SLICES * _min_slice_rows(spark)


def sample_for_slicing(df: DataFrame, num_rows: int | None = None) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if the table is too small to split.

    A slice is about a quarter of an average shuffle partition or less, and there are at most ``MOST_SLICES``.
    This bounds the sample, and everything derived from it, regardless of input size.
    Pass ``num_rows`` if the row count is already known.
    """
    spark = df.sparkSession
    num_rows = df.count() if num_rows is None else num_rows
    target_slices = max(
        SLICES_PER_TASK * get_shuffle_partitions(spark),
        _FEWEST_SLICES,
        num_rows // _FULL_SLICE_ROWS,
    )
    num_slices = min(target_slices, MOST_SLICES)
    rows_per_slice = max(
        num_rows / num_slices, _min_slice_rows(spark), SAMPLES_PER_SLICE
    )
    if num_rows <= _UNDIVIDED_SLICES * rows_per_slice:
        return None
    return df.sample(SAMPLES_PER_SLICE / rows_per_slice, seed=0)


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of a key column, each with more rows than fit in one slice.

    ``lanes`` holds each hot key's hash and its number of salt buckets, or is None if there are no hot keys.
    It has fewer rows than there are slices, so it can always be broadcast.
    """

    key: str
    lanes: DataFrame | None = None

    @classmethod
    def find(cls, df: DataFrame, key: str, num_rows: int | None = None) -> "HotKeys":
        """Detect hot keys from a sample of ``df``."""
        sample_df = sample_for_slicing(df, num_rows)
        if sample_df is None:
            return cls(key)
        hot_keys_df = (
            sample_df.groupBy(xxhash64(key).alias("hash"))
            .count()
            .filter(col("count") > SAMPLES_PER_SLICE)
        )
        salt_counts = hot_keys_df.select(
            "hash", ceil(col("count") / SAMPLES_PER_SLICE).cast("int")
        ).toArrow()
        return cls(
            key,
            df.sparkSession.createDataFrame(salt_counts) if len(salt_counts) else None,
        )

    def __bool__(self) -> bool:
        return self.lanes is not None

    def _with_lanes(
        self, df: DataFrame, salt_count_col: str, how: str = "left"
    ) -> DataFrame:
        hash_col = get_unique_column_name(df, "key_hash")
        salt_counts_df = broadcast(self.lanes.toDF(hash_col, salt_count_col))
        return df.join(salt_counts_df, xxhash64(self.key) == col(hash_col), how).drop(
            hash_col
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        return self._with_lanes(df, LANE, "left_anti"), self._with_lanes(
            df, LANE, "left_semi"
        )

    def spread(self, df: DataFrame, spread_by: str, salt_col: str = LANE) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing the ``spread_by`` column."""
        if not self:
            return df.withColumn(salt_col, lit(0))
        salt = pmod(xxhash64(spread_by), coalesce(salt_col, lit(1))).cast("int")
        return self._with_lanes(df, salt_col).withColumn(salt_col, salt)

    def replicate(self, lookup_df: DataFrame, salt_col: str = LANE) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        if not self:
            return lookup_df.withColumn(salt_col, lit(0))
        salt_values = explode(sequence(lit(0), coalesce(salt_col, lit(1)) - 1))
        return self._with_lanes(lookup_df, salt_col).withColumn(salt_col, salt_values)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join on the shared columns, which must include the key, salting hot keys across tasks."""
        join_keys = [column for column in lookup_df.columns if column in df.columns]
        if not self:
            return df.join(lookup_df, join_keys, how)
        salt_col = get_unique_column_name(df, "lane")
        salted_df = self.spread(df, spread_by, salt_col).join(
            self.replicate(lookup_df, salt_col), [*join_keys, salt_col], how
        )
        return salted_df.drop(salt_col)
