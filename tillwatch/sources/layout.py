"""Physical layout of Parquet tables. Partitioning, sorting and bloom filters take the place of indexes."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from tillwatch.functions.measures import row_count
from tillwatch.operators.skew import is_large
from tillwatch.sources import files
from tillwatch.sources.literals import create_empty_df

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition name used for an unpartitioned table.
WHOLE_TABLE = ""

# A large write skips the shuffle if its files average at least this many rows.
MIN_FILE_ROWS = 2_500


@dataclass(frozen=True)
class Layout:
    """A table layout with one directory per ``partition`` value and each file sorted by ``sort_by``.

    ``derived_from`` is the SQL expression for a partition key that is not a column of the table.
    Partitions are dates or buckets, so there are few enough to list; their names are strings.

    A write first rebalances rows by partition, which yields few files per partition while still
    splitting large partitions across tasks. Disable ``regroups`` if the input is already distributed that way.
    """

    partition: str | None = None
    derived_from: str | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()
    regroups: bool = True

    @classmethod
    def bucketed(cls, key: str, num_buckets: int) -> "Layout":
        """Create a layout that is hash-bucketed and sorted by ``key``."""
        return cls(
            f"{key}_bucket", f"pmod(xxhash64({key}), {num_buckets})", sort_by=(key,)
        )

    def _partition_value(self) -> Column:
        return expr(self.derived_from or self.partition)

    def name(self) -> Column:
        """Return an expression for each row's partition name."""
        if not self.partition:
            return lit(WHOLE_TABLE)
        return coalesce(self._partition_value().cast("string"), lit(_NULL_PARTITION))

    def partition_names(self) -> Column:
        """Return an aggregate expression that collects the distinct partition names."""
        return collect_set(self.name())

    def partition_folders(self, spark: SparkSession, path: str) -> dict[str, str]:
        """Map each partition written under ``path`` to its directory name."""
        prefix = f"{self.partition}="
        names = [
            name
            for name in files.list_entry_names(spark, path)
            if name.startswith(prefix)
        ]
        return {unquote(name.removeprefix(prefix)): name for name in names}

    def needs_regrouping(self, df: DataFrame) -> bool:
        """Return whether to rebalance ``df``: it is small, or would produce small files without a shuffle."""
        if not (self.partition and self.regroups):
            return False
        rows_per_file_df = df.groupBy(
            spark_partition_id(), self._partition_value()
        ).count()
        num_rows, num_files = rows_per_file_df.agg(F.sum("count"), row_count()).first()
        return (
            not is_large(df.sparkSession, num_rows or 0)
            or num_rows < num_files * MIN_FILE_ROWS
        )

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition, for combining with rows that are written without a shuffle."""
        return (
            df.withColumn("_partition", self.name())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def write(self, df: DataFrame, path: str) -> int:
        """Append ``df`` to ``path`` and return the number of rows written."""
        partition_columns = [self.partition] if self.partition else []
        if partition_columns:
            df = df.withColumn(self.partition, self._partition_value())
        if partition_columns and self.regroups:
            df = df.hint("rebalance", self.partition)
        observation = Observation()
        df = df.observe(observation, row_count().alias("rows"))
        if partition_columns or self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        df.write.partitionBy(*partition_columns).options(
            **self._write_options()
        ).parquet(path, "append")
        return observation.get["rows"]

    def _write_options(self) -> dict[str, object]:
        return {
            **files.unique_attempt_options(),
            **files.compression_options(),
            "parquet.bloom.filter.adaptive.enabled": True,
            **{
                f"parquet.bloom.filter.enabled#{column}": True
                for column in self.bloom_filters
            },
        }


def read_folders(
    spark: SparkSession, base_path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read only the given directories under ``base_path``. Columns missing from a file are null."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", base_path)
    return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
        *schema.names
    )


def build_read_folders_sql(
    base_path: str, folders: Sequence[str], schema: StructType
) -> str:
    """Build a Spark SQL query that reads the given directories under ``base_path``, like :func:`read_folders`."""
    values = {field.name: f"`{field.name}`" if folders else "NULL" for field in schema}
    columns = ", ".join(
        f"CAST({values[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
    )
    if not folders:
        return f"SELECT {columns} LIMIT 0"
    return f"SELECT {columns} FROM parquet.`{base_path}/{{{','.join(folders)}}}` WITH (basePath = {base_path!r})"
