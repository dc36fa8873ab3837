"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and outlives lost executors, as a checkpoint does. Unlike one, it
can be read column by column, and the planner knows its true size.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import row_count
from tillwatch.session import is_local
from tillwatch.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession, name_prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillwatch-{app_id}/{name_prefix}-{uuid4().hex}"


class ScratchTable:
    """A DataFrame computed once and written to a new scratch directory.

    ``rows`` reads the data back. The row count (``size``) and the metrics in ``measured`` are collected
    during the write. When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, df: DataFrame, name_prefix: str, **measures: Column):
        self._spark = df.sparkSession
        self._path = allocate_scratch_folder(self._spark, name_prefix)
        observation = Observation()
        observed_df = df.observe(
            observation, *alias_columns({"size": row_count(), **measures})
        )
        observed_df.write.options(**files.compression_options()).parquet(self._path)
        self.measured = observation.get
        self.size: int = self.measured["size"]
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this table's scratch directory."""
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, name_prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so a job can reuse it without recomputing it."""
    return ScratchTable(df, name_prefix).rows
