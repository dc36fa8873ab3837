"""File utilities for any storage supported by Hadoop's FileSystem API."""

import secrets
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Directories that this process has allocated for its own writes. Nothing else is ever deleted.
_own_folders: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the sizes in bytes of the Spark part files directly under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        file.getLen()
        for file in fs.listStatus(hadoop_path)
        if file.getPath().getName().startswith("part-")
    ]


def allocate_folder(prefix: str) -> str:
    """Return a unique path starting with ``prefix``, and register it so that this run may delete it."""
    folder = f"{prefix}w{uuid4().hex}"
    _own_folders.add(folder)
    return folder


def list_owned_folders(parent: str) -> list[str]:
    """Return the directories from :func:`allocate_folder` that are under ``parent`` and haven't been deleted."""
    return sorted(
        folder for folder in _own_folders.copy() if folder.startswith(f"{parent}/")
    )


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory from :func:`allocate_folder`, or one of its immediate subdirectories."""
    if not {folder, folder.rpartition("/")[0]} & _own_folders:
        raise PermissionError(f"{folder} was not made by this run")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    _own_folders.discard(folder)


def write_parquet_if_absent(df: DataFrame, folder: str) -> None:
    """Atomically create a Parquet directory. If it already exists, nothing is written."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
    if fs.exists(hadoop_path):
        # Consume the rows anyway, as a streaming query only stores state for the rows that are read.
        df.write.format("noop").mode("append").save()
        return
    staging_path = f"{folder.rpartition('/')[0]}/_draft-{uuid4().hex}"
    df.write.parquet(staging_path)
    if not fs.rename(
        resolve_hadoop_path(df.sparkSession, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer has created {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(f"another writer has created {path}")


def compression_options() -> dict[str, object]:
    """Return Parquet write options for Zstandard's fastest level, whose files are a third smaller than Snappy's."""
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def unique_attempt_options() -> dict[str, int]:
    """Return a write option that prevents an append from committing files left by a killed job.

    Tasks stage their files in a directory named after the attempt id, and the commit moves everything
    in it to the output. By default every job is attempt 0, so a rerun would duplicate those rows.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
