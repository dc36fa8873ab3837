"""Fault injection helpers that simulate job and task crashes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwatch.sources import files
from tillwatch.sources.tables import PublishedTable
from tillwatch.streaming.runner import StreamRun


@contextmanager
def crash_before_publishing(table: PublishedTable) -> Iterator[None]:
    """Inject and expect a job failure after new files are written for ``table`` but before they are committed."""
    create_text = files.create_text

    def create_or_crash(spark, path, text):
        if path.startswith(f"{table.path}/"):
            raise OSError("planned crash")
        create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(files, "create_text", create_or_crash)
        yield


@contextmanager
def crash_after_batch() -> Iterator[None]:
    """Inject and expect a stream failure after a micro-batch is processed but before it is checkpointed."""
    original_start = StreamRun.each_numbered_batch

    def start_failing_stream(runner, stream, handler, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("planned crash")

        return original_start(runner, stream, handle_and_crash, mode)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(StreamRun, "each_numbered_batch", start_failing_stream)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss of a task")

    return df.mapInArrow(yield_then_fail_once, df.schema)
