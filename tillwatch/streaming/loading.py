"""Streaming jobs that keep the warehouse tables up to date."""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from tillwatch.functions.times import timestamp_literal, to_instant, utc_now
from tillwatch.ingest.load import load_documents
from tillwatch.plans.gate import QualityGateError
from tillwatch.plans.incremental import refresh_warehouse
from tillwatch.plans.latest import upsert_latest
from tillwatch.plans.report import STAGED, BuildReport
from tillwatch.plans.totals import control_totals
from tillwatch.quality.rules import Rule, blocking
from tillwatch.schemas import STRING, TIME, LONG, struct_of
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import AppendTable
from tillwatch.streaming.runner import StreamRun
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)

_BATCH_ENTRY_SCHEMA = struct_of(
    entry=STRING,
    run_time=TIME,
    batch=IntegerType(),
    relation=STRING,
    state=STRING,
    failed_rules=LONG,
    relation_rows=LONG,
    transactions=LONG,
)


def ingest(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    """Load documents as they arrive. There is no event-time watermark, so late documents aren't dropped."""
    return run.each_batch(
        documents, lambda batch_df: load_documents(batch_df, warehouse, utc_now())
    )


def refresh(
    raw: DataFrame,
    run: StreamRun,
    warehouse: Warehouse,
    refresh_tables: Callable[[Warehouse], object],
) -> StreamingQuery:
    """Upsert each raw batch into the latest-version table, then run ``refresh_tables`` without quality checks.

    Corrections can arrive arbitrarily late, so versions are kept in a table rather than in streaming state.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert_latest(batch_df, warehouse, utc_now())
        refresh_tables(warehouse)
        warehouse.settle()

    return run.each_batch(raw, upsert_batch)


def batch_log(warehouse: Warehouse) -> AppendTable:
    """Return the log of each relation's state after each :func:`refresh_checked` batch, numbered from 1."""
    return warehouse.appended("live/batch_log", _BATCH_ENTRY_SCHEMA, "entry")


def _summarize_relation_states(report: BuildReport) -> DataFrame:
    layer_dfs = {
        table.name: table.read() for table in report.warehouse.layers if table.exists()
    }
    totals = control_totals({STAGED: report.published[STAGED]()} | layer_dfs)
    states = report.by_relation(with_sizes=False).drop("relation_rows")
    return states.join(totals, "relation", "left").fillna(
        0, ["relation_rows", "transactions"]
    )


def refresh_checked(
    raw: DataFrame,
    run: StreamRun,
    warehouse: Warehouse,
    rules: Sequence[Rule],
    strict: bool = False,
    on_quality_failure: Callable[[QualityGateError], object] = log.error,
) -> StreamingQuery:
    """Process each batch of raw rows through every layer, validating each layer before updating the next.

    A failed check is passed to ``on_quality_failure`` and doesn't stop the stream. Downstream layers stay
    unchanged until a batch passes, then catch up. With ``strict``, warnings also count as failures.
    Replaying a batch is idempotent for both the tables and the logs.
    """
    rules = blocking(rules) if strict else rules

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch_df, "batch") as batch_table:
            if not batch_table.size:
                return
            warehouse.raw.append_new(batch_table.rows)
        run_time = run.batch_time(warehouse.spark, batch_id)
        try:
            report = refresh_warehouse(warehouse, run_time, rules)
        except QualityGateError as error:
            report = error.report
            on_quality_failure(error)
        entry_key = concat_ws(" ", lit(run_time.isoformat()), "relation")
        audit_columns = {
            "entry": entry_key,
            "run_time": timestamp_literal(run_time),
            "batch": lit(batch_id + 1),
        }
        with ScratchTable(
            _summarize_relation_states(report).withColumns(audit_columns), "states"
        ) as states:
            batch_log(warehouse).append_new(states.rows)

    return run.each_numbered_batch(raw, process_batch)


def deduplicate_documents(
    documents: DataFrame, watermark_delay: str = "2 hours"
) -> DataFrame:
    """Deduplicate documents, evicting each ID once the stream is ``watermark_delay`` past its ``stored_at``.

    Duplicates share the same ``stored_at``, which drives the watermark, so old, future or null
    event times never cause a document to be dropped.
    """

    # Spark shuffles all duplicates of an ID to one task. Deduplicate each Arrow batch first to limit skew.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_ids = batch["_id"].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(encoded_ids, return_index=True)[1])

    # The watermark starts at the Unix epoch. Clamp timestamps from unset clocks so they aren't dropped as late.
    stored_at = to_instant("stored_at")
    min_timestamp = timestamp_seconds(lit(1))
    return (
        documents.mapInArrow(deduplicate_arrow_batches, documents.schema)
        .withColumn(
            "_stored",
            when(stored_at < min_timestamp, min_timestamp).otherwise(stored_at),
        )
        .withWatermark("_stored", watermark_delay)
        .dropDuplicates(["_id", "_stored"])
        .drop("_stored")
    )
