"""Audit reports that reconcile the document store with the raw table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import coalesce_zero, safe_divide, row_count
from tillwatch.functions.times import MINUTE, epoch_micros, floor_to_multiple
from tillwatch.ingest.conversion import is_refused, to_raw
from tillwatch.operators.merge import filter_by_keys

COMPARED_COLUMNS = (
    "timestamp",
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "transaction_type",
    "merchant_category",
    "merchant_name",
    "is_fraud",
    "risk_score",
)


def audit_load(documents: DataFrame, raw: DataFrame) -> DataFrame:
    """Count delivered rows by expected load outcome for each storage date.

    Every row has exactly one outcome: repeated, refused, already loaded or inserted.
    """
    delivered = documents.select(
        col("_id").alias("source_id"),
        to_date("stored_at").alias("stored_date"),
        "is_fraud",
        is_refused().alias("is_refused"),
    )
    loaded = filter_by_keys(raw, delivered, "source_id").select(
        "source_id", lit(True).alias("found")
    )
    is_rejected = col("is_refused")
    is_loaded = col("found").isNotNull()
    delivery_count = col("count")
    measures = {
        "delivered": F.sum(delivery_count),
        "delivered_fraud": coalesce_zero(F.sum(when(col("is_fraud"), delivery_count))),
        "repeated": F.sum(delivery_count - 1),
        "refused": count_if(is_rejected),
        "already_loaded": count_if(~is_rejected & is_loaded),
        "inserted": count_if(~is_rejected & ~is_loaded),
        "inserted_fraud": count_if(~is_rejected & ~is_loaded & col("is_fraud")),
    }
    deduplicated = delivered.groupBy(*delivered.columns).count()
    return (
        deduplicated.join(loaded, "source_id", "left")
        .groupBy("stored_date")
        .agg(*alias_columns(measures))
    )


def reconcile_with_raw(
    documents: DataFrame, raw: DataFrame, load_time: datetime
) -> DataFrame:
    """Return loadable documents that are missing from the raw table or differ from their raw row."""
    expected = to_raw(documents, load_time).select("source_id", *COMPARED_COLUMNS)
    stored = (
        filter_by_keys(raw, expected, "source_id")
        .fillna(False, "is_fraud")
        .select("source_id", struct(*COMPARED_COLUMNS).alias("stored"))
    )
    changed_fields = [
        when(~col(name).eqNullSafe(col("stored")[name]), name)
        for name in COMPARED_COLUMNS
    ]
    is_loaded = col("stored").isNotNull()
    compared = (
        expected.distinct()
        .join(stored, "source_id", "left")
        .select(
            "source_id",
            when(is_loaded, "changed").otherwise("missing").alias("status"),
            when(is_loaded, concat_ws(",", *changed_fields)).alias("changed_fields"),
        )
    )
    return compared.filter(~col("changed_fields").eqNullSafe(""))


def count_poll_window_misses(
    documents: DataFrame,
    look_backs: Sequence[int] = (30, 60, 90, 120, 1440),
    poll_minutes: int = 30,
) -> DataFrame:
    """Count the documents a periodic event-time extract misses, for each lookback window in minutes.

    Only the first poll after a document is stored is checked, since subsequent windows start later.
    """
    poll_interval = poll_minutes * MINUTE
    first_poll = (
        floor_to_multiple(epoch_micros("stored_at"), poll_interval) + poll_interval
    )
    ages = documents.select(
        "_id", "is_fraud", (first_poll - epoch_micros("timestamp")).alias("age")
    )

    def build_miss_measures(look_back_minutes: int) -> Column:
        is_missed = col("age").isNull() | (col("age") > look_back_minutes * MINUTE)
        measures = {
            "look_back_minutes": lit(look_back_minutes),
            "documents": row_count(),
            "missed": count_if(is_missed),
            "missed_fraud": count_if(is_missed & col("is_fraud")),
            "missed_share": safe_divide(count_if(is_missed), row_count()),
        }
        return struct(*alias_columns(measures))

    totals = ages.distinct().agg(
        array(*map(build_miss_measures, look_backs)).alias("losses")
    )
    return totals.select(inline("losses"))
