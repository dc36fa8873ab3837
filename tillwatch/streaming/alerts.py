"""Generate alerts from a stream of documents.

Duplicates can arrive arbitrarily late, so processed IDs are tracked in tables rather than in
streaming state, which would grow without bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trim
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.marts import is_high_risk
from tillwatch.operators.skew import HotKeys
from tillwatch.quality.monitoring import fraud_counts_per_bucket, with_alert_level
from tillwatch.schemas import BOOLEAN, DOUBLE, RISK_SCORE, STRING, TIME, LONG, struct_of
from tillwatch.sources.layout import Layout
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import AppendTable, PublishedTable
from tillwatch.streaming.runner import StreamRun
from tillwatch.warehouse import Warehouse

_COUNTED_DOCUMENT_SCHEMA = struct_of(
    _id=STRING, timestamp=TIME, is_fraud=BOOLEAN, counted_in=LONG
)
_VERSION_LAYOUT = Layout("counted_in", regroups=False)
_USER_ALERT_SCHEMA = struct_of(
    source_id=STRING,
    user_id=STRING,
    timestamp=TIME,
    amount=DOUBLE,
    user_fraud_rate=DOUBLE,
    user_max_risk_score=RISK_SCORE,
)


def hourly_counts(warehouse: Warehouse) -> PublishedTable:
    """Return the table of deduplicated total and fraudulent document counts per hour."""
    return warehouse.published("alerts/hourly_counts")


def get_hourly_alerts_table(warehouse: Warehouse) -> PublishedTable:
    """Return the table of hours whose fraud percentage is currently at warning level or above."""
    return warehouse.published("alerts/fraud_rate")


def user_alerts(warehouse: Warehouse) -> AppendTable:
    """Return the table of alerts for documents from users on the watch list."""
    return warehouse.appended("alerts/high_risk_users", _USER_ALERT_SCHEMA, "source_id")


def update_hourly_counts(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add previously uncounted documents to the stored hourly counts and return all counts.

    New IDs are partitioned by the counts version that will include them. If the job fails before
    that version is committed, the retry reads the same partition and counts each ID exactly once.
    """
    counts_table = hourly_counts(warehouse)
    processed_table = warehouse.appended(
        "alerts/counted_documents", _COUNTED_DOCUMENT_SCHEMA, "_id", _VERSION_LAYOUT
    )
    next_version = counts_table.version + 1
    processed_table.append_new(documents.withColumn("counted_in", lit(next_version)))
    counts = fraud_counts_per_bucket(processed_table.read([str(next_version)]))
    if counts_table.exists():
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("total_transactions", "fraud_transactions")
        ]
        counts = (
            counts.unionByName(counts_table.read())
            .groupBy("window_start")
            .agg(*sum_exprs)
        )
    counts_table.replace(counts)
    return counts_table.read()


def watch_fraud_rate(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse
) -> StreamingQuery:
    """Raise, update and clear hourly alerts. Late documents count toward their event-time hour."""

    def update_alerts(batch_df: DataFrame) -> None:
        with ScratchTable(batch_df, "batch") as batch_table:
            counts = update_hourly_counts(batch_table.rows, warehouse)
        get_hourly_alerts_table(warehouse).replace(
            with_alert_level(counts).filter(col("level") != "ok")
        )

    events = documents.select("_id", "timestamp", "is_fraud").dropna(subset="timestamp")
    return run.each_batch(events, update_alerts)


def watch_list(profiles: DataFrame) -> DataFrame:
    """Return the fraud mart's high-risk users and the metrics that flagged them."""
    return profiles.filter(is_high_risk()).select(
        "user_id",
        col("fraud_rate").alias("user_fraud_rate"),
        col("max_risk_score").alias("user_max_risk_score"),
    )


def watch_users(
    documents: DataFrame, run: StreamRun, warehouse: Warehouse, watched: DataFrame
) -> StreamingQuery:
    """Append one alert per document from a user on the materialized watch list ``watched``."""
    alerts_table = user_alerts(warehouse)

    def append_alerts(batch_df: DataFrame) -> None:
        with ScratchTable(alerts_table.unseen(batch_df), "batch") as new_events:
            hot_keys = HotKeys.find(new_events.rows, "user_id", new_events.size)
            alerts_table.append(
                hot_keys.join(new_events.rows, watched, spread_by="source_id")
            )

    events = documents.select(
        col("_id").alias("source_id"),
        trim("user_id").alias("user_id"),
        "timestamp",
        "amount",
    )
    return run.each_batch(events, append_alerts)
