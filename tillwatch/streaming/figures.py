"""Live metrics from a stream of raw rows. Rows are partially aggregated in each task before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, hll_sketch_estimate, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.measures import (
    distinct_sketch,
    fraud_count,
    sum_amounts,
    row_count,
)
from tillwatch.functions.times import (
    HOUR,
    bucket_start,
    from_instant,
    to_instant,
    utc_now,
)
from tillwatch.models import staging
from tillwatch.operators.merge import first_per_key
from tillwatch.reports.dashboard import headline_figures
from tillwatch.sources.files import write_parquet_if_absent
from tillwatch.sources.tables import PublishedTable
from tillwatch.streaming.runner import StreamRun

_LAST_SEEN_COLUMNS = ("country", "device_type", "ip_address")


def headline(raw: DataFrame, run: StreamRun, table: PublishedTable) -> StreamingQuery:
    """Publish the dashboard KPIs after every micro-batch. The state is a single row."""
    return run.each_batch(headline_figures(raw), table.replace, "complete")


def hourly_activity(
    raw: DataFrame, run: StreamRun, folder: str, watermark_delay: str = "2 hours"
) -> StreamingQuery:
    """Append each hourly window once the watermark passes its end, then evict it. Later rows may be dropped."""
    hourly_counts = (
        raw.withColumn("instant", to_instant("timestamp"))
        .withWatermark("instant", watermark_delay)
        .groupBy(F.window("instant", "1 hour"))
        .agg(
            row_count().alias("transactions"), fraud_count().alias("fraud_transactions")
        )
        .select(
            from_instant("window.start").alias("window_start"),
            "transactions",
            "fraud_transactions",
        )
    )
    return run.append_files(hourly_counts, folder)


def sliding_activity(
    raw: DataFrame, run: StreamRun, table: PublishedTable, hours: int = 24
) -> StreamingQuery:
    """Publish activity over windows of length ``hours`` that slide hourly. Late rows are never dropped.

    The state is one row per clock hour. Windows are rolled up from those hourly aggregates, which
    avoids expanding each input row into every overlapping window.
    """
    hourly_totals = raw.groupBy(bucket_start("timestamp", HOUR).alias("hour")).agg(
        row_count().alias("rows"),
        fraud_count().alias("frauds"),
        sum_amounts().alias("amount"),
    )

    def publish_windows(batch_df: DataFrame) -> None:
        window = F.window(to_instant("hour"), f"{hours} hours", "1 hour")
        window_totals = batch_df.groupBy(window).agg(
            F.sum("rows").alias("transactions"),
            F.sum("frauds").alias("fraud_transactions"),
            sum_amounts().alias("total_amount"),
        )
        bounds = [
            from_instant(f"window.{bound}").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        table.replace(window_totals.select(*bounds, *window_totals.columns[1:]))

    return run.each_batch(hourly_totals, publish_windows, "complete")


def daily_users(
    raw: DataFrame, run: StreamRun, table: PublishedTable
) -> StreamingQuery:
    """Upsert counts and approximate distinct users for each changed date. The state is one HLL sketch per date."""
    daily_counts = raw.groupBy(to_date("timestamp").alias("event_date")).agg(
        row_count().alias("total_transactions"),
        fraud_count().alias("fraud_transactions"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_unique_users"),
    )
    return run.each_batch(
        daily_counts, lambda batch_df: table.merge(batch_df, ["event_date"]), "update"
    )


def user_features(raw: DataFrame, run: StreamRun, folder: str) -> StreamingQuery:
    """Append running totals and last-seen attributes for each changed user. The state is one row per user.

    The output is a change feed, so batch cost is independent of the total number of users. Each batch
    is written once under its batch ID, even if retried. Read the feed with :func:`read_latest_user_features`.
    Every valid row is treated as an event, so all versions of a transaction are counted.
    """
    events = staging.clean_fields(staging.add_version_keys(raw, utc_now())).filter(
        staging.is_valid()
    )
    latest_event = F.max(struct(staging.version_order(), *_LAST_SEEN_COLUMNS))
    features = events.groupBy("user_id").agg(
        row_count().alias("event_count"),
        fraud_count().alias("fraud_events"),
        sum_amounts().alias("total_amount"),
        F.max("risk_score").alias("max_risk_score"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
        *[latest_event[field].alias(f"last_{field}") for field in _LAST_SEEN_COLUMNS],
    )
    return run.each_numbered_batch(
        features,
        lambda df, batch_id: write_parquet_if_absent(df, f"{folder}/batch={batch_id}"),
        "update",
    )


def read_latest_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each user in the change feed."""
    return first_per_key(spark.read.parquet(folder), ["user_id"], desc("batch")).drop(
        "batch"
    )
