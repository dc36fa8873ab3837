"""Data quality metrics over time, for detecting failed or anomalous loads."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    length,
    row_number,
    sequence,
    stddev,
    to_date,
    trim,
    when,
)

from tillwatch.functions.measures import (
    fraud_count,
    fraud_rate,
    coalesce_zero,
    percent,
    safe_divide,
    row_count,
)
from tillwatch.functions.times import (
    SECOND,
    bucket_start,
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
    floor_to_multiple,
)
from tillwatch.operators.quantiles import quantile, with_value_ranks

PROFILED_COLUMNS = (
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

# Inclusive fraud percentage thresholds for the warning and critical alert levels.
WARNING_PERCENT = 5
CRITICAL_PERCENT = 10


def column_profile(
    raw: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile columns per load date: null and exact distinct counts, plus blank count and max length for strings."""
    is_string = col("column_name").isin(
        [name for name, dtype in raw.dtypes if dtype == "string"]
    )
    value, frequency = col("value"), col("count")
    value_counts = (
        raw.select(
            to_date("created_at").alias("load_date"),
            *[col(c).cast("string") for c in columns],
        )
        .unpivot("load_date", list(columns), "column_name", "value")
        .groupBy("load_date", "column_name", "value")
        .count()
    )
    return value_counts.groupBy("load_date", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        coalesce_zero(F.sum(when(value.isNull(), frequency))).alias("null_count"),
        count(value).alias("distinct_count"),
        when(is_string, coalesce_zero(F.sum(when(trim(value) == "", frequency)))).alias(
            "blank_count"
        ),
        when(is_string, F.max(length(value))).alias("max_length"),
    )


def _load_lag() -> Column:
    return epoch_micros("created_at") - epoch_micros("timestamp")


def freshness(raw: DataFrame, target: timedelta = timedelta(hours=1)) -> DataFrame:
    """Summarize event-to-load lag per load date, with exact quantiles. Negative lags are included."""
    lags = raw.select(
        "source_id", to_date("created_at").alias("load_date"), _load_lag().alias("lag")
    )
    on_time_count = count_if(col("lag") <= timedelta_to_micros(target))
    return (
        with_value_ranks(lags, ["load_date"], "lag", "source_id")
        .groupBy("load_date")
        .agg(
            row_count().alias("row_count"),
            count_if(col("lag") < 0).alias("future_rows"),
            (F.max("lag") / SECOND).alias("max_lag_seconds"),
            (quantile("lag", 0.5) / SECOND).alias("median_lag_seconds"),
            (quantile("lag", 0.95) / SECOND).alias("p95_lag_seconds"),
            safe_divide(on_time_count, row_count()).alias("within_target_share"),
        )
    )


def load_gaps(raw: DataFrame, interval: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Return the periods in which scheduled loads ingested no rows, with the next load's backlog."""
    interval_micros = timedelta_to_micros(interval)
    loads = raw.groupBy(
        floor_to_multiple(epoch_micros("created_at"), interval_micros).alias("slot")
    ).agg(
        row_count().alias("backlog_rows"),
        (F.max(_load_lag()) / SECOND).alias("backlog_max_lag_seconds"),
    )
    # The unpartitioned window is safe: there is one row per schedule slot, regardless of data volume.
    with_due_time = loads.withColumn(
        "due", lag("slot").over(Window.orderBy("slot")) + interval_micros
    )
    return with_due_time.filter(col("due") < col("slot")).select(
        from_epoch_micros("due").alias("gap_start"),
        from_epoch_micros("slot").alias("gap_end"),
        expr(f"(slot - due) div {interval_micros}").alias("missed_loads"),
        "backlog_rows",
        "backlog_max_lag_seconds",
    )


def daily_metrics(operational: DataFrame) -> DataFrame:
    """Return daily volume, amount and fraud rate, filling in missing dates between the first and last."""
    daily = operational.groupBy(col("transaction_date").alias("day")).agg(
        row_count().alias("volume"),
        F.sum("amount").alias("amount"),
        fraud_rate().alias("fraud_rate"),
    )
    metrics = [col(name).cast("double").alias(name) for name in daily.columns[1:]]
    next_day = lead("day").over(Window.partitionBy("metric").orderBy("day"))
    return (
        daily.unpivot("day", metrics, "metric", "value")
        .withColumn("gap_end", coalesce(date_sub(next_day, 1), "day"))
        .withColumn("metric_date", explode(sequence("day", "gap_end")))
        .select(
            "metric",
            "metric_date",
            when(col("metric_date") == col("day"), col("value"))
            .when(col("metric") != "fraud_rate", 0.0)
            .alias("value"),
        )
    )


def metric_anomalies(
    metrics: DataFrame, baseline_days: int = 14, threshold: float = 3
) -> DataFrame:
    """Flag daily metrics whose absolute z-score against the preceding ``baseline_days`` exceeds ``threshold``.

    The z-score is null until the baseline window is full, or when all its values are equal.
    """
    metric_window = Window.partitionBy("metric").orderBy("metric_date")
    baseline = metric_window.rowsBetween(-baseline_days, -1)
    has_variance = F.min("value").over(baseline) < F.max("value").over(baseline)
    has_full_baseline = row_number().over(metric_window) > baseline_days
    z_score = safe_divide(
        col("value") - avg("value").over(baseline), stddev("value").over(baseline)
    )
    scored = metrics.withColumns(
        {
            "baseline_mean": avg("value").over(baseline),
            "baseline_stddev": stddev("value").over(baseline),
            "z_score": when(has_full_baseline & has_variance, z_score),
        }
    )
    return scored.withColumn("is_anomaly", coalesce_zero(F.abs("z_score")) > threshold)


def fraud_counts_per_bucket(
    df: DataFrame, bucket_size: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count total and fraudulent transactions per clock-aligned bucket of ``timestamp``."""
    return df.groupBy(
        bucket_start("timestamp", timedelta_to_micros(bucket_size)).alias(
            "window_start"
        )
    ).agg(
        row_count().alias("total_transactions"),
        fraud_count().alias("fraud_transactions"),
    )


def with_alert_level(
    counts: DataFrame,
    warning: float = WARNING_PERCENT,
    critical: float = CRITICAL_PERCENT,
) -> DataFrame:
    """Label each period as ok, warning or critical based on its rounded fraud percentage."""
    percentage = percent("fraud_transactions", "total_transactions")
    level = (
        when(percentage >= critical, "critical")
        .when(percentage >= warning, "warning")
        .otherwise("ok")
    )
    return counts.withColumns({"fraud_percentage": percentage, "level": level})
