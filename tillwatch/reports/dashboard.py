"""Dashboard panels and ad-hoc reports over raw rows.

They show the data as loaded, without cleaning it or deduplicating record versions.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, isnull, lit

from tillwatch.functions.measures import (
    fraud_count,
    sum_amounts,
    percent,
    safe_divide,
    row_count,
)
from tillwatch.functions.times import (
    as_utc,
    bucket_start,
    format_timestamp_micros,
    timedelta_to_micros,
    timestamp_literal,
)
from tillwatch.operators.concurrency import run_concurrently
from tillwatch.operators.ranking import top_n, with_position
from tillwatch.schemas import AMOUNT_SUM
from tillwatch.warehouse import Warehouse

RECENT_COLUMNS = (
    "transaction_id",
    "timestamp",
    "user_id",
    "amount",
    "currency",
    "transaction_type",
    "merchant_category",
    "is_fraud",
    "risk_score",
)


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. Without an ``end``, it also includes future-dated rows."""

    start: datetime
    end: datetime | None = None

    @classmethod
    def recent(
        cls, now: datetime, duration: timedelta = timedelta(hours=24)
    ) -> "TimeRange":
        return cls(now - duration)

    @classmethod
    def up_to(
        cls, end: datetime, duration: timedelta = timedelta(hours=24)
    ) -> "TimeRange":
        return cls(end - duration, end)

    def holds(self, column: str) -> Column:
        start_filter = col(column) >= timestamp_literal(self.start)
        return (
            start_filter & (col(column) <= timestamp_literal(self.end))
            if self.end
            else start_filter
        )

    def touches(self, date_column: str) -> Column:
        """Return whether the range overlaps a date. On a partition column, this enables partition pruning."""
        start_filter = col(date_column) >= as_utc(self.start).date()
        return (
            start_filter & (col(date_column) <= as_utc(self.end).date())
            if self.end
            else start_filter
        )


def headline_figures(raw: DataFrame) -> DataFrame:
    """Return one row of KPIs: transaction count, fraud count, fraud percentage and total amount.

    All four are 0 for empty input. Streaming DataFrames are also supported.
    """
    return raw.agg(
        row_count().alias("total_transactions"),
        fraud_count().alias("fraud_transactions"),
        percent(fraud_count(), row_count()).alias("fraud_percentage"),
        sum_amounts().alias("total_amount"),
    )


def transactions_over_time(
    raw: DataFrame, period: TimeRange, bucket_size: timedelta | None = None
) -> DataFrame:
    """Count transactions per exact timestamp, or per ``bucket_size`` interval, in chronological order."""
    time = (
        bucket_start("timestamp", timedelta_to_micros(bucket_size))
        if bucket_size
        else col("timestamp")
    )
    grouped = raw.filter(period.holds("timestamp")).groupBy(time.alias("time"))
    return grouped.agg(row_count().alias("transactions")).orderBy("time")


def transactions_by_type(raw: DataFrame) -> DataFrame:
    """Count transactions per type, without normalizing spelling variants."""
    return raw.groupBy("transaction_type").agg(row_count().alias("transaction_count"))


def fraud_by_category(raw: DataFrame) -> DataFrame:
    """Rank merchant categories by their number of fraudulent transactions."""
    counts = raw.groupBy("merchant_category").agg(fraud_count().alias("fraud_count"))
    return with_position(
        counts, -col("fraud_count"), isnull("merchant_category"), "merchant_category"
    )


def risk_by_category(raw: DataFrame) -> DataFrame:
    """Rank merchant categories by mean risk score. Categories with no scores sort first."""
    # Dividing whole numbers gives the same double for equal means, which preserves ties.
    mean_score = safe_divide(F.sum("risk_score") * 1000, count("risk_score") * 1000)
    means = raw.groupBy("merchant_category").agg(
        mean_score.alias("avg_risk_score"), row_count().alias("transaction_count")
    )
    return with_position(
        means, -col("avg_risk_score"), isnull("merchant_category"), "merchant_category"
    )


def recent_transactions(
    raw: DataFrame, limit: int = 50, columns: tuple[str, ...] = RECENT_COLUMNS
) -> DataFrame:
    """Return the latest rows, breaking ties by descending source id."""
    return top_n(raw, limit, desc("timestamp"), desc("source_id")).select(
        "position", *columns
    )


def top_users(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top user ids by row count."""
    counts = raw.groupBy("user_id").agg(row_count().alias("transaction_count"))
    return top_n(counts, limit, desc("transaction_count"), asc_nulls_last("user_id"))


def refresh_dashboard(
    raw: DataFrame, warehouse: Warehouse, period: TimeRange
) -> dict[str, DataFrame]:
    """Recompute and store every panel, and return the stored results by name.

    A file-backed DataFrame keeps the file listing it was created with, so all panels read the
    same snapshot even during concurrent appends, and the table doesn't need to be copied.
    """
    panels = {
        "headline_figures": headline_figures(raw),
        "transactions_over_time": transactions_over_time(raw, period),
        "transactions_by_type": transactions_by_type(raw),
        "fraud_by_category": fraud_by_category(raw),
        "recent_transactions": recent_transactions(raw),
    }
    tables = {name: warehouse.published(f"dashboard/{name}") for name in panels}
    run_concurrently(
        warehouse.spark,
        [partial(tables[name].replace, panels[name]) for name in panels],
    )
    return {name: table.read() for name, table in tables.items()}


def union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Union all panels into one (panel, label, value) table. Each KPI becomes its own panel."""
    kpis_df = panels["headline_figures"]
    unpivoted_kpis = kpis_df.unpivot([], kpis_df.columns, "panel", "value")
    panel_cols = {
        "transactions_over_time": (format_timestamp_micros("time"), "transactions"),
        "transactions_by_type": (col("transaction_type"), "transaction_count"),
        "fraud_by_category": (col("merchant_category"), "fraud_count"),
        "recent_transactions": (col("position").cast("string"), "amount"),
    }
    panel_dfs = [
        panels[name].select(
            lit(name).alias("panel"),
            label.alias("label"),
            col(value).cast(AMOUNT_SUM).alias("value"),
        )
        for name, (label, value) in panel_cols.items()
    ]
    return reduce(DataFrame.unionByName, panel_dfs).unionByName(
        unpivoted_kpis, allowMissingColumns=True
    )
