"""The analyst-facing fraud and summary marts, both built from the daily and profile tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, lit, size, when

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import safe_divide, row_count
from tillwatch.schemas import AMOUNT_SUM

# A user is high-risk if their fraud rate or maximum risk score exceeds the corresponding threshold.
FRAUD_THRESHOLD = 0.7
RISK_THRESHOLD = 0.8

# Maximum widths of the marts' label columns. Other string columns come from the data and are unbounded.
LABEL_WIDTHS = {"analysis_type": 32, "summary_type": 32}

# Attributes for which the fraud mart reports each user's most frequent value.
FRAUD_MART_ATTRIBUTES = ("country", "merchant_category")


def _fraud_measures(count_col: str, amount_col: str, out_of: str) -> list[Column | str]:
    """Return the measures shared by the segment and user rows of the fraud mart."""
    fraud_amount_pct = when(
        col(out_of) > 0, safe_divide(col(amount_col) * 100, out_of)
    ).otherwise(0.0)
    return [
        "total_transactions",
        col(count_col).alias("fraud_count"),
        col(amount_col).alias("fraud_amount"),
        "fraud_rate",
        "avg_risk_score",
        "max_risk_score",
        fraud_amount_pct.alias("fraud_amount_percentage"),
        "last_loaded_at",
    ]


def fraud_segments(daily: DataFrame) -> DataFrame:
    """Return the dates and segments with fraud, including fraud as a percentage of their total amount."""
    return daily.filter(col("fraud_transactions") > 0).select(
        lit("daily_fraud").alias("analysis_type"),
        col("transaction_date").cast("string").alias("dimension_value"),
        "currency",
        "country",
        "merchant_category",
        "transaction_type",
        *_fraud_measures("fraud_transactions", "fraud_amount", out_of="total_amount"),
    )


def is_high_risk(
    fraud_threshold: float = FRAUD_THRESHOLD, risk_threshold: float = RISK_THRESHOLD
) -> Column:
    """Return a predicate matching profiles strictly above either threshold."""
    return (col("fraud_rate") > fraud_threshold) | (
        col("max_risk_score") > risk_threshold
    )


def high_risk_users(
    profiles: DataFrame,
    fraud_threshold: float = FRAUD_THRESHOLD,
    risk_threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Return high-risk users with their most frequent country and merchant category."""
    return profiles.filter(is_high_risk(fraud_threshold, risk_threshold)).select(
        lit("high_risk_users").alias("analysis_type"),
        col("user_id").alias("dimension_value"),
        *[col(f"most_common_{name}").alias(name) for name in FRAUD_MART_ATTRIBUTES],
        *_fraud_measures(
            "fraud_transactions_count", "fraud_amount_total", out_of="total_spent"
        ),
    )


def fraud_analysis(
    daily: DataFrame,
    profiles: DataFrame,
    fraud_threshold: float = FRAUD_THRESHOLD,
    risk_threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Build the fraud mart from fraud segments and high-risk users, whose currency and type are null."""
    users = high_risk_users(profiles, fraud_threshold, risk_threshold)
    return fraud_segments(daily).unionByName(users, allowMissingColumns=True)


def _summary_measures(weighted: bool) -> dict[str, Column]:
    transaction_count = F.sum("total_transactions")

    def average(avg_col: str, total_col: Column | str) -> Column:
        return (
            safe_divide(F.sum(total_col), transaction_count)
            if weighted
            else avg(avg_col)
        )

    risk_total = col("avg_risk_score") * col("total_transactions")
    return {
        # Dates have low cardinality, so collect_set is safe and avoids the shuffle of a distinct count.
        "days_analyzed": size(collect_set("transaction_date")).cast("long"),
        "total_transactions": transaction_count,
        "total_amount": F.sum("total_amount").cast(AMOUNT_SUM),
        "avg_transaction_amount": average("avg_amount", "total_amount"),
        "total_fraud_transactions": F.sum("fraud_transactions"),
        "total_fraud_amount": F.sum("fraud_amount").cast(AMOUNT_SUM),
        "overall_fraud_rate": average("fraud_rate", "fraud_transactions"),
        "overall_avg_risk_score": average("avg_risk_score", risk_total),
        "overall_max_risk_score": F.max("max_risk_score"),
    }


def summary_by(
    daily: DataFrame, dimensions: Sequence[str], weighted: bool = False
) -> DataFrame:
    """Compute totals and averages for each value of each dimension, with the value stored in ``period``.

    By default, averages are unweighted means of the daily rows' averages, regardless of segment
    volume. With ``weighted``, they are weighted by transaction count.
    """
    breakdowns = alias_columns(
        {f"by_{dimension}": col(dimension) for dimension in dimensions}
    )
    unpivoted = daily.unpivot(daily.columns, breakdowns, "summary_type", "period")
    return unpivoted.groupBy("summary_type", "period").agg(
        *alias_columns(_summary_measures(weighted))
    )


def summary_overall(
    daily: DataFrame, profiles: DataFrame, weighted: bool = False
) -> DataFrame:
    """Return a single row with the :func:`summary_by` measures over all data, plus the user count."""
    totals = daily.agg(*alias_columns(_summary_measures(weighted)))
    days_col, transactions_col, *other_cols = totals.columns
    return totals.select(
        lit("overall").alias("summary_type"),
        lit("all_time").alias("period"),
        days_col,
        transactions_col,
        profiles.agg(row_count()).scalar().alias("total_users"),
        *other_cols,
    )


def transaction_summary(
    daily: DataFrame, profiles: DataFrame, weighted: bool = False
) -> DataFrame:
    """Build the summary mart: overall, per currency and per country. Currencies are not converted."""
    breakdowns = summary_by(daily, ("currency", "country"), weighted)
    overall = summary_overall(daily, profiles, weighted)
    return overall.unionByName(breakdowns, allowMissingColumns=True)
