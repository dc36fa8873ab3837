"""Analytical reports over the operational layer. Rates are fractions; currencies aren't converted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    floor,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillwatch.functions import is_non_empty
from tillwatch.functions.measures import (
    fraud_amount,
    fraud_count,
    fraud_rate,
    mean,
    sum_amounts,
    coalesce_zero,
    safe_divide,
    row_count,
)
from tillwatch.functions.times import period_start
from tillwatch.operators.merge import join_null_safe


def _totals() -> list[Column]:
    return [
        row_count().alias("total_transactions"),
        sum_amounts().alias("total_amount"),
        fraud_count().alias("fraud_transactions"),
        fraud_amount().alias("fraud_amount"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("total_transactions").alias("total_transactions"),
        sum_amounts("total_amount").alias("total_amount"),
        F.sum("fraud_transactions").alias("fraud_transactions"),
        sum_amounts("fraud_amount").alias("fraud_amount"),
        safe_divide(F.sum("fraud_transactions"), F.sum("total_transactions")).alias(
            "fraud_rate"
        ),
    ]


def explode_periods(daily_df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each row of a daily summary into one row per grain, with its period start."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("transaction_date", grain).alias("period_start"),
        )
        for grain in grains
    ]
    return daily_df.select("*", inline(array(*periods)))


def fraud_report(
    operational: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate volume, fraud and risk per period. Coarser grains are rolled up from daily totals."""
    daily_df = operational.groupBy("transaction_date").agg(
        *_totals(),
        F.sum("risk_score").alias("risk_sum"),
        F.max("risk_score").alias("risk_max"),
    )
    return (
        explode_periods(daily_df, grains)
        .groupBy("grain", "period_start")
        .agg(
            *_rollup_aggregates(),
            safe_divide(F.sum("risk_sum"), F.sum("total_transactions")).alias(
                "avg_risk_score"
            ),
            F.max("risk_max").alias("max_risk_score"),
        )
    )


def amount_trend(operational: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per date and currency."""
    return operational.groupBy("transaction_date", "currency").agg(
        row_count().alias("total_transactions"), sum_amounts().alias("total_amount")
    )


def fraud_by_band(operational: DataFrame) -> DataFrame:
    """Aggregate volume and fraud for the nine amount and risk band combinations, omitting empty ones."""
    band_totals = operational.groupBy("amount_category", "risk_category").agg(
        *_totals(), fraud_rate().alias("fraud_rate")
    )
    total_fraud = F.sum("fraud_transactions").over(Window.partitionBy())
    return band_totals.withColumn(
        "share_of_all_fraud", safe_divide("fraud_transactions", total_fraud)
    )


def geography_rollup(operational: DataFrame) -> DataFrame:
    """Roll up volume, users and fraud by city, by country and overall, as indicated by ``level``."""
    user_totals = operational.groupBy("country", "city", "user_id").agg(*_totals())
    level = (
        when(grouping("country") == 1, "all")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    transaction_count, *other_aggs = _rollup_aggregates()
    rollup_df = user_totals.rollup("country", "city").agg(
        transaction_count,
        count_distinct("user_id").alias("unique_users"),
        *other_aggs,
        level.alias("level"),
    )
    return rollup_df.select("level", *rollup_df.columns[:-1])


def merchant_fraud_ranking(operational: DataFrame, limit: int = 10) -> DataFrame:
    """Return each category's top merchants by fraud amount, with their share of the category's losses."""
    merchant_totals = (
        operational.filter(is_non_empty("merchant_name"))
        .groupBy("merchant_category", "merchant_name")
        .agg(*_totals())
        .filter(col("fraud_transactions") > 0)
    )
    category_losses = merchant_totals.groupBy("merchant_category").agg(
        F.sum("fraud_amount").alias("losses")
    )
    window = Window.partitionBy("merchant_category").orderBy(
        desc("fraud_amount"), "merchant_name"
    )
    # Spark applies this filter in every task before the shuffle, so a large category doesn't cause skew.
    top_df = merchant_totals.withColumn("position", row_number().over(window)).filter(
        col("position") <= limit
    )
    return join_null_safe(
        top_df, category_losses, ["merchant_category"], "inner"
    ).select(
        "merchant_category",
        "position",
        "merchant_name",
        "total_transactions",
        "fraud_transactions",
        "fraud_amount",
        safe_divide("fraud_amount", "losses").alias("category_fraud_share"),
    )


def hour_weekday_patterns(operational: DataFrame) -> DataFrame:
    """Aggregate activity and fraud for all 168 hours of the week, including empty ones. Sunday is day 0."""
    keys = ["transaction_day_of_week", "transaction_hour"]
    week_hours = operational.sparkSession.range(7 * 24, numPartitions=1)
    grid = week_hours.select(
        floor(col("id") / 24).cast("int"), (col("id") % 24).cast("int")
    ).toDF(*keys)
    hourly_totals = operational.groupBy(*keys).agg(
        *_totals(),
        fraud_rate().alias("fraud_rate"),
        mean("risk_score").alias("avg_risk_score"),
    )
    sum_cols = ("total_transactions", "total_amount", "fraud_transactions")
    return grid.join(hourly_totals, keys, "left").select(
        *keys,
        *[coalesce_zero(name).alias(name) for name in sum_cols],
        "fraud_rate",
        "avg_risk_score",
    )
