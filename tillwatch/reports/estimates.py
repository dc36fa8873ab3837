"""Approximate reports over the operational layer, computed in one pass with bounded memory per group."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from tillwatch.functions import is_non_empty
from tillwatch.functions.measures import (
    distinct_sketch,
    fraud_count,
    sum_amounts,
    row_count,
)
from tillwatch.models.daily import DAILY_KEY
from tillwatch.reports.analysis import explode_periods

QUANTILES = tuple(map(Decimal, ("0.25", "0.50", "0.75", "0.90", "0.95", "0.99")))

# Tracking this many values keeps a frequent-items sketch's error below 0.05% of the row count.
_TRACKED_VALUES = 6_000
_MERGE_GROUPS = 256


def approximate_daily_aggregates(operational: DataFrame) -> DataFrame:
    """Aggregate at the daily table's grain, using approximate distinct counts and medians."""
    return operational.groupBy(*DAILY_KEY).agg(
        row_count().alias("total_transactions"),
        sum_amounts().alias("total_amount"),
        fraud_count().alias("fraud_transactions"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("approx_unique_users"),
        hll_sketch_estimate(distinct_sketch("merchant_name")).alias(
            "approx_unique_merchants"
        ),
        percentile_approx(col("amount").cast("double"), 0.5, 1000).alias(
            "approx_median_amount"
        ),
    )


def daily_user_sketches(operational: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of user ids (a few kilobytes at most) per date and country."""
    return operational.groupBy("transaction_date", "country").agg(
        row_count().alias("total_transactions"),
        distinct_sketch("user_id").alias("users"),
    )


def unique_users_rollup(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "all_time")
) -> DataFrame:
    """Merge daily sketches to estimate distinct users per period and country. Distinct counts aren't additive."""
    return (
        explode_periods(sketches, grains)
        .groupBy("grain", "period_start", "country")
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_unique_users"),
        )
    )


def amount_quantiles(
    operational: DataFrame, quantiles: Sequence[Decimal] = QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per currency and fraud flag, with a rank error of at most 0.01%."""
    amounts = percentile_approx(
        "amount", [float(quantile) for quantile in quantiles], 10_000
    )
    labels = array(*[lit(quantile).cast("decimal(3,2)") for quantile in quantiles])
    aggregated_df = operational.groupBy("currency", "is_fraud").agg(
        row_count().alias("transactions"),
        map_from_arrays(labels, amounts).alias("amounts"),
    )
    exploded_df = aggregated_df.select(
        "*", explode("amounts").alias("quantile", "approx_amount")
    )
    return exploded_df.select(
        "currency", "is_fraud", "quantile", "transactions", "approx_amount"
    )


def frequent_values(
    operational: DataFrame,
    dimensions: Sequence[str] = ("user_id", "merchant_name", "ip_address"),
    share: float = 0.005,
) -> DataFrame:
    """Return the values that occur in at least ``share`` of each dimension's non-empty rows.

    There are no false negatives. Values up to 0.1 percentage points below ``share`` may also be returned.
    """
    if not 0.001 <= share <= 1:
        raise ValueError(f"share must be from 0.001 to 1, not {share}")
    cutoff = share - 0.0005
    values_df = operational.unpivot([], list(dimensions), "dimension", "value").filter(
        is_non_empty("value")
    )
    # Merge in two stages, so that no single task receives a sketch from every other task.
    partial_sketches = (
        values_df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("dimension", "merge_group")
        .agg(
            row_count().alias("rows"),
            expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("dimension").agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {round(2 / cutoff)})")
    exploded_df = merged_sketches.select(
        "dimension", inline(top_k).alias("value", "approx_count"), "total_rows"
    )
    return exploded_df.filter(col("approx_count") >= col("total_rows") * cutoff)
