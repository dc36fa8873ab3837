"""The daily table: operational transactions aggregated by date and segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    lit,
)

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import (
    fraud_amount,
    fraud_count,
    fraud_rate,
    mean,
    sum_amounts,
    row_count,
)
from tillwatch.operators.quantiles import quantile, with_value_ranks
from tillwatch.operators.skew import get_shuffle_partitions

DAILY_KEY = (
    "transaction_date",
    "currency",
    "transaction_type",
    "merchant_category",
    "country",
)

# Operational columns required for the totals and for the full table, respectively.
TOTALS_INPUT = (
    *DAILY_KEY,
    "amount",
    "amount_category",
    "is_fraud",
    "risk_score",
    "risk_category",
    "loaded_at",
)
DAILY_INPUT = (
    *TOTALS_INPUT,
    "transaction_id",
    "user_id",
    "merchant_name",
    "device_type",
    "os",
)

DAILY_COLUMNS = DAILY_KEY + tuple("""
    total_transactions unique_users unique_merchants
    total_amount avg_amount min_amount max_amount median_amount
    fraud_transactions fraud_amount fraud_rate avg_risk_score max_risk_score
    high_amount_transactions medium_amount_transactions low_amount_transactions
    high_risk_transactions medium_risk_transactions low_risk_transactions
    unique_device_types unique_os last_loaded_at unique_key
    """.split())

_BANDS = ("high", "medium", "low")


def daily_totals(operational: DataFrame) -> DataFrame:
    """Compute the measures that support partial aggregation. The marts read only these."""
    amount_band = col("amount_category")
    risk_band = col("risk_category")
    measures = {
        "total_transactions": row_count(),
        "total_amount": sum_amounts(),
        "avg_amount": mean("amount"),
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
        "fraud_transactions": fraud_count(),
        "fraud_amount": fraud_amount(),
        "fraud_rate": fraud_rate(),
        "avg_risk_score": mean("risk_score"),
        "max_risk_score": F.max("risk_score"),
        **{
            f"{band}_amount_transactions": count_if(amount_band == band)
            for band in _BANDS
        },
        **{
            f"{band}_risk_transactions": count_if(risk_band == f"{band}_risk")
            for band in _BANDS
        },
        "last_loaded_at": F.max("loaded_at"),
    }
    return operational.groupBy(*DAILY_KEY).agg(*alias_columns(measures))


def daily_parties(operational: DataFrame) -> DataFrame:
    """Compute exact distinct counts of users and merchants. The shuffle key includes the counted value."""
    return operational.groupBy(*DAILY_KEY).agg(
        count_distinct("user_id").alias("unique_users"),
        count_distinct("merchant_name").alias("unique_merchants"),
    )


def daily_devices(operational: DataFrame) -> DataFrame:
    """Compute exact distinct counts of device type and OS from their low-cardinality combinations."""
    combinations = operational.select(*DAILY_KEY, "device_type", "os").distinct()
    return combinations.groupBy(*DAILY_KEY).agg(
        count_distinct("device_type").alias("unique_device_types"),
        count_distinct("os").alias("unique_os"),
    )


def daily_medians(operational: DataFrame) -> DataFrame:
    """Compute the exact median amount without collecting a segment's amounts in a single task."""
    ranked = with_value_ranks(operational, DAILY_KEY, "amount", "transaction_id")
    return ranked.groupBy(*DAILY_KEY).agg(
        quantile("amount", 0.5).alias("median_amount")
    )


def daily_key_label() -> Column:
    """Build a label from the grouping key. Null and 'NULL' collide, so merges use the key columns."""
    parts = [coalesce(col(column).cast("string"), lit("NULL")) for column in DAILY_KEY]
    return concat_ws("-", *parts)


def daily_aggregates(operational: DataFrame) -> DataFrame:
    """Aggregate transactions to one row per date and segment. ``fraud_rate`` is a fraction.

    The four aggregations run separately and their small results are then combined. In a single
    aggregation, the buffers of all other measures would be shuffled for every distinct user.
    The result is partitioned by date, so its many small output directories can be written in parallel.
    """
    combined = daily_totals(operational)
    for aggregate in (daily_parties, daily_devices, daily_medians):
        combined = combined.unionByName(
            aggregate(operational), allowMissingColumns=True
        )
    repartitioned = combined.repartition(
        get_shuffle_partitions(operational.sparkSession), "transaction_date"
    )
    measures = {
        column: F.max(column) for column in combined.columns if column not in DAILY_KEY
    }
    daily = repartitioned.groupBy(*DAILY_KEY).agg(*alias_columns(measures))
    return daily.withColumn("unique_key", daily_key_label()).select(*DAILY_COLUMNS)
