"""The profile table: each user's full transaction history aggregated into one row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import (
    fraud_amount,
    fraud_count,
    fraud_rate,
    mean,
    sum_amounts,
    row_count,
)
from tillwatch.functions.times import whole_days_between
from tillwatch.operators.skew import HotKeys, repartition_by_row_limit

# Maps each attribute to the profile column that holds its distinct count.
_DISTINCT_COUNT_COLUMNS = {
    "currency": "currencies_used",
    "transaction_type": "transaction_types_used",
    "merchant_category": "merchant_categories_used",
    "merchant_name": "unique_merchants",
    "country": "countries_used",
    "city": "cities_used",
    "device_type": "device_types_used",
    "os": "os_used",
}

# Maps each attribute to the profile column that holds its most frequent value.
_MODE_COLUMNS = {
    "currency": "most_used_currency",
    "transaction_type": "most_common_transaction_type",
    "merchant_category": "most_common_merchant_category",
    "country": "most_common_country",
    "device_type": "most_used_device_type",
    "transaction_hour": "most_active_hour",
    "transaction_day_of_week": "most_active_day_of_week",
}

ATTRIBUTES = tuple(_DISTINCT_COUNT_COLUMNS | _MODE_COLUMNS)

# Operational columns required for the user totals and for the full profile, respectively.
TOTALS_INPUT = (
    "user_id",
    "transaction_timestamp",
    "amount",
    "is_fraud",
    "risk_score",
    "loaded_at",
)
PROFILE_INPUT = (*TOTALS_INPUT, *ATTRIBUTES)

# Each task holds and sorts per-user value counts, which take roughly this multiple of its input size.
_COUNTS_PER_ROW = 4

PROFILE_COLUMNS = tuple("""
    user_id total_transactions first_transaction_date last_transaction_date customer_lifetime_days
    total_spent avg_transaction_amount min_transaction_amount max_transaction_amount
    currencies_used most_used_currency transaction_types_used most_common_transaction_type
    merchant_categories_used unique_merchants most_common_merchant_category
    countries_used cities_used most_common_country
    fraud_transactions_count fraud_amount_total fraud_rate avg_risk_score max_risk_score
    device_types_used os_used most_used_device_type most_active_hour most_active_day_of_week
    last_loaded_at
    """.split())


def user_totals(operational: DataFrame) -> DataFrame:
    """Compute lifetime, spending and fraud measures per user. ``fraud_rate`` is a fraction."""
    first_ts = F.min("transaction_timestamp")
    last_ts = F.max("transaction_timestamp")
    measures = {
        "total_transactions": row_count(),
        "first_transaction_date": first_ts,
        "last_transaction_date": last_ts,
        "customer_lifetime_days": whole_days_between(first_ts, last_ts),
        "total_spent": sum_amounts(),
        "avg_transaction_amount": mean("amount"),
        "min_transaction_amount": F.min("amount"),
        "max_transaction_amount": F.max("amount"),
        "fraud_transactions_count": fraud_count(),
        "fraud_amount_total": fraud_amount(),
        "fraud_rate": fraud_rate(),
        "avg_risk_score": mean("risk_score"),
        "max_risk_score": F.max("risk_score"),
        "last_loaded_at": F.max("loaded_at"),
    }
    return operational.groupBy("user_id").agg(*alias_columns(measures))


def _value_counts(operational: DataFrame, value_cols: dict[str, str]) -> DataFrame:
    """Count each non-null value per user and attribute. Attributes are indexed in the order given."""
    null_fields = {"text": lit(None).cast("string"), "number": lit(None).cast("int")}
    value_structs = [
        struct(
            *alias_columns(
                {"attribute": lit(index), **null_fields, value_col: col(attribute)}
            )
        )
        for index, (attribute, value_col) in enumerate(value_cols.items())
    ]
    return (
        operational.select("user_id", inline(array(*value_structs)))
        .filter("text IS NOT NULL OR number IS NOT NULL")
        .groupBy("user_id", "attribute", "text", "number")
        .count()
    )


def user_attribute_stats(
    operational: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute the distinct count and most frequent value of each attribute per user.

    Ties resolve to the smallest value. Both statistics are derived from one table of value counts,
    because ``mode`` and ``collect_set`` would hold all of a user's values in memory.
    """
    dtypes = dict(operational.dtypes)
    value_cols = {
        name: "text" if dtypes[name] == "string" else "number" for name in attributes
    }
    measures = {}
    for index, (attribute, value_col) in enumerate(value_cols.items()):
        is_attribute = col("attribute") == index
        if attribute in _DISTINCT_COUNT_COLUMNS:
            measures[_DISTINCT_COUNT_COLUMNS[attribute]] = count_if(is_attribute)
        if attribute in _MODE_COLUMNS:
            candidate = when(is_attribute, struct(-col("count"), value_col))
            measures[_MODE_COLUMNS[attribute]] = F.min(candidate)[value_col]
    return (
        _value_counts(operational, value_cols)
        .groupBy("user_id")
        .agg(*alias_columns(measures))
    )


def user_profiles(
    operational: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Build one profile row per user, with attribute statistics only for the given ``attributes``.

    Non-skewed users are shuffled once, and all later steps reuse that partitioning. Hot keys are
    pre-aggregated map-side, so only their counts are shuffled.
    """

    def build_profiles(df: DataFrame) -> DataFrame:
        return user_totals(df).join(
            user_attribute_stats(df, attributes), "user_id", "left"
        )

    num_rows = operational.count()
    hot_keys = HotKeys.find(operational, "user_id", num_rows)
    non_skewed_rows, skewed_rows = hot_keys.split(operational)
    profiles = build_profiles(
        repartition_by_row_limit(non_skewed_rows, num_rows * _COUNTS_PER_ROW, "user_id")
    )
    if hot_keys:
        profiles = profiles.unionByName(build_profiles(skewed_rows))
    count_cols = [
        _DISTINCT_COUNT_COLUMNS[attribute]
        for attribute in attributes
        if attribute in _DISTINCT_COUNT_COLUMNS
    ]
    output_cols = [column for column in PROFILE_COLUMNS if column in profiles.columns]
    return profiles.fillna(0, count_cols).select(*output_cols)
