"""Staging layer: parse, clean and deduplicate raw rows to the latest version of each transaction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    desc,
    expr,
    greatest,
    hour,
    least,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)

from tillwatch.functions import is_non_empty
from tillwatch.functions.json_text import (
    is_simple_json,
    parse_json_object,
    get_simple_json_value,
    extract_simple_json_values,
)
from tillwatch.functions.measures import coalesce_zero
from tillwatch.functions.times import SECOND, epoch_micros, timestamp_literal
from tillwatch.operators.merge import first_per_key
from tillwatch.schemas import (
    AMOUNT,
    COORDINATE,
    NESTED_OBJECTS,
    RISK_SCORE,
    STRING,
    struct_of,
)

# Keys to extract from each JSON column of the raw table.
JSON_KEYS = {
    f"{name}_json": tuple(schema.names) for name, schema in NESTED_OBJECTS.items()
}

# Maps each required field to its validity flag column.
VALIDITY_FLAGS = {
    "transaction_id": "is_valid_transaction_id",
    "user_id": "is_valid_user_id",
    "amount": "is_valid_amount",
}

CORE_COLUMNS = (
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "transaction_type",
    "merchant_category",
    "merchant_name",
    *JSON_KEYS["location_json"],
    *JSON_KEYS["device_info_json"],
    "is_fraud",
    "risk_score",
    "transaction_timestamp",
)
SESSION_COLUMNS = JSON_KEYS["metadata_json"]
TIME_COLUMNS = ("transaction_epoch", "transaction_hour", "transaction_day_of_week")
STAGED_COLUMNS = (
    *CORE_COLUMNS,
    *SESSION_COLUMNS,
    *TIME_COLUMNS,
    *VALIDITY_FLAGS.values(),
)

_UPPERCASE_COLUMNS = ("currency",)
_LOWERCASE_COLUMNS = ("transaction_type", "merchant_category", "device_type")
_CASE_PRESERVED_COLUMNS = (
    "user_id",
    "merchant_name",
    "country",
    "city",
    "os",
    "ip_address",
    *SESSION_COLUMNS,
)

# Limit the exponent length, because even try_cast raises an error on very large exponents.
_DECIMAL_NUMBER = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?\s*\z"


def _parse_coordinate(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast(COORDINATE))


def add_version_keys(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the trimmed ID and the timestamp used for deduplication. Null timestamps default to ``run_time``."""
    return raw_df.withColumns(
        {
            "transaction_id": trim("transaction_id"),
            "transaction_timestamp": coalesce("timestamp", timestamp_literal(run_time)),
        }
    ).drop("timestamp")


def version_order() -> Column:
    """Return the sort key for versions of a transaction. The greatest value is the latest version."""
    return struct("transaction_timestamp", "source_id")


def latest_per_transaction(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each transaction ID. Null IDs form one group and empty IDs another."""
    return first_per_key(
        versions_df,
        ["transaction_id"],
        desc("transaction_timestamp"),
        desc("source_id"),
    )


def flatten_json(rows: DataFrame) -> DataFrame:
    """Flatten the JSON columns into their fields. Missing or malformed values become null.

    JSON parser startup costs more than reading a short object, so simple objects bypass the parser.
    """
    fast_path_exprs = {}
    parsed_exprs = {}
    field_exprs = {}
    for column, keys in JSON_KEYS.items():
        values = col(f"_plain_{column}")
        schema = struct_of(**dict.fromkeys(keys, STRING))
        fast_path_exprs[f"_plain_{column}"] = extract_simple_json_values(column, keys)
        parsed_exprs[column] = parse_json_object(
            when(~is_simple_json(values), col(column)), schema
        )
        for index, key in enumerate(keys):
            field_exprs[key] = when(
                is_simple_json(values), get_simple_json_value(values, index)
            ).otherwise(col(f"{column}.{key}"))
    coordinates = {
        key: _parse_coordinate(col(key)) for key in ("latitude", "longitude")
    }
    flattened_df = (
        rows.withColumns(fast_path_exprs)
        .withColumns(parsed_exprs)
        .withColumns(field_exprs)
        .withColumns(coordinates)
    )
    return flattened_df.drop(*JSON_KEYS, *fast_path_exprs)


def normalize_text(rows: DataFrame) -> DataFrame:
    """Trim the text columns and normalize the case of categorical codes."""
    return rows.withColumns(
        {column: trim(column) for column in _CASE_PRESERVED_COLUMNS}
        | {column: upper(trim(column)) for column in _UPPERCASE_COLUMNS}
        | {column: lower(trim(column)) for column in _LOWERCASE_COLUMNS}
    )


def repair_values(rows: DataFrame) -> DataFrame:
    """Convert amounts to absolute values, clamp risk scores to [0, 1], and fill nulls with 0 or false."""
    clamped_score = least(greatest(coalesce_zero("risk_score"), lit(0)), lit(1))
    return rows.withColumns(
        {
            "amount": F.abs(coalesce_zero("amount")).cast(AMOUNT),
            "is_fraud": coalesce("is_fraud", lit(False)),
            "risk_score": clamped_score.cast(RISK_SCORE),
        }
    )


def add_time_features(rows: DataFrame) -> DataFrame:
    """Add epoch seconds, hour of day and day of week (Sunday = 0)."""
    return rows.withColumns(
        {
            "transaction_epoch": epoch_micros("transaction_timestamp") / SECOND,
            "transaction_hour": hour("transaction_timestamp"),
            "transaction_day_of_week": dayofweek("transaction_timestamp") - 1,
        }
    )


def add_validity_flags(rows: DataFrame) -> DataFrame:
    """Add non-null validity flags for the transaction ID, user ID and amount."""
    return rows.withColumns(
        {
            "is_valid_transaction_id": is_non_empty("transaction_id"),
            "is_valid_user_id": is_non_empty("user_id"),
            "is_valid_amount": col("amount") > 0,
        }
    )


def is_valid() -> Column:
    return expr(" AND ".join(VALIDITY_FLAGS.values()))


def clean_fields(versions_df: DataFrame) -> DataFrame:
    """Apply row-level cleaning to a batch or stream, preserving ``source_id`` and ``created_at``."""
    return (
        versions_df.transform(flatten_json)
        .transform(normalize_text)
        .transform(repair_values)
        .transform(add_time_features)
        .transform(add_validity_flags)
    )


def latest_versions(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return the cleaned latest version of each transaction, with its source ID and load time.

    Deduplication runs first to avoid parsing the JSON of superseded versions.
    """
    return clean_fields(latest_per_transaction(add_version_keys(raw_df, run_time)))


def staged_transactions(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Return one cleaned row per transaction ID. Invalid rows are flagged and retained."""
    return latest_versions(raw_df, run_time).select(*STAGED_COLUMNS)


def publish_staged_view(
    raw_df: DataFrame, run_time: datetime, view_name: str = "staged_transactions"
) -> DataFrame:
    """Register the staging layer as a session-scoped temporary view. No data is persisted."""
    staged_df = staged_transactions(raw_df, run_time)
    staged_df.createOrReplaceTempView(view_name)
    return staged_df
