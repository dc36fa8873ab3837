"""Lookups on the stored operational table, written to take advantage of its physical layout."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.reports.dashboard import TimeRange


def filter_by_time_range(df: DataFrame, period: TimeRange) -> DataFrame:
    """Return the transactions in a time range, reading only the matching date partitions."""
    return df.filter(
        period.touches("transaction_date") & period.holds("transaction_timestamp")
    )


def filter_by_transaction_id(df: DataFrame, transaction_id: str) -> DataFrame:
    """Return one transaction by id. Bloom filters skip the row groups that don't contain it."""
    return df.filter(col("transaction_id") == transaction_id)


def filter_by_user_id(df: DataFrame, user_id: str) -> DataFrame:
    """Return a user's transactions, which are clustered within each file."""
    return df.filter(col("user_id") == user_id)


def filter_fraudulent(df: DataFrame) -> DataFrame:
    """Return the fraudulent transactions, which are sorted last within each file."""
    return df.filter("is_fraud")
