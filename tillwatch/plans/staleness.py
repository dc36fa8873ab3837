"""Reconciliation of an incrementally maintained table against its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import sum_amounts, row_count
from tillwatch.models.daily import DAILY_KEY, daily_totals

_COMPARED_COLUMNS = ("total_transactions", "fraud_transactions", "total_amount")


def stale_daily_dates(stored_daily: DataFrame, operational: DataFrame) -> DataFrame:
    """Return the dates on which a segment of the daily table has incorrect counts or amounts.

    Differences are expected minus stored, so they are negative where the table overstates a total.
    Only sums are compared, which is much cheaper than rebuilding the table.
    """
    expected = daily_totals(operational).select(*DAILY_KEY, *_COMPARED_COLUMNS)
    negated_stored = stored_daily.select(
        *DAILY_KEY, *alias_columns({name: -col(name) for name in _COMPARED_COLUMNS})
    )
    diffs = (
        expected.union(negated_stored)
        .groupBy(*DAILY_KEY)
        .agg(*alias_columns({name: F.sum(name) for name in _COMPARED_COLUMNS}))
    )
    stale_segments = diffs.filter(
        " OR ".join(f"{name} != 0" for name in _COMPARED_COLUMNS)
    )
    return stale_segments.groupBy("transaction_date").agg(
        row_count().alias("stale_segments"),
        F.sum("total_transactions").alias("missing_transactions"),
        F.sum("fraud_transactions").alias("missing_fraud_transactions"),
        sum_amounts("total_amount").alias("missing_amount"),
    )
