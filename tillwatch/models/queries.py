"""Predefined queries that each build one layer from the raw table in a data directory.

Queries that materialize their layer write it to a scratch warehouse, then read it back and return it.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import daily, marts, operational, profiles, staging
from tillwatch.run_times import RUN_TIME
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.tables import PublishedTable
from tillwatch.starting_points import (
    materialize_operational_columns,
    build_operational_view,
)
from tillwatch.warehouse import Warehouse

_MART_INPUT = (*daily.TOTALS_INPUT, *profiles.TOTALS_INPUT)


def _stored(df: DataFrame, table: PublishedTable) -> DataFrame:
    table.replace(df)
    return table.read()


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each transaction, cleaned and flagged, and publish the result as a view."""
    return staging.publish_staged_view(Inputs(spark, data_dir).raw, RUN_TIME)


def operational_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, current transactions with their amount and risk bands."""
    return _stored(
        build_operational_view(spark, data_dir), Warehouse.scratch(spark).operational
    )


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions that fail validation, with their rejection reasons."""
    latest = staging.latest_versions(Inputs(spark, data_dir).raw, RUN_TIME)
    return _stored(
        operational.rejected_transactions(latest), Warehouse.scratch(spark).rejected
    )


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, amounts, the exact median, and fraud and band measures per date and segment."""
    transactions = materialize_operational_columns(spark, data_dir, daily.DAILY_INPUT)
    return _stored(daily.daily_aggregates(transactions), Warehouse.scratch(spark).daily)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime, spending and fraud measures, distinct counts and modes per user."""
    transactions = materialize_operational_columns(
        spark, data_dir, profiles.PROFILE_INPUT
    )
    return _stored(
        profiles.user_profiles(transactions), Warehouse.scratch(spark).profiles
    )


def fraud_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and segments with fraud, including fraud as a percentage of their total amount."""
    return marts.fraud_segments(
        daily.daily_totals(build_operational_view(spark, data_dir))
    )


def fraud_analysis(
    spark: SparkSession, data_dir: str, fraud_threshold: float = marts.FRAUD_THRESHOLD
) -> DataFrame:
    """Build the fraud mart from fraud segments and high-risk users."""
    transactions = materialize_operational_columns(spark, data_dir, _MART_INPUT)
    users = profiles.user_profiles(transactions, marts.FRAUD_MART_ATTRIBUTES)
    mart = marts.fraud_analysis(
        daily.daily_totals(transactions), users, fraud_threshold
    )
    return _stored(mart, Warehouse.scratch(spark).fraud_mart)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary mart: totals and averages overall, per currency and per country."""
    transactions = materialize_operational_columns(spark, data_dir, _MART_INPUT)
    mart = marts.transaction_summary(
        daily.daily_totals(transactions), profiles.user_totals(transactions)
    )
    return _stored(mart, Warehouse.scratch(spark).summary_mart)


def transaction_summary_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary mart with averages and rates weighted by transaction count."""
    transactions = materialize_operational_columns(spark, data_dir, _MART_INPUT)
    return marts.transaction_summary(
        daily.daily_totals(transactions),
        profiles.user_totals(transactions),
        weighted=True,
    )


def summary_by_type_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary mart's measures per transaction type and per merchant category."""
    totals = daily.daily_totals(build_operational_view(spark, data_dir))
    return marts.summary_by(totals, ("transaction_type", "merchant_category"))
