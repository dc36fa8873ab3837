"""Predefined report queries over a data directory. Any tables they write go to a scratch warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.models.marts import LABEL_WIDTHS
from tillwatch.models.queries import fraud_analysis, operational_transactions
from tillwatch.reports import analysis, dashboard, estimates, lookups, service
from tillwatch.reports.dashboard import TimeRange
from tillwatch.run_times import RUN_TIME
from tillwatch.sources.inputs import Inputs
from tillwatch.starting_points import build_operational_view
from tillwatch.warehouse import Warehouse

LAST_DAY = TimeRange.up_to(RUN_TIME)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_DAY
) -> DataFrame:
    """Compute all eight dashboard panels from one snapshot, store them, and return them as one table."""
    panels = dashboard.refresh_dashboard(
        Inputs(spark, data_dir).raw, Warehouse.scratch(spark), period
    )
    return dashboard.union_panels(panels)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: transaction count, fraud count, fraud percentage and total amount."""
    return dashboard.headline_figures(Inputs(spark, data_dir).raw)


def transactions_over_time(
    spark: SparkSession, data_dir: str, period: TimeRange = LAST_DAY
) -> DataFrame:
    """Count transactions per timestamp, by default over the 24 hours up to the run time."""
    return dashboard.transactions_over_time(Inputs(spark, data_dir).raw, period)


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per transaction type."""
    return dashboard.transactions_by_type(Inputs(spark, data_dir).raw)


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by their number of fraudulent transactions."""
    return dashboard.fraud_by_category(Inputs(spark, data_dir).raw)


def risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by mean risk score."""
    return dashboard.risk_by_category(Inputs(spark, data_dir).raw)


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest raw rows."""
    return dashboard.recent_transactions(Inputs(spark, data_dir).raw)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most transactions."""
    return dashboard.top_users(Inputs(spark, data_dir).raw)


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, fraud percentage, amounts and distinct users for the uncleaned document store."""
    return service.transaction_stats(Inputs(spark, data_dir).documents)


def recent_documents(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest full documents."""
    return service.recent_documents(Inputs(spark, data_dir).documents, limit)


def fraud_report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and monthly fraud reports."""
    return analysis.fraud_report(build_operational_view(spark, data_dir))


def amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per date and currency."""
    return analysis.amount_trend(build_operational_view(spark, data_dir))


def fraud_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud distribution across amount and risk bands, to help validate their thresholds."""
    return analysis.fraud_by_band(build_operational_view(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, users and fraud per city, with country subtotals and a grand total."""
    return analysis.geography_rollup(build_operational_view(spark, data_dir))


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud amount in each category."""
    return analysis.merchant_fraud_ranking(build_operational_view(spark, data_dir))


def hour_weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and fraud by day of the week and hour."""
    return analysis.hour_weekday_patterns(build_operational_view(spark, data_dir))


def daily_aggregates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates with approximate medians and distinct counts."""
    return estimates.approximate_daily_aggregates(
        build_operational_view(spark, data_dir)
    )


def unique_users_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country by day, week, month and all time, from stored daily sketches."""
    sketch_table = Warehouse.scratch(spark).published("daily_user_sketches")
    sketch_table.replace(
        estimates.daily_user_sketches(build_operational_view(spark, data_dir))
    )
    return estimates.unique_users_rollup(sketch_table.read())


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency, separately for fraud and non-fraud transactions."""
    return estimates.amount_quantiles(build_operational_view(spark, data_dir))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent users, merchants and IP addresses."""
    return estimates.frequent_values(build_operational_view(spark, data_dir))


def transaction_lookups(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = TimeRange(datetime(2024, 2, 12), datetime(2024, 2, 12, 12)),
    transaction_id: str = "TXN10000100",
    user_id: str = "USER100007",
) -> DataFrame:
    """Write the full operational table, then run lookups by time range, transaction id, user and fraud flag."""
    operational = operational_transactions(spark, data_dir)
    results = {
        "time": lookups.filter_by_time_range(operational, period),
        "transaction": lookups.filter_by_transaction_id(operational, transaction_id),
        "user": lookups.filter_by_user_id(operational, user_id),
        "fraud": lookups.filter_fraudulent(operational),
    }
    output_cols = "transaction_id user_id transaction_timestamp amount currency is_fraud risk_score".split()
    labelled_dfs = [
        df.select(lit(name).alias("lookup"), *output_cols)
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
