"""Predefined data quality and monitoring queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models import daily, marts, profiles, staging
from tillwatch.models.operational import operational_transactions
from tillwatch.operators.concurrency import run_concurrently
from tillwatch.quality import corrections, drift, evidence, monitoring
from tillwatch.run_times import RUN_TIME
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.scratch import materialize
from tillwatch.starting_points import build_operational_view


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids, with distinct user counts to detect id collisions."""
    return evidence.duplicate_transaction_ids(Inputs(spark, data_dir).raw, RUN_TIME)


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction version after the first, with its changes from the previous version."""
    return corrections.transaction_corrections(Inputs(spark, data_dir).raw, RUN_TIME)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currencies and transaction types that are not accepted values after cleaning."""
    return evidence.unaccepted_values(
        staging.staged_transactions(Inputs(spark, data_dir).raw, RUN_TIME)
    )


def document_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing fields and out-of-range values in incoming documents."""
    return evidence.document_field_violations(Inputs(spark, data_dir).documents)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw and operational layers."""
    return evidence.layer_reconciliation(Inputs(spark, data_dir).raw, RUN_TIME)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns per load date: null, blank and distinct counts, and max string length."""
    return monitoring.column_profile(Inputs(spark, data_dir).raw)


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-to-load lag per load date, and the share of rows within the one-hour target."""
    return monitoring.freshness(Inputs(spark, data_dir).raw)


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the half-hourly load schedule, with the next load's backlog."""
    return monitoring.load_gaps(Inputs(spark, data_dir).raw)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, amount and fraud rate, flagging anomalies against a trailing two-week baseline."""
    return monitoring.metric_anomalies(
        monitoring.daily_metrics(build_operational_view(spark, data_dir))
    )


def fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hour as ok, warning or critical based on its fraud percentage."""
    return monitoring.with_alert_level(
        monitoring.fraud_counts_per_bucket(Inputs(spark, data_dir).raw)
    )


def schema_drift(
    spark: SparkSession, data_dir: str, split_date: date = date(2023, 12, 28)
) -> DataFrame:
    """Report the fields added, removed or retyped in exports from ``split_date`` onward, compared with earlier ones."""
    lines = Inputs(spark, data_dir).export_lines
    is_later = col("export_date") >= split_date
    return drift.schema_drift(lines.filter(~is_later), lines.filter(is_later))


def json_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every top-level key in the raw table's JSON columns, with its types and first and last seen times."""
    return drift.json_key_inventory(Inputs(spark, data_dir).raw)
