"""Registry of the warehouse reports and predefined queries that the CLI can run by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.features.history import user_history_features
from tillwatch.features.travel import travel_features
from tillwatch.features.velocity import velocity_features
from tillwatch.graph.networks import linked_accounts
from tillwatch.quality import drift, history, monitoring
from tillwatch.reports import analysis, dashboard, estimates, service
from tillwatch.scoring import anomalies, evaluation
from tillwatch.warehouse import Warehouse

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "models",
    "plans",
    "reports",
    "quality",
    "features",
    "graph",
    "scoring",
    "streaming",
)

# Reports that take a single table as input, keyed by the table's name in the warehouse.
_REPORTS_BY_TABLE = {
    "documents": (service.transaction_stats, service.recent_documents),
    "raw": (
        dashboard.top_users,
        dashboard.risk_by_category,
        monitoring.column_profile,
        monitoring.freshness,
        monitoring.load_gaps,
        drift.json_key_inventory,
    ),
    "operational": (
        analysis.fraud_report,
        analysis.amount_trend,
        analysis.fraud_by_band,
        analysis.geography_rollup,
        analysis.merchant_fraud_ranking,
        analysis.hour_weekday_patterns,
        estimates.amount_quantiles,
        estimates.frequent_values,
        evaluation.threshold_table,
        evaluation.risk_score_auc,
        evaluation.calibrate_risk_score,
        anomalies.anomaly_scores,
        user_history_features,
        velocity_features,
        travel_features,
        linked_accounts,
    ),
    "check_history": (history.failure_incidents,),
}
REPORTS = {
    report.__name__: (table, report)
    for table, reports in _REPORTS_BY_TABLE.items()
    for report in reports
}


def run_report(name: str, warehouse: Warehouse) -> DataFrame:
    """Run the named report from ``REPORTS`` against its source table in the warehouse."""
    table, report = REPORTS[name]
    return report(getattr(warehouse, table).read())


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = importlib.import_module(f"tillwatch.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
