"""Predefined scoring queries over a data directory. Models are saved to a scratch warehouse."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.run_times import RUN_TIME
from tillwatch.scoring import anomalies, evaluation, model, registry
from tillwatch.scoring.signals import SIGNAL_INPUT, labelled_examples
from tillwatch.sources.scratch import ScratchTable, materialize
from tillwatch.starting_points import (
    materialize_operational_columns,
    build_operational_view,
)
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        labelled_examples(
            materialize_operational_columns(spark, data_dir, SIGNAL_INPUT)
        ),
        "examples",
    )


def risk_score_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision, recall and false-positive rate of the upstream risk score at each threshold."""
    return evaluation.threshold_table(build_operational_view(spark, data_dir))


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC of the upstream risk score, overall and per merchant category."""
    return evaluation.risk_score_auc(build_operational_view(spark, data_dir))


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each upstream risk score to a calibrated fraud probability."""
    return evaluation.calibrate_risk_score(build_operational_view(spark, data_dir))


def risk_score_drift(
    spark: SparkSession, data_dir: str, baseline_until: date = date(2024, 2, 1)
) -> DataFrame:
    """Measure the weekly drift of the risk score distribution from the baseline period."""
    return evaluation.risk_score_drift(
        build_operational_view(spark, data_dir), baseline_until
    )


def fraud_rule_ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an A/B test split by user: rule A flags high risk scores, and rule B also flags high amounts."""
    is_high_risk = col("risk_category") == "high_risk"
    rules = {"A": is_high_risk, "B": is_high_risk | (col("amount_category") == "high")}
    return evaluation.rule_ab_test(build_operational_view(spark, data_dir), rules)


def fraud_model_scores(
    spark: SparkSession, data_dir: str, scoring_start: date = date(2024, 2, 15)
) -> DataFrame:
    """Train on transactions before ``scoring_start`` and return a fraud probability and band for the rest.

    The model's evaluation against its targets is logged and stored alongside the model.
    """
    warehouse = Warehouse.scratch(spark)
    scored_df = model.train_and_score(
        _load_examples(spark, data_dir), scoring_start, warehouse.path("model")
    )
    report_table = warehouse.published("model_report")
    report_table.replace(model.evaluate_against_targets(scored_df))
    log.info("model against its targets: %s", report_table.read().collect())
    return scored_df


def fraud_model_backtest(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2024, 1, 29),
    weeks: int = 4,
) -> DataFrame:
    """Backtest the model with weekly retraining and return its performance for each week."""
    week_starts = [first_week + timedelta(weeks=week) for week in range(weeks)]
    return model.backtest(_load_examples(spark, data_dir), week_starts)


def fraud_model_promotion(
    spark: SparkSession, data_dir: str, incumbent_run_date: date = date(2024, 1, 22)
) -> DataFrame:
    """Return the model registry after evaluating retrained candidates against an older incumbent model."""
    examples_df = _load_examples(spark, data_dir)
    model_registry = registry.ModelRegistry(Warehouse.scratch(spark))
    registry.retrain(
        examples_df,
        model_registry,
        incumbent_run_date,
        {"logistic_light": model.logistic_regression()},
    )
    registry.retrain(examples_df, model_registry, RUN_TIME.date())
    return model_registry.entries().drop("folder")


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each transaction, with the top one percent flagged for review."""
    scores_df = anomalies.anomaly_scores(
        materialize_operational_columns(spark, data_dir, SIGNAL_INPUT)
    )
    return anomalies.flag_top_anomalies(ScratchTable(scores_df, "anomaly-scores"))
