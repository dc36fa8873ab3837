"""Evaluate models on held-out rows using an independent ROC AUC implementation."""

import math
from datetime import date
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    RUN_TIME,
    after,
    collect_by_key,
    frame,
    make_operational_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tillwatch.models.staging import latest_versions
from tillwatch.plain_sql import statement
from tillwatch.scoring import model, queries, registry, signals
from tillwatch.scoring.anomalies import flag_top_anomalies
from tillwatch.scoring.evaluation import model_metrics
from tillwatch.sources.scratch import ScratchTable, materialize
from tillwatch.starting_points import materialize_operational_columns
from tillwatch.streaming.queries import stream_fraud_scoring


def compute_roc_auc(df, score_column: str) -> float:
    pdf = pd.DataFrame(
        df.select("is_fraud", score_column).collect(), columns=["is_fraud", "score"]
    )
    assert pdf.score.map(math.isfinite).all()
    positives = pdf.is_fraud.sum()
    negatives = (~pdf.is_fraud).sum()
    return (pdf.score.rank()[pdf.is_fraud].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def examples(spark, medium_data):
    operational_df = materialize_operational_columns(
        spark, medium_data, signals.SIGNAL_INPUT
    )
    return materialize(signals.labelled_examples(operational_df), "examples")


def test_model_meets_auc_threshold_on_out_of_time_data(spark, medium_data):
    scored_df = queries.fraud_model_scores(spark, medium_data)
    holdout_sql = f"FROM ({statement('operational_transactions')}) WHERE transaction_date >= '2024-02-15'"
    assert_matches_sql(
        scored_df.select("transaction_id"),
        f"SELECT transaction_id {holdout_sql}",
        medium_data,
    )
    assert compute_roc_auc(scored_df, "fraud_probability") >= 0.87


def test_future_labels_do_not_leak_into_scores(examples, tmp_path):
    cutoff = date(2024, 2, 15)
    flipped_df = examples.withColumn(
        "is_fraud", col("is_fraud") != (col("transaction_date") >= cutoff)
    )

    def compute_scores(df, name):
        scored_df = model.train_and_score(df, cutoff, str(tmp_path / name))
        return collect_by_key(scored_df, "transaction_id", "fraud_probability")

    assert compute_scores(flipped_df, "misled") == pytest.approx(
        compute_scores(examples, "honest"), abs=1e-6
    )


def test_backtest_computes_metrics_only_for_weeks_with_both_classes(examples):
    empty_week = date(2023, 1, 2)
    normal_week = date(2024, 2, 12)
    weeks = {
        row.week_start: row
        for row in model.backtest(examples, [empty_week, normal_week]).collect()
    }
    assert weeks[empty_week] == (empty_week, 0, 0, 0, 0, None, None, None)
    assert (
        weeks[normal_week].train_rows
        == examples.where(col("transaction_date") < normal_week).count()
    )
    assert weeks[normal_week].auc >= 0.85


def test_retrain_promotes_only_better_models(examples, warehouse):
    models = registry.ModelRegistry(warehouse)
    run_date = RUN_TIME.date()
    candidates = {"logistic": model.logistic_regression()}
    assert registry.retrain(
        examples.withColumn("is_fraud", ~col("is_fraud")), models, run_date, candidates
    )
    assert registry.retrain(examples, models, run_date, candidates)
    assert not registry.retrain(examples, models, run_date, candidates)
    assert collect_by_key(
        models.entries(), "model_version", "outcome", "in_service"
    ) == {
        1: ("promoted", False),
        2: ("promoted", True),
        3: ("kept_out", False),
    }


def test_best_tuned_candidate_is_compared_with_incumbent_model(spark, medium_data):
    entries = queries.fraud_model_promotion(spark, medium_data).collect()
    candidates = [entry for entry in entries if entry.run_date == RUN_TIME.date()]
    [challenger] = [entry for entry in candidates if entry.outcome != "outtuned"]
    assert challenger.tuning_auc == max(entry.tuning_auc for entry in candidates)
    assert challenger.holdout_auc >= 0.85
    auc_gain = challenger.holdout_auc - challenger.incumbent_holdout_auc
    assert challenger.in_service == (auc_gain >= registry.PROMOTION_MARGIN)
    assert sum(entry.in_service for entry in entries) == 1


def test_serving_features_match_training_features(spark, warehouse):
    history_rows = [
        make_raw_row("a", amount=50, os="iOS"),
        make_raw_row("b", user_id="U2", country=None),
    ]
    new_rows = [
        make_raw_row("known", timestamp=after(days=1), amount=900, os="Android"),
        make_raw_row("first country", timestamp=after(days=1), user_id="U2"),
        make_raw_row(
            "stranger", timestamp=after(hours=14), user_id="U3", merchant_category=None
        ),
    ]
    snapshot = signals.UserSnapshot(warehouse)
    columns = ["transaction_id", *signals.snapshot_signals()]
    snapshot.take(make_operational_df(spark, *history_rows))
    serving_df = snapshot.add_signals(
        ScratchTable(latest_versions(make_raw_df(spark, *new_rows), RUN_TIME), "events")
    )
    training_df = signals.labelled_examples(
        make_operational_df(spark, *history_rows, *new_rows)
    )
    assert_same_rows(
        serving_df.select(columns),
        training_df.where("transaction_date > '2024-01-07'").select(columns),
    )


def test_unsupervised_anomaly_scores_rank_fraud_higher(spark, medium_data):
    scored_df = queries.transaction_anomaly_scores(spark, medium_data)
    assert compute_roc_auc(scored_df, "anomaly_score") >= 0.75
    assert scored_df.where("is_flagged").count() == math.ceil(scored_df.count() / 100)


def test_flags_exact_fraction_despite_tied_scores(spark, tiny_slices):
    rows = [(f"T{i:03d}", 9.0 if i == 300 else 1.0) for i in range(301)]
    scores = ScratchTable(
        frame(spark, rows, "transaction_id string, anomaly_score double"), "scores"
    )
    flagged_df = flag_top_anomalies(scores, Fraction(1, 100)).where("is_flagged")
    assert sorted(row.transaction_id for row in flagged_df.collect()) == [
        "T000",
        "T001",
        "T002",
        "T300",
    ]


def test_model_metrics_count_ties_as_half(spark):
    rows = [
        (True, 0.9),
        (True, 0.7),
        (False, 0.7),
        (True, 0.2),
        (False, 0.1),
        (True, 0.0),
    ]
    [metrics] = model_metrics(
        frame(spark, rows, "is_fraud boolean, fraud_probability double"), []
    ).collect()
    assert metrics == pytest.approx((4.5 / 8, 2 / 3, 0.5))


def test_auc_distinguishes_nearly_equal_scores(spark, tiny_slices):
    rows = [(i >= 150, 0.5 + i / 10**9) for i in range(300)]
    scored_df = frame(spark, rows, "is_fraud boolean, fraud_probability double")
    assert model_metrics(scored_df, []).first().auc == 1


def test_model_without_holdout_week_is_not_promoted(examples, warehouse):
    models = registry.ModelRegistry(warehouse)
    assert not registry.retrain(
        examples, models, date(2024, 6, 1), {"logistic": model.logistic_regression()}
    )
    assert collect_by_key(models.entries(), "outcome", "holdout_auc", "in_service") == {
        "kept_out": (None, False)
    }
