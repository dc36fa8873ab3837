"""Adding candidate models for promotion must increase the number of Spark jobs, not the task size."""

from datetime import date, timedelta

from tests.builders import collect_by_key, frame
from tillwatch.schemas import DATE, BOOLEAN, DOUBLE, struct_of
from tillwatch.scoring import registry
from tillwatch.scoring.evaluation import model_metrics
from tillwatch.scoring.model import logistic_regression
from tillwatch.scoring.signals import snapshot_signals

TODAY = date(2024, 3, 1)


def test_retrain_ranks_scores_for_each_model_separately(spark, warehouse, monkeypatch):
    features = dict.fromkeys(snapshot_signals(), 0.0)
    rows = [
        features
        | {
            "transaction_date": TODAY - timedelta(weeks=weeks),
            "is_fraud": n > 0,
            "amount_size": float(n),
        }
        for weeks in (1, 2, 3)
        for n in range(-9, 11)
    ]
    schema = struct_of(
        transaction_date=DATE, is_fraud=BOOLEAN, **dict.fromkeys(features, DOUBLE)
    )
    scored_row_counts = []

    def spy_model_metrics(scored_df, key):
        scored_row_counts.append(scored_df.count())
        return model_metrics(scored_df, key)

    monkeypatch.setattr(registry, "model_metrics", spy_model_metrics)
    candidates = {
        "unfitted": logistic_regression().setMaxIter(0),
        "fitted": logistic_regression(),
    }
    model_registry = registry.ModelRegistry(warehouse)
    assert registry.retrain(
        frame(spark, rows, schema), model_registry, TODAY, candidates
    )
    assert collect_by_key(
        model_registry.entries(), "candidate", "tuning_auc", "holdout_auc", "outcome"
    ) == {
        "unfitted": (0.5, 0.5, "outtuned"),
        "fitted": (1, 1, "promoted"),
    }
    assert scored_row_counts == [40, 40]
