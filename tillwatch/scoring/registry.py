"""Model retraining: tune and register candidates, and promote the best if it outperforms the serving model."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from tillwatch.operators.concurrency import run_concurrently
from tillwatch.schemas import DATE, DOUBLE, STRING, LONG, struct_of
from tillwatch.scoring.evaluation import model_metrics
from tillwatch.scoring.model import logistic_regression, score, train
from tillwatch.scoring.signals import snapshot_signals
from tillwatch.sources.literals import create_literal_df, create_empty_df
from tillwatch.sources.tables import PublishedTable
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)

# Minimum ROC AUC gain required of a challenger, so that noise doesn't trigger a promotion.
PROMOTION_MARGIN = 0.001

# Every model, including the first, must be evaluated on the holdout week and reach this AUC to be served.
MIN_SERVING_AUC = 0.6

_WEEK = timedelta(days=7)
_SERVING_LABEL = "in service"

_REGISTRY_ENTRY_SCHEMA = struct_of(
    model_version=LONG,
    run_date=DATE,
    candidate=STRING,
    tuning_auc=DOUBLE,
    holdout_auc=DOUBLE,
    holdout_precision=DOUBLE,
    holdout_recall=DOUBLE,
    incumbent_holdout_auc=DOUBLE,
    outcome=STRING,
    folder=STRING,
)


def default_candidates() -> dict[str, Estimator]:
    return {
        "logistic_light": logistic_regression(0.001),
        "logistic_heavy": logistic_regression(0.05),
        "forest": RandomForestClassifier(
            numTrees=20, maxDepth=7, minInstancesPerNode=10, seed=0
        ),
    }


@dataclass(frozen=True)
class ModelRegistry:
    """Tracks every model trained in a warehouse and which one is currently serving."""

    warehouse: Warehouse

    @property
    def _table(self) -> PublishedTable:
        return self.warehouse.published("model_registry")

    def _stored(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists()
            else create_empty_df(self.warehouse.spark, _REGISTRY_ENTRY_SCHEMA)
        )

    def entries(self) -> DataFrame:
        """Return one row per model, with its metrics and its outcome: promoted, kept_out or outtuned."""
        serving_folder = lit(self._table.notes().get("in_service"))
        return self._stored().withColumn(
            "in_service", col("folder").eqNullSafe(serving_folder)
        )

    def serving_path(self) -> str | None:
        folder = self._table.notes().get("in_service")
        return folder and self.warehouse.path(folder)

    def register(self, entries: list[dict]) -> None:
        """Append entries with new version numbers, and mark any promoted model as serving in the same commit."""
        existing_df = self._stored()
        versioned_entries = [
            entry | {"model_version": n}
            for n, entry in enumerate(entries, existing_df.count() + 1)
        ]
        promoted_folders = [
            entry["folder"] for entry in entries if entry["outcome"] == "promoted"
        ]
        serving_folder = (
            promoted_folders[0]
            if promoted_folders
            else self._table.notes().get("in_service")
        )
        new_df = create_literal_df(
            self.warehouse.spark, versioned_entries, _REGISTRY_ENTRY_SCHEMA
        )
        self._table.replace(existing_df.unionByName(new_df), in_service=serving_folder)


def _evaluate_models(
    models: Mapping[str, PipelineModel], examples_df: DataFrame
) -> dict[tuple[str, str], Row]:
    """Return metrics per model and period. Each model gets its own job, so more candidates don't increase task size."""

    def evaluate_by_period(model: PipelineModel) -> list[Row]:
        return model_metrics(score(model, examples_df), ["period"]).collect()

    results = run_concurrently(
        examples_df.sparkSession,
        [partial(evaluate_by_period, model) for model in models.values()],
    )
    return {
        (name, row.period): row for name, rows in zip(models, results) for row in rows
    }


def retrain(
    examples_df: DataFrame,
    registry: ModelRegistry,
    run_date: date,
    candidates: Mapping[str, Estimator] | None = None,
) -> bool:
    """Train and register the candidates, and return whether one was promoted.

    The training data ends two weeks before ``run_date``. The first of those weeks (tuning) selects
    the best candidate. The second (holdout) is excluded from that selection and compares the challenger
    with the serving model. Only snapshot signals are used, so a promoted model can score a stream.
    """
    spark = examples_df.sparkSession
    transaction_date = col("transaction_date")
    candidates = candidates or default_candidates()
    tuning_start = run_date - 2 * _WEEK
    holdout_start = run_date - _WEEK

    folders = {name: f"models/{uuid4().hex}" for name in candidates}

    def fit_candidate(name: str) -> PipelineModel:
        path = registry.warehouse.path(folders[name])
        return train(
            examples_df.filter(transaction_date < tuning_start),
            snapshot_signals(),
            path,
            candidates[name],
        )

    models = dict(
        zip(
            candidates,
            run_concurrently(
                spark, [partial(fit_candidate, name) for name in candidates]
            ),
        )
    )
    if serving_path := registry.serving_path():
        models[_SERVING_LABEL] = PipelineModel.load(serving_path)

    period = when(transaction_date < holdout_start, "tuning").otherwise("holdout")
    evaluation_df = examples_df.filter(
        (transaction_date >= tuning_start) & (transaction_date < run_date)
    )
    metrics = _evaluate_models(models, evaluation_df.withColumn("period", period))

    def get_metric(model_name: str, period: str, metric: str = "auc") -> float | None:
        return (
            metrics[model_name, period][metric]
            if (model_name, period) in metrics
            else None
        )

    challenger = max(candidates, key=lambda name: get_metric(name, "tuning") or 0)
    challenger_auc, incumbent_auc = (
        get_metric(name, "holdout") or 0 for name in (challenger, _SERVING_LABEL)
    )
    is_promoted = (
        challenger_auc >= MIN_SERVING_AUC
        and challenger_auc - incumbent_auc >= PROMOTION_MARGIN
    )
    challenger_outcome = "promoted" if is_promoted else "kept_out"
    registry.register(
        [
            {
                "run_date": run_date,
                "candidate": name,
                "tuning_auc": get_metric(name, "tuning"),
                **{
                    f"holdout_{m}": get_metric(name, "holdout", m)
                    for m in ("auc", "precision", "recall")
                },
                "incumbent_holdout_auc": get_metric(_SERVING_LABEL, "holdout"),
                "outcome": challenger_outcome if name == challenger else "outtuned",
                "folder": folder,
            }
            for name, folder in folders.items()
        ]
    )
    log.info("best candidate of %s: %s, %s", run_date, challenger, challenger_outcome)
    return is_promoted
