"""Fraud model training, scoring and validation."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from tillwatch.functions import alias_columns
from tillwatch.models.operational import RISK_BANDS
from tillwatch.operators.concurrency import run_concurrently
from tillwatch.schemas import DATE, DOUBLE, struct_of
from tillwatch.scoring.evaluation import model_metrics
from tillwatch.scoring.signals import all_signals
from tillwatch.sources.literals import create_literal_df, create_empty_df
from tillwatch.sources.scratch import allocate_scratch_folder

# Minimum metric values that a fraud model should reach.
TARGETS = {"precision": 0.90, "recall": 0.95, "auc": 0.95}


def logistic_regression(regularization: float = 0.001) -> Estimator:
    return LogisticRegression(regParam=regularization, maxIter=50, tol=1e-4)


def train(
    examples: DataFrame,
    feature_cols: Iterable[str],
    path: str,
    estimator: Estimator | None = None,
) -> PipelineModel:
    """Fit and save a classifier for ``is_fraud``, using logistic regression by default.

    The returned model is reloaded from ``path``, so evaluation and serving use the same artifact.
    """
    feature_cols = list(feature_cols)
    labelled_df = examples.select(
        *feature_cols, col("is_fraud").cast("double").alias("label")
    )
    # Add-one smoothing: an all-zero example of each class keeps the fit finite if a class is absent.
    smoothing_rows = [
        dict.fromkeys(feature_cols, 0.0) | {"label": label} for label in (0.0, 1.0)
    ]
    train_df = labelled_df.unionByName(
        create_literal_df(examples.sparkSession, smoothing_rows, labelled_df.schema)
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    Pipeline(stages=[assembler, estimator or logistic_regression()]).fit(train_df).save(
        path
    )
    return PipelineModel.load(path)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` to a DataFrame that has the model's feature columns."""
    probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
    return model.transform(df).select(*df.columns, probability)


def train_and_score(
    examples: DataFrame, split_date: date, model_path: str
) -> DataFrame:
    """Train on rows dated before ``split_date``, save the model, and score the remaining rows."""
    is_train = col("transaction_date") < split_date
    model = train(examples.filter(is_train), all_signals(), model_path)
    return score(model, examples.filter(~is_train)).select(
        "transaction_id",
        "is_fraud",
        "fraud_probability",
        RISK_BANDS.of("fraud_probability").alias("predicted_risk_category"),
    )


def evaluate_against_targets(predictions: DataFrame) -> DataFrame:
    """Return precision, recall and ROC AUC, each with its target and whether it is met."""
    metric_structs = [
        struct(
            *alias_columns(
                {"metric": lit(name), "value": col(name), "target": lit(target)}
            )
        )
        for name, target in TARGETS.items()
    ]
    metrics = model_metrics(predictions, []).select(inline(array(*metric_structs)))
    return metrics.withColumn(
        "is_met", coalesce(col("value") >= col("target"), lit(False))
    )


def backtest(examples: DataFrame, week_starts: Sequence[date]) -> DataFrame:
    """Run a walk-forward backtest: for each week, train on all earlier days and evaluate on that week.

    Metrics are null unless both the train and test splits contain fraud and non-fraud rows.
    """
    spark = examples.sparkSession
    day = col("transaction_date")

    def get_split_filters(start: date) -> dict[str, Column]:
        return {
            "train": day < start,
            "test": day.between(start, start + timedelta(days=6)),
        }

    def count_split_rows(start: date) -> Column:
        counts = {"week_start": lit(start)}
        for name, in_split in get_split_filters(start).items():
            counts[f"{name}_rows"] = count_if(in_split)
            counts[f"{name}_fraud"] = count_if(in_split & col("is_fraud"))
        return struct(*alias_columns(counts))

    def score_week(start: date) -> DataFrame:
        train_df, test_df = map(examples.where, get_split_filters(start).values())
        model = train(train_df, all_signals(), allocate_scratch_folder(spark, "model"))
        return score(model, test_df).withColumn("week_start", lit(start))

    counts_df = examples.agg(
        array(*map(count_split_rows, week_starts)).alias("weeks")
    ).select(inline("weeks"))
    weekly_counts = counts_df.collect()
    valid_week_starts = [
        week.week_start
        for week in weekly_counts
        if 0 < week.train_fraud < week.train_rows
        and 0 < week.test_fraud < week.test_rows
    ]
    metrics = create_empty_df(
        spark, struct_of(week_start=DATE, auc=DOUBLE, precision=DOUBLE, recall=DOUBLE)
    )
    if valid_week_starts:
        prediction_dfs = run_concurrently(
            spark, [partial(score_week, start) for start in valid_week_starts]
        )
        metrics = model_metrics(
            reduce(DataFrame.unionByName, prediction_dfs), ["week_start"]
        )
    split_sizes = create_literal_df(
        spark, [week.asDict() for week in weekly_counts], counts_df.schema
    )
    return split_sizes.join(metrics, "week_start", "left")
