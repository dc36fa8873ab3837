"""Evaluation metrics for fraud scores and rules.

Rows are first counted per score. Risk scores have a fixed decimal scale, so later steps run on a
table of bounded size. Model probabilities have unbounded cardinality, so they are ranked in slices.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    grouping,
    least,
    lit,
    log,
    md5,
    substring,
    when,
)

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import (
    fraud_count,
    mean,
    coalesce_zero,
    safe_divide,
    row_count,
)
from tillwatch.functions.times import period_start
from tillwatch.models.operational import RISK_BANDS
from tillwatch.operators.timeline import Timeline
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import ScratchTable, materialize

# A detector should reach at least this recall while staying below this false positive rate.
RECALL_TARGET = 0.95
FALSE_POSITIVE_LIMIT = 0.10

_THRESHOLD_STEPS = 20
_DRIFT_BINS = 10


def _class_counts() -> list[Column]:
    return [fraud_count().alias("frauds"), count_if(~col("is_fraud")).alias("others")]


def _detection_rates(frauds: Column, others: Column) -> dict[str, Column]:
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return {
        "precision": safe_divide(true_positives, true_positives + false_positives),
        "recall": safe_divide(true_positives, frauds),
        "false_positive_rate": safe_divide(false_positives, others),
    }


def threshold_table(operational: DataFrame) -> DataFrame:
    """Return the confusion matrix and rates for risk scores at or above each threshold: 0, 0.05, ..., 1."""
    step = floor(col("risk_score") * _THRESHOLD_STEPS).cast("long").alias("step")
    steps = operational.sparkSession.range(_THRESHOLD_STEPS + 1, numPartitions=1).toDF(
        "step"
    )
    counts = steps.join(operational.groupBy(step).agg(*_class_counts()), "step", "left")
    flagged_window = Window.orderBy("step").rowsBetween(0, Window.unboundedFollowing)
    unflagged_window = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = counts.select(
        (col("step") / _THRESHOLD_STEPS).cast("decimal(3,2)").alias("threshold"),
        coalesce_zero(F.sum("frauds").over(flagged_window)).alias("true_positives"),
        coalesce_zero(F.sum("others").over(flagged_window)).alias("false_positives"),
        coalesce_zero(F.sum("frauds").over(unflagged_window)).alias("false_negatives"),
        coalesce_zero(F.sum("others").over(unflagged_window)).alias("true_negatives"),
    )
    rates = _detection_rates(
        frauds=col("true_positives") + col("false_negatives"),
        others=col("false_positives") + col("true_negatives"),
    )
    meets_target = (rates["recall"] >= RECALL_TARGET) & (
        rates["false_positive_rate"] < FALSE_POSITIVE_LIMIT
    )
    return confusion_counts.withColumns(
        {**rates, "meets_target": coalesce(meets_target, lit(False))}
    )


def _area_under_roc() -> Column:
    """Aggregate per-score counts into AUC: the share of fraud/non-fraud pairs ranked correctly (ties count half)."""
    concordant_pairs = col("frauds") * (col("others_not_above") - col("others") / 2)
    return safe_divide(
        F.sum(concordant_pairs), F.sum("frauds").cast("double") * F.sum("others")
    ).alias("auc")


def risk_score_auc(operational: DataFrame) -> DataFrame:
    """Compute the risk score's exact ROC AUC per merchant category. An overall row is always included."""
    scope = when(grouping("merchant_category") == 1, "overall").otherwise("category")
    counts = operational.groupingSets(
        [("risk_score",), ("risk_score", "merchant_category")],
        "risk_score",
        "merchant_category",
    ).agg(scope.alias("scope"), *_class_counts())
    # Grouping sets return no rows for empty input, so seed the overall row.
    seed = create_literal_df(
        operational.sparkSession,
        [{"scope": "overall", "frauds": 0, "others": 0}],
        counts.schema,
    )
    keys = ["scope", "merchant_category"]
    cumsum = F.sum("others").over(Window.partitionBy(*keys).orderBy("risk_score"))
    totals = F.sum("frauds").alias("fraud_transactions"), F.sum("others").alias(
        "other_transactions"
    )
    return (
        counts.union(seed)
        .withColumn("others_not_above", cumsum)
        .groupBy(keys)
        .agg(*totals, _area_under_roc())
    )


def model_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``auc`` per group, with the ``precision`` and ``recall`` of flagging the high-risk band."""
    counts = materialize(
        predictions.groupBy(*keys, "fraud_probability").agg(*_class_counts()),
        "score-counts",
    )
    by_score = Timeline.of(counts, keys, "fraud_probability", "fraud_probability")
    cumulative_counts = by_score.totals_through(others_not_above=col("others")).rows

    def sum_flagged(count: Column) -> Column:
        return F.sum(
            when(col("fraud_probability") >= RISK_BANDS.high_from, count).otherwise(0)
        )

    positives = col("frauds")
    negatives = col("others")
    precision = safe_divide(
        sum_flagged(positives), sum_flagged(positives + negatives)
    ).alias("precision")
    recall = safe_divide(sum_flagged(positives), F.sum(positives)).alias("recall")
    return cumulative_counts.groupBy(*keys).agg(_area_under_roc(), precision, recall)


def calibrate_risk_score(operational: DataFrame) -> DataFrame:
    """Map each risk score to a calibrated fraud probability using isotonic regression."""
    counts = ScratchTable(
        operational.groupBy("risk_score").agg(
            row_count().alias("transactions"), fraud_count().alias("fraud_transactions")
        ),
        "score-counts",
    )
    if not counts.size:
        return counts.rows.withColumn(
            "calibrated_probability", lit(None).cast("double")
        )
    train_df = counts.rows.withColumns(
        {
            "score": col("risk_score").cast("double"),
            "rate": safe_divide("fraud_transactions", "transactions"),
        }
    )
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="rate",
        weightCol="transactions",
        predictionCol="calibrated_probability",
    )
    return (
        regression.fit(train_df.coalesce(1)).transform(train_df).drop("score", "rate")
    )


def risk_score_drift(operational: DataFrame, baseline_end: date) -> DataFrame:
    """Compute the risk score's ten-bin population stability index (PSI) for each week after the baseline."""
    day = col("transaction_date")
    week = when(day >= baseline_end, period_start(day, "week")).alias("week_start")
    score_bin = least(floor(col("risk_score") * _DRIFT_BINS), lit(_DRIFT_BINS - 1))
    bin_counts = {
        f"bin_{index}": count_if(score_bin == index) for index in range(_DRIFT_BINS)
    }
    weekly_df = operational.groupBy(week).agg(
        row_count().alias("transactions"),
        mean("risk_score").alias("avg_risk_score"),
        *alias_columns(bin_counts),
    )

    def get_baseline_count(name: str) -> Column:
        return coalesce_zero(
            F.max(when(col("week_start").isNull(), col(name))).over(
                Window.partitionBy()
            )
        )

    def smoothed_share(count: Column, total: Column) -> Column:
        # Add a pseudocount of 0.5 to every bin to avoid log(0) for empty bins.
        return (count + 0.5) / (total + 0.5 * _DRIFT_BINS)

    def psi_term(bin_name: str) -> Column:
        actual = smoothed_share(col(bin_name), col("transactions"))
        expected = smoothed_share(
            get_baseline_count(bin_name), get_baseline_count("transactions")
        )
        return (actual - expected) * log(actual / expected)

    return (
        weekly_df.withColumn("psi", sum(map(psi_term, bin_counts)))
        .dropna(subset="week_start")
        .drop(*bin_counts)
    )


def experiment_arm() -> Column:
    """Assign arm 'A' or 'B' by hashing the user id, so assignments stay stable as data grows."""
    return when(substring(md5("user_id"), 1, 1) < "8", "A").otherwise("B")


def rule_ab_test(operational: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute detection metrics per arm. ``rules`` maps 'A' and 'B' to their flagging conditions."""
    is_flagged = when(col("arm") == "A", rules["A"]).otherwise(rules["B"])
    arm_counts = (
        operational.withColumn("arm", experiment_arm())
        .groupBy("arm")
        .agg(
            count_distinct("user_id").alias("users"),
            row_count().alias("transactions"),
            fraud_count().alias("fraud_transactions"),
            count_if(is_flagged & col("is_fraud")).alias("true_positives"),
            count_if(is_flagged & ~col("is_fraud")).alias("false_positives"),
        )
    )
    positives = col("fraud_transactions")
    return arm_counts.withColumns(
        _detection_rates(positives, col("transactions") - positives)
    )
