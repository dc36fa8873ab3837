"""Unsupervised anomaly detection for transactions."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillwatch.functions.measures import coalesce_zero, row_count
from tillwatch.operators.timeline import Timeline
from tillwatch.scoring.signals import (
    CONTEXT_ATTRIBUTES,
    haste,
    log_amount,
    rarity,
    with_history,
)
from tillwatch.sources.scratch import ScratchTable

# A user's mean amount is smoothed toward the global mean, a prior weighted as this many transactions.
_PRIOR_WEIGHT = 3
_MIN_SPREAD = 0.1

# High-volume accounts always have high velocity, so it is weighted less than the other features.
_VELOCITY_WEIGHT = 0.5


def _compute_baseline_stats(operational: DataFrame) -> Row:
    """Return the log amount's mean (``size``) and stddev (``spread``), and each hour's surprisal (``hours``)."""
    hourly_counts = [count_if(col("transaction_hour") == hour) for hour in range(24)]
    return operational.agg(
        coalesce_zero(avg(log_amount())).alias("size"),
        greatest(stddev_pop(log_amount()), lit(_MIN_SPREAD)).alias("spread"),
        array(
            *[-log((count + 1) / (row_count() + 24)) for count in hourly_counts]
        ).alias("hours"),
    ).first()


def anomaly_scores(operational: DataFrame) -> DataFrame:
    """Score each transaction by summing how unlikely each of its features is, on a log scale.

    The features are amount above the user's mean, hour-of-day rarity, context rarity for the user,
    and velocity. Context attributes are strongly correlated, so they are averaged into one feature.
    """
    baseline = _compute_baseline_stats(operational)
    user_total = col("prior_log_amount")
    user_count = col("prior_transactions")
    smoothed_mean = (user_total + _PRIOR_WEIGHT * baseline.size) / (
        user_count + _PRIOR_WEIGHT
    )
    clipped_z_score = greatest(
        (log_amount() - smoothed_mean) / baseline.spread, lit(0.0)
    )
    raw_score = (
        clipped_z_score**2 / 2
        + get(lit(baseline.hours), "transaction_hour")
        + sum(map(rarity, CONTEXT_ATTRIBUTES)) / len(CONTEXT_ATTRIBUTES)
        + _VELOCITY_WEIGHT * haste()
    )
    score = F.round(raw_score, 9).alias("anomaly_score")
    return with_history(operational).select("transaction_id", "is_fraud", score)


def flag_top_anomalies(
    scores: ScratchTable, fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Flag exactly the top ``fraction`` of rows, rounded up, breaking ties by ascending transaction id.

    An approximate quantile, lowered to allow for its error, prefilters the candidates. Only those
    are ranked to find the exact cutoff.
    """
    num_to_flag = math.ceil(scores.size * fraction)
    score = col("anomaly_score")
    if not num_to_flag:
        return scores.rows.withColumn("is_flagged", lit(False))
    relative_error = 0.001
    quantile = max(1 - num_to_flag / scores.size - 2 * relative_error, 0.0)
    [min_score] = scores.rows.approxQuantile(
        "anomaly_score", [quantile], relative_error
    )
    sort_key = struct((-score).alias("score"), "transaction_id")
    candidates = scores.rows.filter(score >= min_score).select(sort_key.alias("order"))
    ranked_df = (
        Timeline.of(candidates, [], "order", "order")
        .numbered("position", "contenders")
        .rows
    )
    cutoff_key = (
        ranked_df.filter(col("position") == num_to_flag).select("order").scalar()
    )
    return scores.rows.withColumn("is_flagged", sort_key <= cutoff_key)
