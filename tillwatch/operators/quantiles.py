"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` keep every distinct value of a group in one task's memory.
This module ranks rows with a distributed sort, then uses a regular aggregate to select the two
values to interpolate between::

    with_value_ranks(df, ["day"], "amount", "id").groupBy("day").agg(quantile("amount", 0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tillwatch.operators.timeline import Timeline


def with_value_ranks(
    df: DataFrame, key: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add the rank and count columns required by :func:`quantile`. ``value_col`` must not contain nulls."""
    return (
        Timeline.of(df, key, value_col, id_col)
        .numbered(f"_{value_col}_rank", f"_{value_col}_count")
        .rows
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile at ``fraction``."""
    index = col(f"_{value_col}_rank") - 1
    target_index = (col(f"_{value_col}_count") - 1) * fraction
    lower_value = F.max(when(index == floor(target_index), col(value_col))).cast(
        "double"
    )
    upper_value = F.max(when(index == ceil(target_index), col(value_col))).cast(
        "double"
    )
    weight = F.max(target_index - floor(target_index))
    return when(lower_value == upper_value, lower_value).otherwise(
        lower_value * (1 - weight) + upper_value * weight
    )
