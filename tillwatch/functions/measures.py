"""Aggregates and ratios shared across reports.

Amounts are summed as decimals and only divided at the end, so results don't depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hll_sketch_agg,
    lit,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions import as_column
from tillwatch.schemas import AMOUNT_SUM


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, count: Column | str, scale: int) -> Column:
    """Return the decimal ``numerator / count`` rounded half up to ``scale`` places, or null if ``count`` is 0."""
    return F.round(try_divide(numerator, as_column(count).cast("decimal(19,0)")), scale)


def percent(numerator: Column | str, count: Column | str) -> Column:
    """Return a percentage of ``count`` (0 to 100) rounded half up to two places, or 0 if ``count`` is 0."""
    rounded = rounded_ratio(as_column(numerator) * 100, count, 2)
    return coalesce(rounded, lit(0)).cast("decimal(5,2)")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def row_count() -> Column:
    return F.count(lit(1))


def mean(value: Column | str) -> Column:
    """Return the unrounded mean of a decimal column; ``avg`` would limit it to a few decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def sum_amounts(amount: Column | str = "amount") -> Column:
    """Sum the non-null amounts, returning 0 if there are none. Currencies are not converted."""
    return coalesce_zero(F.sum(amount)).cast(AMOUNT_SUM)


def fraud_count() -> Column:
    """Count rows flagged as fraud, treating a null flag as false."""
    return count_if("is_fraud")


def fraud_amount() -> Column:
    return sum_amounts(when(col("is_fraud"), col("amount")))


def fraud_rate() -> Column:
    """Return the fraction of rows flagged as fraud, from 0 to 1."""
    return safe_divide(fraud_count(), row_count())


def distinct_sketch(column: str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, with about 1% error."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), 13)
