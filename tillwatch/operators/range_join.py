"""Point-in-interval range joins whose cost scales with the output size.

An equi-join with a range filter compares every range of a hot key with all of its points in a single
task. This module assigns row numbers to the sorted points, finds each range's first and last row
number, and joins on the key and a fixed-size block of row numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, sequence, struct, xxhash64

from tillwatch.operators.timeline import Timeline
from tillwatch.sources.scratch import materialize

# Each range is compared with at most twice this many non-matching points.
POINTS_PER_BLOCK = 32


def _block(row_number_col: str) -> Column:
    return floor(col(row_number_col) / POINTS_PER_BLOCK)


class OrderedPoints:
    """Materialized points ordered by the integer column ``order_col``. Tied points must differ in ``name``."""

    def __init__(
        self, points_df: DataFrame, key: Sequence[str], order_col: str, name: str
    ):
        self._key, self._at = list(key), order_col
        numbered_df = (
            Timeline.of(points_df, key, order_col, name)
            .numbered("_number", "_of")
            .rows.drop("_of")
        )
        self._points = materialize(numbered_df, "points")

    def _with_numbers(
        self, ranges_df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Return the ranges that contain a point, with the row numbers of their ``_first`` and ``_last`` points."""
        endpoints_df = ranges_df.filter(start <= end).select(
            *self._key,
            struct("*").alias("_range"),
            explode(array(start - 1, end)).alias(self._at)
        )
        combined_df = endpoints_df.unionByName(
            self._points.select(*self._key, self._at, "_number"),
            allowMissingColumns=True,
        )
        events_df = materialize(
            combined_df.withColumn("_tie", xxhash64("_range", "_number")), "range-ends"
        )
        timeline = Timeline.of(events_df, self._key, self._at, "_tie")
        running_counts_df = timeline.totals_through(
            _points=col("_number").isNotNull().cast("int")
        ).rows
        row_number_bounds = (F.min("_points") + 1).alias("_first"), F.max(
            "_points"
        ).alias("_last")
        spans_df = (
            running_counts_df.filter("_range IS NOT NULL")
            .groupBy("_range")
            .agg(*row_number_bounds)
        )
        return spans_df.filter("_first <= _last").select("_range.*", "_first", "_last")

    def _in_blocks(self, spans_df: DataFrame) -> DataFrame:
        blocks_df = spans_df.withColumn(
            "_block", explode(sequence(_block("_first"), _block("_last")))
        )
        return blocks_df.join(
            self._points.withColumn("_block", _block("_number")), [*self._key, "_block"]
        )

    def _fetch(self, spans_df: DataFrame) -> DataFrame:
        matched_df = self._in_blocks(spans_df).filter(
            "_number BETWEEN _first AND _last"
        )
        return matched_df.drop("_block", "_number", "_first", "_last")

    def within(self, ranges_df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Join each range to its key's points from ``start`` to ``end`` inclusive. Ranges must be distinct."""
        return self._fetch(self._with_numbers(ranges_df, start, end))

    def first_within(
        self, ranges_df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Join as in :meth:`within`, keeping only the earliest point in each range."""
        return self._fetch(
            self._with_numbers(ranges_df, start, end).withColumn("_last", col("_first"))
        )
