"""Ordered window calculations that stay parallel on skewed data.

``Window.partitionBy(key)`` sends all of a key's rows to one task. This module range-partitions each
hot key into evenly sized slices and evaluates the windows within each slice. Contributions from other
slices are carried over from a summary with one row per slice. Rows tied at a split point form their
own slice, which is spread across salt buckets (``LANE``), so large groups of ties are split too.

Keys that fit in one task aren't split. Without hot keys, the plan is identical to a regular window's.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillwatch.functions import alias_columns
from tillwatch.functions.measures import coalesce_zero, row_count
from tillwatch.operators.merge import join_null_safe
from tillwatch.operators.skew import (
    LANE,
    MOST_SLICES,
    SAMPLES_PER_SLICE,
    SLICES_PER_TASK,
    repartition_by_row_limit,
    sample_for_slicing,
)
from tillwatch.sources.scratch import ScratchTable

SLICE = "_slice"
_START = Window.unboundedPreceding


def _add_carry(within: Column, carried: Column) -> Column:
    return within + coalesce_zero(carried)


@dataclass(frozen=True)
class _Measure:
    """A window calculation split into a slice-local part and a cross-slice part.

    ``within`` is the slice-local value. ``summary`` aggregates a slice, ``carry`` derives the
    other slices' contribution from the key's summaries, and ``merge`` combines the two parts.
    """

    within: Column
    summary: Column
    carry: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column] = _add_carry


@dataclass(frozen=True)
class Timeline:
    """Window calculations over rows ordered within each key. Each method adds columns, and all share one shuffle.

    The input is scanned more than once, so it should be a materialized table or a cheap view of one.
    """

    frame: DataFrame
    key: tuple[str, ...]
    order: str
    hot_rows: DataFrame | None
    size: int
    measures: dict[str, _Measure] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_col: str,
        salt_ties_by: str,
        sample_from: DataFrame | None = None,
    ) -> "Timeline":
        """Create a timeline of ``df`` ordered by ``order_col``: a number, a string, or a struct of those.

        ``salt_ties_by`` is a column that distinguishes tied rows. ``sample_from`` is an optional DataFrame
        that has the same distribution as ``df`` and is cheaper to scan.
        """
        # Wrap the sort key in a struct so that null compares as less than any other value.
        key_hash = xxhash64(lit(0), *key)
        sort_key = struct(col(order_col).alias("order"))
        num_rows = (sample_from or df).count()
        split_points_df = _find_split_points(
            sample_from or df, num_rows, key_hash, sort_key
        )
        if not split_points_df:
            return cls(df, tuple(key), order_col, None, num_rows)

        def assign_slices(how: str) -> DataFrame:
            joined_df = df.join(
                broadcast(split_points_df), key_hash == col("_key_hash"), how
            )
            return _place(joined_df, sort_key, salt_ties_by).drop(
                *split_points_df.columns
            )

        return cls(
            assign_slices("left"),
            tuple(key),
            order_col,
            assign_slices("inner"),
            num_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with all columns added so far."""
        df = self.frame.withColumns(
            {name: measure.within for name, measure in self.measures.items()}
        )
        if self.hot_rows and self.measures:
            df = self._carry_between_slices(df)
        return df.drop(SLICE, LANE)

    def totals_through(self, **values: Column) -> "Timeline":
        """Add running totals over the current row, its ties and all earlier rows."""

        def carry(slice_total: Column) -> Column:
            return F.sum(slice_total).over(self._across) - coalesce_zero(slice_total)

        return self._with(
            {
                name: _Measure(
                    coalesce_zero(F.sum(value).over(self._within)), F.sum(value), carry
                )
                for name, value in values.items()
            }
        )

    def totals_before(self, **values: Column) -> "Timeline":
        """Add running totals over strictly earlier rows. Ties require an integer order column."""

        def carry(slice_total: Column) -> Column:
            return F.sum(slice_total).over(self._across.rangeBetween(_START, -1))

        return self._with(
            {
                name: _Measure(
                    coalesce_zero(F.sum(value).over(self._before)), F.sum(value), carry
                )
                for name, value in values.items()
            }
        )

    def previous(self, output_col: str) -> "Timeline":
        """Add the greatest order value below the current row's. Ties require an integer order column."""
        measure = _Measure(
            within=F.max(self.order).over(self._before),
            summary=F.max(self.order),
            carry=lambda slice_max: F.max(slice_max).over(
                self._across.rangeBetween(_START, -1)
            ),
            merge=greatest,
        )
        return self._with({output_col: measure})

    def numbered(self, row_number_col: str, count_col: str) -> "Timeline":
        """Add a 1-based row number, breaking ties arbitrarily, and the row count per key."""
        unbounded_frame = (_START, Window.unboundedFollowing)
        preceding_buckets_window = self._across.orderBy(SLICE, LANE).rowsBetween(
            _START, -1
        )
        return self._with(
            {
                row_number_col: _Measure(
                    within=row_number().over(self._within).cast("long"),
                    summary=row_count(),
                    carry=lambda num_rows: F.sum(num_rows).over(
                        preceding_buckets_window
                    ),
                ),
                count_col: _Measure(
                    within=row_count().over(self._within.rowsBetween(*unbounded_frame)),
                    summary=row_count(),
                    carry=lambda num_rows: F.sum(num_rows).over(
                        self._across.rowsBetween(*unbounded_frame)
                    )
                    - num_rows,
                ),
            }
        )

    def earlier_uses(self, **columns: str) -> "Timeline":
        """For each column, count the strictly earlier rows with the same key and the same value.

        The count is null when the value is null. The order column must be an integer.
        """
        df = self.frame.withColumn("_carried_uses", lit(None).cast("long"))
        if self.hot_rows:
            df = df.unionByName(
                self._carried_uses(list(columns.values())), allowMissingColumns=True
            )

        def count_prior_occurrences(column: str) -> Column:
            value_window = Window.partitionBy(*self._slice_key, column).orderBy(
                self.order
            )
            prior_count = F.sum(coalesce("_carried_uses", lit(1))).over(
                value_window.rangeBetween(_START, -1)
            )
            return when(col(column).isNotNull(), coalesce_zero(prior_count))

        count_exprs = {
            name: count_prior_occurrences(column) for name, column in columns.items()
        }
        # Each task sorts once per column and once for the other measures, and each sort buffers a copy of the rows.
        df = repartition_by_row_limit(
            df, self.size * (len(columns) + 1), *self._slice_key
        ).withColumns(count_exprs)
        return replace(
            self, frame=df.filter("_carried_uses IS NULL").drop("_carried_uses")
        )

    def _carried_uses(self, columns: list[str]) -> DataFrame:
        """Build a synthetic row per slice and value, holding that value's occurrence count in earlier slices.

        A hot key may have too many distinct values to broadcast, so these rows are shuffled instead.
        Their order value is null, which sorts them first in their slice.
        """
        grouping_sets = [(*self._slice_key, column) for column in columns]
        preceding_slices_window = (
            Window.partitionBy(*self.key, *columns)
            .orderBy(SLICE)
            .rangeBetween(_START, -1)
        )
        return (
            self.hot_rows.groupingSets(grouping_sets, *self._slice_key, *columns)
            .count()
            .dropna(how="all", subset=columns)
            .select(
                *self._slice_key,
                *columns,
                F.sum("count").over(preceding_slices_window).alias("_carried_uses"),
            )
            .dropna(subset="_carried_uses")
        )

    @property
    def _slice_key(self) -> tuple[str, ...]:
        return (*self.key, SLICE, LANE) if self.hot_rows else self.key

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key).orderBy(self.order)

    @property
    def _before(self) -> WindowSpec:
        if isinstance(self.frame.schema[self.order].dataType, IntegralType):
            return self._within.rangeBetween(_START, -1)
        return self._within.rowsBetween(_START, -1)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(SLICE)

    def _with(self, measures: dict[str, _Measure]) -> "Timeline":
        return replace(self, measures=self.measures | measures)

    def _carry_between_slices(self, df: DataFrame) -> DataFrame:
        summary_exprs = {}
        carry_exprs = {}
        merge_exprs = {}
        for name, measure in self.measures.items():
            summary_exprs[name] = measure.summary
            carry_exprs[f"_carried_{name}"] = measure.carry(col(name))
            merge_exprs[name] = measure.merge(col(name), col(f"_carried_{name}"))
        summary_df = self.hot_rows.groupBy(*self._slice_key).agg(
            *alias_columns(summary_exprs)
        )
        # Safe to broadcast: one row per slice and salt bucket, so a few per shuffle partition at any input size.
        carry_df = broadcast(
            summary_df.select(*self._slice_key, *alias_columns(carry_exprs))
        )
        return (
            join_null_safe(df, carry_df, self._slice_key, "left")
            .withColumns(merge_exprs)
            .drop(*carry_exprs)
        )


def _find_split_points(
    df: DataFrame, num_rows: int, key_hash: Column, sort_key: Column
) -> DataFrame | None:
    """Return one row of split points for each key too large for a task, or None if there are no such keys.

    ``_cuts`` lists the split points in ascending order, and ``_cut_lanes`` the number of slice-sized salt
    buckets needed for the rows tied at each. In total there is at most one split point per slice.
    """
    sample_df = sample_for_slicing(df, num_rows)
    if sample_df is None:
        return None
    key_window = Window.partitionBy("_key_hash").orderBy("place")
    window_exprs = {
        "number": row_number().over(key_window),
        "of": row_count().over(
            key_window.rowsBetween(_START, Window.unboundedFollowing)
        ),
    }
    numbered_df = sample_df.select(
        key_hash.alias("_key_hash"), sort_key.alias("place")
    ).withColumns(window_exprs)
    is_split_point = (col("of") > SLICES_PER_TASK * SAMPLES_PER_SLICE) & (
        col("number") % SAMPLES_PER_SLICE == 0
    )
    split_points_df = (
        numbered_df.filter(is_split_point).groupBy("_key_hash", "place").count()
    )
    splits_by_key_df = split_points_df.groupBy("_key_hash").agg(
        sort_array(collect_list(struct("place", "count"))).alias("at")
    )
    splits_table = ScratchTable(
        splits_by_key_df.selectExpr(
            "_key_hash", "at.place AS _cuts", "at.count AS _cut_lanes"
        ),
        "cuts",
    )
    if splits_table.size:
        return splits_table.rows
    splits_table.discard()
    return None


def _place(df: DataFrame, sort_key: Column, salt_ties_by: str) -> DataFrame:
    """Assign each row a slice and salt bucket by binary search over its key's split points.

    The search is unrolled into one projection per step. Unlike a loop in a higher-order function, these are
    code-generated together with the join, so the split points are read in place and never copied into a row.
    """
    df = df.withColumns({"_place": sort_key, "_passed": lit(0)})
    sort_value = col("_place")
    split_index = col("_passed")
    for bit in reversed(range(MOST_SLICES.bit_length())):
        is_after_split = get("_cuts", split_index + (2**bit - 1)) < sort_value
        df = df.withColumn(
            "_passed", split_index + when(is_after_split, 2**bit).otherwise(0)
        )
    is_at_split = get("_cuts", split_index).eqNullSafe(sort_value)
    salt = when(
        is_at_split, pmod(xxhash64(salt_ties_by), get("_cut_lanes", split_index))
    ).otherwise(0)
    assigned_df = df.withColumn(
        "_found",
        struct(
            *alias_columns(
                {SLICE: split_index * 2 + is_at_split.cast("int"), LANE: salt}
            )
        ),
    )
    # The optimizer traces join keys back through projections, which would double the expression at each step.
    # The generator acts as an optimization barrier to prevent this.
    return assigned_df.select("*", inline(array("_found"))).drop(
        "_place", "_passed", "_found"
    )
