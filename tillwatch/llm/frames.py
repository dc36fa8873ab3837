"""Add result columns to wide DataFrames, using skew-aware joins that never send a whole hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, lit, row_number, struct

from tillwatch.functions import as_column, get_unique_column_name
from tillwatch.operators.skew import HotKeys
from tillwatch.sources.scratch import ScratchTable

MAX_BROADCAST_BYTES = 48 * 2**20
_BYTES_PER_ROW, _BYTES_PER_FIELD = 48, 24


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct to ``df`` as a top-level column. The struct is evaluated once."""
    struct_col = get_unique_column_name(df, "record")
    struct_df = df.withColumn(struct_col, struct_expr)
    fields = struct_df.schema[struct_col].dataType.fieldNames()
    return struct_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_row_results(
    df: DataFrame, results: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Join the last column of ``results``, which must be non-null, one-to-one onto ``df``, shuffling ``df`` once.

    ``results`` has one row per row of ``df``, and its leading columns are the join keys. Rows with duplicate
    keys are paired with their results in ``tiebreak_cols`` order, avoiding the fan-out of a regular join.
    """
    *join_keys, result_col = results.columns
    is_input_col = get_unique_column_name(df, "is_given")
    row_number_col = get_unique_column_name(df, "copy")
    union_df = df.unionByName(results, allowMissingColumns=True).withColumn(
        is_input_col, col(result_col).isNull()
    )
    side_window = Window.partitionBy(*join_keys, is_input_col).orderBy(
        result_col, *tiebreak_cols
    )
    numbered_df = union_df.repartition(*join_keys).withColumn(
        row_number_col, row_number().over(side_window)
    )
    result = first(result_col, ignorenulls=True).over(
        Window.partitionBy(*join_keys, row_number_col)
    )
    return (
        numbered_df.withColumn(result_col, result)
        .filter(is_input_col)
        .drop(is_input_col, row_number_col)
    )


class LookupTable(ScratchTable):
    """A materialized table, uniquely keyed by its first column, for joining to much wider DataFrames.

    Its size is measured on write. A small table is broadcast to avoid shuffling the wide side; a large
    one uses a shuffle join that spreads hot keys over several tasks.
    ``extra_bytes`` is the size of a row's strings and arrays.
    """

    def __init__(
        self,
        df: DataFrame,
        purpose: str,
        extra_bytes: Column | int = 0,
        **measures: Column
    ):
        row_bytes = (
            lit(extra_bytes) + _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
        )
        super().__init__(df, purpose, bytes=F.sum(row_bytes), **measures)

    @property
    def is_broadcast(self) -> bool:
        return (self.measured["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def attach(
        self, df: DataFrame, key: Column | str, name: str, spread_by: str
    ) -> DataFrame:
        """Left-join the entry for ``key`` onto ``df`` as the struct column ``name``, which is null if unmatched."""
        join_key = get_unique_column_name(df, "key")
        lookup_df = self.rows.select(
            col(self.rows.columns[0]).alias(join_key), struct("*").alias(name)
        )
        keyed_df = df.withColumn(join_key, as_column(key))
        if self.is_broadcast:
            return keyed_df.join(broadcast(lookup_df), join_key, "left").drop(join_key)
        return (
            HotKeys.find(keyed_df, join_key)
            .join(keyed_df, lookup_df, spread_by, "left")
            .drop(join_key)
        )
