"""Assign row numbers to documents within arbitrarily large groups.

The sort order is split into slices. Each slice is numbered independently and then offset by the cumulative
row count of the preceding slices, so a task sorts a slice rather than a whole group.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tillwatch.functions import get_unique_column_name
from tillwatch.operators.skew import SLICES_PER_TASK, get_shuffle_partitions

_STORED_SLICE_BITS = 14


class SortOrder(NamedTuple):
    """A two-level sort order: first by ``slice``, then by the ``within`` columns."""

    slice: Column
    within: list[Column | str]


def get_shuffled_order(docs: DataFrame, seed: int = 0) -> SortOrder:
    """Return a pseudorandom order determined by ``doc_id`` and ``seed``. Duplicate ids are ordered by text."""
    id_hash = xxhash64(col("doc_id").cast("string"), lit("position"), lit(seed))
    slice_bits = (
        SLICES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    tiebreakers = [column for column in ("doc_id", "text") if column in docs.columns]
    return SortOrder(shiftright(id_hash, 64 - slice_bits), [id_hash, *tiebreakers])


def get_stored_order(docs: DataFrame) -> SortOrder | None:
    """Return the order in which Spark wrote the rows to Parquet, or None if not read directly from those files."""
    try:
        metadata = docs.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
        docs.select(file_path, row_index)
    except AnalysisException:
        return None
    # Sort by path length first: file names start with a part number, which gains a digit at 100,000.
    return SortOrder(
        struct(length(file_path), file_path, shiftright(row_index, _STORED_SLICE_BITS)),
        [row_index],
    )


def with_position(
    docs: DataFrame, group_col: str, output_col: str, order: SortOrder
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group. ``group_col`` must not contain nulls."""
    slice_col = get_unique_column_name(docs, "slice")
    offset_col = get_unique_column_name(docs, "offset")
    sliced_df = docs.withColumn(slice_col, order.slice)

    slice_counts_df = sliced_df.groupBy(group_col, slice_col).agg(
        count("*").alias(offset_col)
    )
    cumulative_count = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(slice_col)
    )
    offsets_df = slice_counts_df.withColumn(
        offset_col, cumulative_count - col(offset_col)
    )

    slice_row_number = row_number().over(
        Window.partitionBy(group_col, slice_col).orderBy(*order.within)
    )
    numbered_df = sliced_df.withColumn(
        output_col, slice_row_number - lit(1).cast("long")
    )
    positioned_df = numbered_df.join(offsets_df, [group_col, slice_col]).withColumn(
        output_col, col(output_col) + col(offset_col)
    )
    return positioned_df.select(
        [
            _quote_identifier(column)
            for column in numbered_df.columns
            if column != slice_col
        ]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
