"""Row numbering and top-N rankings for reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from tillwatch.operators.timeline import Timeline


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based position to a table of any size, in ascending ``order`` with nulls first. Rows must not tie."""
    timeline = Timeline.of(
        df.withColumn("_order", struct(*order)), [], "_order", "_order"
    )
    numbered_df = timeline.numbered("position", "_length").rows
    return numbered_df.select(*df.columns, col("position").cast("int"))


def top_n(df: DataFrame, limit: int, *order: Column) -> DataFrame:
    """Return the top ``limit`` rows with a leading ``position`` column, without shuffling the full table."""
    position = row_number().over(Window.orderBy(*order)).alias("position")
    return df.orderBy(*order).limit(limit).select(position, *df.columns)
