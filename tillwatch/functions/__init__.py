"""Shared column expressions, implemented using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, xxhash64


def as_column(value: Column | str) -> Column:
    """Return a Column from either a Column or a column name, as built-in Spark functions accept both."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def window_by(*partition_keys: str) -> WindowSpec:
    """Return an equivalent of ``Window.partitionBy(*partition_keys)`` that sorts faster.

    Spark compares an eight-byte prefix of the first sort column before comparing full rows.
    Most IDs share a prefix, so sorting by their hash first avoids nearly all full comparisons.
    """
    return Window.partitionBy(xxhash64(*partition_keys), *partition_keys)
