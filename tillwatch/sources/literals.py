"""Small DataFrames and arrays embedded in the query plan as literals, so reading them starts no Python worker."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(json_text: str, element_type: DataType) -> Column:
    """Build a constant array from JSON, which the optimizer parses only once."""
    return from_json(lit(json_text), ArrayType(element_type))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dictionaries, such as a report with one row per check."""
    element_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    array = literal_array(json.dumps(rows, default=str), element_type)
    return spark.range(1, numPartitions=1).select(inline(array))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)
