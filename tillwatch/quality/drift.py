"""Schema drift detection for semi-structured data.

Documents have few distinct shapes (JSON with values masked), so reports group by shape before parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    inline,
    lit,
    map_entries,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.functions.json_text import (
    mask_json_values,
    parse_nested_members,
    json_type,
    parse_object_members,
)
from tillwatch.functions.measures import coalesce_zero, row_count
from tillwatch.models.staging import JSON_KEYS
from tillwatch.schemas import STRING, struct_of
from tillwatch.sources.literals import create_literal_df

_LOADS = ("before", "after")


def _path_and_type(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), json_type(value).alias("type"))


def _extract_typed_paths(json_column: str) -> Column:
    """Return the path and type of each non-null value in the top two levels of a JSON object."""

    def extract_member_paths(member: Column) -> Column:
        children = transform(
            map_entries(parse_nested_members(member["value"])),
            lambda child: _path_and_type(
                concat_ws(".", member["key"], child["key"]), child["value"]
            ),
        )
        return array_append(
            coalesce(children, array()), _path_and_type(member["key"], member["value"])
        )

    paths = flatten(
        transform(map_entries(parse_object_members(json_column)), extract_member_paths)
    )
    return F.filter(paths, lambda path: path["type"] != "null")


def _classify_change() -> Column:
    before = col("types_before")
    after = col("types_after")
    return (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before != after, "retyped")
        .otherwise("unchanged")
        .alias("change")
    )


def schema_drift(
    before: DataFrame, after: DataFrame, json_column: str = "line"
) -> DataFrame:
    """Classify fields as added, removed, retyped or unchanged between two loads of JSON lines."""
    lines = before.select(json_column, lit("before").alias("load")).union(
        after.select(json_column, lit("after"))
    )
    shapes = lines.groupBy("load", mask_json_values(json_column).alias("shape")).count()
    parsed = shapes.withColumn("paths", _extract_typed_paths("shape"))
    # Use an outer explode, or Spark would infer a filter that parses every line before the aggregation.
    exploded = parsed.select(
        "*", posexplode_outer("paths").alias("place", "at")
    ).dropna(subset="place")
    # Count each path once per line, even if a duplicate or dotted key gives it two types in that line.
    is_first = array_position("paths.path", col("at.path")) == col("place") + 1

    def collect_types(load: str) -> Column:
        distinct_types = collect_set(when(col("load") == load, col("at.type")))
        return nullif(array_join(sort_array(distinct_types), ","), lit("")).alias(
            f"types_{load}"
        )

    def count_lines(load: str) -> Column:
        line_count = when((col("load") == load) & is_first, col("count"))
        return coalesce_zero(F.sum(line_count)).alias(f"lines_{load}")

    paths = exploded.groupBy("at.path").agg(
        *map(collect_types, _LOADS), *map(count_lines, _LOADS)
    )
    return paths.select("path", _classify_change(), *paths.columns[1:])


def column_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify columns as added, removed, retyped or unchanged between two versions of a typed table."""
    old_types = dict(before.dtypes)
    new_types = dict(after.dtypes)
    columns = [
        {
            "path": name,
            "types_before": old_types.get(name),
            "types_after": new_types.get(name),
        }
        for name in old_types | new_types
    ]
    schema = struct_of(path=STRING, types_before=STRING, types_after=STRING)
    return create_literal_df(before.sparkSession, columns, schema).select(
        "path", _classify_change(), *schema.names[1:]
    )


def json_key_inventory(raw: DataFrame) -> DataFrame:
    """List every top-level key and type in the raw table's JSON columns, and whether staging reads it."""
    members = map_entries(parse_object_members("shape"))
    typed_keys = transform(
        members, lambda member: _path_and_type(member["key"], member["value"])
    )
    shapes = (
        raw.unpivot("created_at", list(JSON_KEYS), "column_name", "text")
        .groupBy("column_name", mask_json_values("text").alias("shape"))
        .agg(
            row_count().alias("rows"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    exploded = shapes.select(
        "*", inline(array_distinct(typed_keys)).alias("json_key", "json_type")
    )
    inventory = exploded.groupBy("column_name", "json_key", "json_type").agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    staged_paths = [
        f"{column}.{key}" for column, keys in JSON_KEYS.items() for key in keys
    ]
    return inventory.withColumn(
        "is_staged", concat_ws(".", "column_name", "json_key").isin(staged_paths)
    )
