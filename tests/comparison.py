"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

import json
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "transactions_raw",
    "transaction_docs",
    "document_export",
    "api_submissions",
    "user_transfers",
    "check_rules",
    "check_results",
)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(item)) for name, item in sorted(value.items())
        )
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _normalize_rows(columns: list[str], rows: list[tuple]) -> list[tuple]:
    """Normalize and sort rows, parsing JSON columns so that formatting differences are ignored."""

    def normalize_cell(column: str, value):
        if column.endswith("_json") and value is not None:
            try:
                return _normalize_value(json.loads(value))
            except ValueError:
                return value
        return _normalize_value(value)

    def sort_key(row: tuple):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(normalize_cell, columns, row)) for row in rows), key=sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
        expected = expected.collect()
    actual_rows = _normalize_rows(actual.columns, actual.collect())
    expected_rows = _normalize_rows(actual.columns, expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        cells = zip(actual.columns, actual_row, expected_row, strict=True)
        differences = {
            column: (a, b) for column, a, b in cells if not _values_match(a, b)
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
