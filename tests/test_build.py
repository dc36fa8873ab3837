"""Tests for the full warehouse build and its data quality checks."""

from dataclasses import replace

import pytest

from tests.builders import RUN_TIME
from tests.comparison import assert_matches_sql
from tests.failures import crash_before_publishing
from tillwatch.plain_sql import statement
from tillwatch.plans import queries
from tillwatch.plans.build import build_warehouse
from tillwatch.quality.default_rules import default_rules
from tillwatch.sources.inputs import Inputs


def test_rerun_completes_interrupted_build(spark, awkward_data, warehouse):
    raw_df = Inputs(spark, awkward_data).raw
    rules = default_rules()
    with crash_before_publishing(warehouse.profiles):
        build_warehouse(raw_df, warehouse, RUN_TIME, rules)
    check_results = (
        build_warehouse(raw_df, warehouse, RUN_TIME, rules).by_rule().collect()
    )

    assert {result.status for result in check_results} == {"pass", "warn"}
    assert warehouse.check_history.read().count() == len(check_results) == 56
    row_counts = {result.relation: result.relation_rows for result in check_results}
    for table in warehouse.layers:
        assert_matches_sql(table.read(), statement(table.name), awkward_data)
        assert row_counts[table.name] == table.read().count()
