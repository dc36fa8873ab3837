"""Test physical plan properties that affect scalability but are not visible in results on small data."""

import re

import pyarrow.parquet as pq
import pytest

from tests.builders import NOON, after, make_operational_df, make_raw_df, make_raw_row
from tillwatch.catalog import discover_queries
from tillwatch.models.profiles import user_profiles
from tillwatch.plans.build import build_warehouse
from tillwatch.quality.default_rules import default_rules
from tillwatch.reports import lookups
from tillwatch.reports.dashboard import TimeRange


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Provide a function that returns the physical plan of a DataFrame or a named catalog query."""

    def explain(df_or_name) -> str:
        df = (
            discover_queries()[df_or_name](spark, small_data)
            if isinstance(df_or_name, str)
            else df_or_name
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("recent_transactions", 0),
        ("dashboard_kpis", 1),
        ("top_users", 1),
        ("staged_transactions", 1),
        ("amount_trend", 2),
        ("fraud_segments", 2),
        ("unaccepted_values", 2),
        ("user_history_features", 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert (steps(plan).count("Scan"), steps(plan).count("Exchange")) == (1, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_superseded_versions_are_dropped_before_the_shuffle(plan_of):
    operators = steps(plan_of("staged_transactions"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_unused_json_columns_are_pruned(plan_of):
    assert "_json" not in plan_of("amount_trend")
    assert re.findall(r"\w+_json(?=:string)", plan_of("fraud_segments")) == [
        "location_json"
    ]


def test_time_range_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(timestamp",
        plan_of("transactions_over_time"),
    )


def test_profiles_do_not_buffer_groups_in_memory(spark, plan_of):
    plan = plan_of(user_profiles(make_operational_df(spark, make_raw_row("a"))))
    assert not re.search(r"collect_|mode\(|Expand", plan)


def test_storage_layout_supports_partition_pruning_and_predicate_pushdown(
    spark, warehouse, plan_of
):
    rows = [
        make_raw_row(
            str(n), timestamp=after(days=n % 2), is_fraud=n == 0, user_id=f"U{9 - n}"
        )
        for n in range(6)
    ]
    warehouse.operational.replace(make_operational_df(spark, *rows))
    stored_df = warehouse.operational.read()
    time_range_plan = plan_of(
        lookups.filter_by_time_range(stored_df, TimeRange(NOON, after(hours=1)))
    )
    assert re.search(
        r"PartitionFilters:.*transaction_date#\d+ <= 2024-01-07", time_range_plan
    )
    assert "EqualTo(transaction_id,T-3)" in plan_of(
        lookups.filter_by_transaction_id(stored_df, "T-3")
    )
    [file] = warehouse.operational.read([str(NOON.date())]).inputFiles()
    assert pq.ParquetFile(file).read()["user_id"].to_pylist() == ["U5", "U7", "U9"]


def test_build_warehouse_stages_raw_rows_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_raw_df(spark, make_raw_row("a"))
    rules = [rule for rule in default_rules() if rule.relation == "staged_transactions"]
    build_warehouse(
        raw_df.mapInArrow(count_rows, raw_df.schema), warehouse, NOON, rules
    )
    assert rows_read.value == spark.table("staged_transactions").count() == 1
