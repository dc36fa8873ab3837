import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.builders import (
    NOON,
    after,
    collect_by_key,
    make_document,
    make_document_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import run_sql
from tillwatch.models.daily import DAILY_KEY
from tillwatch.plain_sql import statement
from tillwatch.reports import dashboard, estimates, queries, service
from tillwatch.reports.dashboard import TimeRange


def test_metrics_are_zero_for_empty_input(spark):
    assert dashboard.headline_figures(make_raw_df(spark)).collect() == [(0, 0, 0, 0)]
    assert service.transaction_stats(make_document_df(spark)).collect() == [
        (0, 0, 0, 0, 0, 0)
    ]


def test_time_range_is_inclusive_and_supports_bucketing(spark):
    times = [
        after(microseconds=-1),
        NOON,
        after(minutes=5),
        after(days=1),
        after(days=1, microseconds=1),
    ]
    raw_df = make_raw_df(
        spark, *[make_raw_row(str(time), timestamp=time) for time in reversed(times)]
    )
    last_day = TimeRange.up_to(after(days=1))
    assert dashboard.transactions_over_time(raw_df, last_day).collect() == [
        (time, 1) for time in times[1:4]
    ]
    hourly_df = dashboard.transactions_over_time(raw_df, last_day, timedelta(hours=1))
    assert hourly_df.collect() == [(NOON, 2), (after(days=1), 1)]


def test_open_ended_time_range_includes_future_dated_rows(spark):
    raw_df = make_raw_df(
        spark,
        *(make_raw_row(str(days), timestamp=after(days=days)) for days in (-2, 0, 400)),
    )
    recent_df = raw_df.filter(
        dashboard.TimeRange(after(days=-1), None).holds("timestamp")
    )
    assert sorted(row.source_id for row in recent_df.collect()) == ["0", "400"]


def test_rankings_break_ties_by_code_point_with_nulls_last(spark):
    names = [None, "é", "a", "B"]
    raw_df = make_raw_df(
        spark,
        *[
            make_raw_row(str(name), user_id=name, merchant_category=name)
            for name in names
        ],
    )
    expected = {1: "B", 2: "a", 3: "é", 4: None}
    assert (
        collect_by_key(dashboard.top_users(raw_df), "position", "user_id") == expected
    )
    assert (
        collect_by_key(
            dashboard.fraud_by_category(raw_df), "position", "merchant_category"
        )
        == expected
    )
    assert (
        collect_by_key(
            dashboard.risk_by_category(raw_df), "position", "merchant_category"
        )
        == expected
    )


def test_panels_read_same_snapshot_during_append(spark, warehouse):
    warehouse.raw.append(make_raw_df(spark, make_raw_row("a")))
    snapshot_df = warehouse.raw.read()
    warehouse.raw.append(make_raw_df(spark, make_raw_row("b")))
    panels = dashboard.refresh_dashboard(snapshot_df, warehouse, TimeRange.up_to(NOON))
    assert (
        panels["headline_figures"].first().total_transactions
        == panels["recent_transactions"].count()
        == 1
    )


def test_transaction_stats_skip_invalid_amounts_and_do_not_overflow(spark):
    amounts = [1e300, 3e300, math.nan, -math.inf, None]
    documents = [
        make_document(str(amount), amount=amount, user_id=None) for amount in amounts
    ]
    [stats] = service.transaction_stats(
        make_document_df(spark, *documents, *documents)
    ).collect()
    assert stats == pytest.approx((5, 0, 0, 4e300, 2e300, 0))


@pytest.mark.parametrize(("limit", "expected"), [(3, "cba"), (100, "cbazy")])
def test_recent_documents_ignores_duplicates(spark, limit, expected):
    documents_df = make_document_df(
        spark,
        *[make_document("c", timestamp=after(hours=1))] * 200,
        *[make_document(name) for name in "ab"],
        *[make_document(name, timestamp=None) for name in "yz"],
    )
    actual = collect_by_key(
        service.recent_documents(documents_df, limit), "position", "transaction_id"
    )
    assert actual == {
        position: f"T-{name}" for position, name in enumerate(expected, 1)
    }


@pytest.mark.parametrize("limit", [0, 101])
def test_recent_documents_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 100"):
        service.recent_documents(make_document_df(spark), limit)


@pytest.fixture
def many(spark):
    """Return 60,000 transactions with amounts 1 to 60,000. One user has a third of the rows, another 0.5%."""
    return spark.range(60_000).selectExpr(
        "date_add(DATE '2024-01-28', CAST(id % 7 AS int)) AS transaction_date",
        *[f"CAST(NULL AS string) AS {column}" for column in DAILY_KEY[1:]],
        "CASE WHEN id < 20000 THEN 'hot' WHEN id < 20300 THEN 'warm' WHEN id < 20530 THEN 'mild'"
        " ELSE concat('U', id div 2) END AS user_id",
        "if(id % 2 = 0, '', NULL) AS merchant_name",
        "CAST(id + 1 AS decimal(15,2)) AS amount",
        "false AS is_fraud",
    )


def test_approximate_daily_aggregates_are_within_tolerance_for_large_groups(many):
    exact_rows = (
        many.groupBy("transaction_date")
        .agg(count_distinct("user_id"), F.median("amount"))
        .collect()
    )
    columns = "approx_unique_users", "approx_unique_merchants", "approx_median_amount"
    assert collect_by_key(
        estimates.approximate_daily_aggregates(many), "transaction_date", *columns
    ) == {
        day: (pytest.approx(user_count, rel=0.05), 1, pytest.approx(median, abs=600))
        for day, user_count, median in exact_rows
    }


def test_unique_users_rollup_counts_each_user_once_per_period(many):
    rollup_df = estimates.unique_users_rollup(estimates.daily_user_sketches(many))
    assert Counter(row.grain for row in rollup_df.collect()) == {
        "day": 7,
        "week": 2,
        "month": 2,
        "all_time": 1,
    }
    overall = rollup_df.filter("grain = 'all_time'").first()
    assert overall.total_transactions == 60_000
    assert overall.approx_unique_users == pytest.approx(
        many.select("user_id").distinct().count(), rel=0.05
    )


def test_amount_quantiles_have_bounded_rank_error(many):
    assert collect_by_key(
        estimates.amount_quantiles(many), "quantile", "approx_amount"
    ) == {
        quantile: pytest.approx(quantile * 60_000, abs=60)
        for quantile in estimates.QUANTILES
    }


def test_frequent_values_finds_heavy_hitters_in_high_cardinality_column(many):
    frequent_df = estimates.frequent_values(many, ["user_id", "merchant_name"])
    assert collect_by_key(frequent_df, "value", "approx_count") == pytest.approx(
        {"hot": 20_000, "warm": 300}, abs=60
    )


def test_approximate_queries_match_exact_results_on_dirty_data(spark, awkward_data):
    columns, values = run_sql(statement("operational_transactions"), awkward_data)
    rows = [dict(zip(columns, row)) for row in values]

    def group_values(column, *key_columns):
        groups = defaultdict(list)
        for row in rows:
            groups[tuple(row[name] for name in key_columns)].append(row[column])
        return groups

    daily_rows = queries.daily_aggregates_approx(spark, awkward_data).collect()
    assert {row[:5]: row.approx_unique_users for row in daily_rows} == {
        key: len(set(group))
        for key, group in group_values("user_id", *DAILY_KEY).items()
    }
    overall_df = queries.unique_users_rollup_approx(spark, awkward_data).filter(
        "grain = 'all_time'"
    )
    assert collect_by_key(overall_df, "country", "approx_unique_users") == {
        country: len(set(group))
        for (country,), group in group_values("user_id", "country").items()
    }
    amounts = group_values("amount", "currency", "is_fraud")
    for estimate in queries.amount_quantiles_approx(spark, awkward_data).collect():
        group = sorted(amounts[estimate.currency, estimate.is_fraud])
        rank = estimate.quantile * len(group)
        assert (
            group[max(math.floor(rank) - 1, 0)]
            <= estimate.approx_amount
            <= group[math.ceil(rank) - 1]
        )
    counts = Counter(row["user_id"] for row in rows)
    frequent_df = queries.frequent_values_approx(spark, awkward_data).filter(
        "dimension = 'user_id'"
    )
    assert collect_by_key(frequent_df, "value", "approx_count") == counts
