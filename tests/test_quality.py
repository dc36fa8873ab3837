"""Every data quality check must detect an injected fault and pass on valid boundary values."""

from dataclasses import replace

import pytest

from tests.builders import (
    NOON,
    RUN_TIME,
    after,
    collect_by_key,
    frame,
    make_operational_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_same_rows
from tillwatch.plain_sql import statement
from tillwatch.quality import drift, monitoring, queries
from tillwatch.quality.corrections import transaction_corrections

GROUP_SCHEMA = (
    "id string, code string, total_transactions long, frauds long, fraud_rate double, "
    "total_amount double, avg_amount double, min_amount double, max_amount double"
)
GROUP_ROWS = [
    ("a", "ok", 4, 1, 0.26, 1.0, 1.0, 0.0, 1.0),
    ("a", "OK", 4, 1, 0.5, 1.0, 1.0, -0.01, 1.0),
    ("a", "OK", 0, 0, 1.0, None, None, None, None),
    (None, "", 1, 1, 1.5, 1.0, 1.0, 1.0, 1.0),
    (None, None, 1, 0, None, 1.0, 1.0, 1.0, 1.0),
]


def test_missing_day_and_fraud_spike_are_flagged_as_anomalies(spark):
    rows = [
        make_raw_row(
            f"{day}-{n}", timestamp=after(days=day), is_fraud=n == 0 or day == 19
        )
        for day in range(21)
        for n in range(10 + day % 2)
        if day != 16
    ]
    scored_df = monitoring.metric_anomalies(
        monitoring.daily_metrics(make_operational_df(spark, *rows))
    )
    outage_date = after(days=16).date()
    fraud_spike_date = after(days=19).date()
    assert_same_rows(
        scored_df.filter("is_anomaly").select("metric", "metric_date"),
        [
            ("volume", outage_date),
            ("amount", outage_date),
            ("fraud_rate", fraud_spike_date),
        ],
    )


@pytest.mark.parametrize(
    ("frauds", "level"), [(998, "ok"), (999, "warning"), (1999, "critical")]
)
def test_alert_levels_use_rounded_percentage(spark, frauds, level):
    counts_df = frame(
        spark, [(20_000, frauds)], "total_transactions long, fraud_transactions long"
    )
    assert monitoring.with_alert_level(counts_df).first().level == level


def test_paused_load_is_reported_as_gap_with_backlog(spark):
    rows = [
        make_raw_row(str(minutes), created_at=after(minutes=minutes))
        for minutes in (1, 31, 151, 152, 180)
    ]
    assert monitoring.load_gaps(make_raw_df(spark, *rows)).collect() == [
        (after(minutes=60), after(minutes=150), 3, 2, 152 * 60)
    ]


def test_corrections_list_changed_fields_per_version(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row("first", transaction_id="T"),
        make_raw_row("resent", transaction_id=" T", currency="usd"),
        make_raw_row(
            "fixed",
            transaction_id="T",
            timestamp=RUN_TIME,
            created_at=NOON,
            amount=4,
            user_id="U2",
        ),
        make_raw_row("alone"),
    )
    columns = (
        "previous_source_id",
        "changed_fields",
        "amount_change",
        "overtook_previous",
    )
    assert collect_by_key(
        transaction_corrections(raw_df, RUN_TIME), "source_id", *columns
    ) == {
        "resent": ("first", "", 0, False),
        "fixed": ("resent", "user_id,amount", -6, True),
    }


def test_detects_schema_drift_in_json_lines(spark):
    before_df = frame(
        spark, [('{"a": 1, "b": {"c": "x"}, "d": null}',), ("[1]",)], "line string"
    )
    after_df = frame(
        spark, [('{"a": "1", "b": {}, "d": []}',), ('{"a": 2}',)], "line string"
    )
    changes_df = drift.schema_drift(before_df, after_df)
    assert collect_by_key(
        changes_df, "path", "change", "types_after", "lines_after"
    ) == {
        "a": ("retyped", "number,string", 2),
        "b": ("unchanged", "object", 1),
        "b.c": ("removed", None, 0),
        "d": ("added", "array", 1),
    }


def test_detects_schema_drift_in_table_columns(spark):
    before_df = frame(spark, [], "a int, b int, c int")
    after_df = frame(spark, [], "b int, c long, d int")
    expected = {"a": "removed", "b": "unchanged", "c": "retyped", "d": "added"}
    assert (
        collect_by_key(drift.column_drift(before_df, after_df), "path", "change")
        == expected
    )
