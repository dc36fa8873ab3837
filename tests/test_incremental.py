"""Incremental loads must match a full rebuild, regardless of batch boundaries or where a run fails."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from tests.builders import (
    NOON,
    RUN_TIME,
    after,
    collect_by_key,
    make_document,
    make_document_df,
    make_operational_df,
    make_raw_row,
)
from tests.failures import crash_before_publishing
from tillwatch.models.daily import daily_aggregates
from tillwatch.models.profiles import PROFILE_INPUT, user_profiles
from tillwatch.operators import merge
from tillwatch.plans import incremental
from tillwatch.plans.staleness import stale_daily_dates

NEXT_RUN_TIME = RUN_TIME + timedelta(days=1)

FIRST_BATCH = [
    make_raw_row("stays", user_id="untouched"),
    make_raw_row("moves", user_id="former owner", timestamp=after(days=1)),
    make_raw_row("voided", user_id="loses one", timestamp=after(days=2)),
    make_raw_row("remains", user_id="loses one", timestamp=after(days=2)),
]
SECOND_BATCH = [
    make_raw_row(
        "stale", transaction_id="T-stays", timestamp=after(days=-9), amount=99
    ),
    make_raw_row(
        "moved", transaction_id="T-moves", user_id="new owner", timestamp=after(days=3)
    ),
    make_raw_row("void", transaction_id="T-voided", timestamp=after(days=4), amount=0),
]
THIRD_BATCH = [
    make_raw_row("late", user_id="new owner", timestamp=after(days=-5), is_fraud=True)
]

VERSIONS = st.tuples(
    st.sampled_from(["T1", " T1", "T2", "", None]), st.integers(0, 2), st.integers(0, 2)
)


def test_audit_detects_late_rows_missed_by_high_water_mark(spark, warehouse):
    late = make_raw_row("late", is_fraud=True)
    current = make_raw_row("current", timestamp=after(days=2))
    for rows in ([], FIRST_BATCH, [*FIRST_BATCH, late, current]):
        operational_df = make_operational_df(spark, *rows)
        incremental.refresh_daily_from_high_water_mark(operational_df, warehouse.daily)
    counts = collect_by_key(
        warehouse.daily.read(), "transaction_date", "total_transactions"
    )
    assert [counts[after(days=day).date()] for day in range(3)] == [1, 1, 3]
    assert stale_daily_dates(warehouse.daily.read(), operational_df).collect() == [
        (NOON.date(), 1, 1, 1, 10)
    ]


def test_correction_propagates_to_marts_after_post_load_crash(spark, warehouse):
    original = make_document("first", transaction_id="T1", is_fraud=True)
    correction = make_document("second", transaction_id="T1", timestamp=after(hours=1))
    incremental.load_and_refresh(make_document_df(spark, original), warehouse, RUN_TIME)
    assert warehouse.fraud_mart.read().count() == 2
    with crash_before_publishing(warehouse.latest):
        incremental.load_and_refresh(
            make_document_df(spark, original, correction), warehouse, NEXT_RUN_TIME
        )
    incremental.refresh_warehouse(warehouse, NEXT_RUN_TIME + timedelta(days=7))
    assert warehouse.fraud_mart.read().isEmpty()
    assert set(
        collect_by_key(
            warehouse.summary_mart.read(), "summary_type", "total_transactions"
        ).values()
    ) == {1}
