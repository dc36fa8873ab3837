"""Test that user snapshots and stream scoring scale by adding tasks while task size stays bounded."""

import math

import pytest

from tests.builders import make_operational_df, make_raw_row
from tests.workload import get_max_rows_per_file, make_session_with_task_rows
from tillwatch.operators.skew import HotKeys, get_shuffle_partitions
from tillwatch.scoring.signals import CONTEXT_ATTRIBUTES, UserSnapshot
from tillwatch.streaming import queries


def test_snapshot_aggregation_limits_rows_per_task(spark, warehouse):
    rows = [
        make_raw_row(str(n), user_id=f"U{n}", **dict.fromkeys(CONTEXT_ATTRIBUTES, "x"))
        for n in range(600)
    ]
    UserSnapshot(warehouse).take(
        make_operational_df(make_session_with_task_rows(spark, 150), *rows)
    )
    snapshot_df = warehouse.published("user_snapshot").read()
    assert snapshot_df.count() == 3600
    assert get_max_rows_per_file(snapshot_df) <= 250


def test_snapshot_has_one_total_per_value_for_hot_key(spark, warehouse, tiny_slices):
    rows = [
        make_raw_row(str(n), user_id="busy", country="UK" if n % 3 else "USA")
        for n in range(300)
    ]
    operational_df = make_operational_df(
        spark, *rows, make_raw_row("other", user_id="quiet", country=None)
    )
    assert HotKeys.find(operational_df, "user_id")
    UserSnapshot(warehouse).take(operational_df)
    expected = [
        ("busy", "any", "", 300),
        ("busy", "country", "UK", 200),
        ("busy", "country", "USA", 100),
        ("quiet", "any", "", 1),
    ]
    actual = sorted(map(tuple, warehouse.published("user_snapshot").read().collect()))
    assert actual == [
        (*row, pytest.approx(row[-1] * math.log1p(10))) for row in expected
    ]


def test_stream_scoring_scales_shuffle_partitions_with_lookup_count(
    spark, awkward_data, monkeypatch
):
    replayed_dfs = []
    monkeypatch.setattr(queries, "train", lambda *_: None)
    monkeypatch.setattr(queries, "replay", lambda df, *_: replayed_dfs.append(df))
    queries.stream_fraud_scoring(make_session_with_task_rows(spark, 100), awkward_data)
    [documents_df] = replayed_dfs
    assert (
        documents_df.count()
        * len(CONTEXT_ATTRIBUTES)
        / get_shuffle_partitions(documents_df.sparkSession)
        <= 100
    )
