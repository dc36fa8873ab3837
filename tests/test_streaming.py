"""Test streaming jobs one batch at a time, restarting from the checkpoint between batches."""

import os
import time
from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    after,
    make_arrow_table,
    collect_by_key,
    make_document,
    make_document_df,
    make_raw_df,
    make_raw_row,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.failures import crash_after_batch, crash_before_publishing
from tillwatch.plain_sql import statement
from tillwatch.plans.incremental import refresh_daily
from tillwatch.schemas import STORED_DOCUMENT
from tillwatch.streaming import alerts, figures, loading, queries
from tillwatch.streaming.runner import StreamRun, read_file_stream


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends input rows, runs a job on all available data and returns its query."""

    def run_batch(job, batch_df):
        input_dir = str(tmp_path / "inbox")
        batch_df.coalesce(1).write.parquet(input_dir, "append")
        stream_df = read_file_stream(
            spark, input_dir, batch_df.schema, state_partitions=2
        )
        query = job(stream_df, StreamRun(str(tmp_path / "checkpoint")))
        query.awaitTermination()
        return query

    return run_batch


def count_state_rows(query) -> int:
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_stream_ingest_matches_batch_load(spark, awkward_data):
    loaded_df = queries.stream_ingest(spark, awkward_data)
    expected_sql = (
        f"SELECT * EXCLUDE (created_at) FROM ({statement('fully_loaded_raw')})"
    )
    assert_matches_sql(loaded_df.drop("created_at"), expected_sql, awkward_data)
    assert loaded_df.filter("created_at IS NULL").isEmpty()


def test_deduplicates_across_batches_and_evicts_expired_state(spark, feed, tmp_path):
    sink = str(tmp_path / "sink")

    def job(documents_df, runner):
        return runner.append_files(loading.deduplicate_documents(documents_df), sink)

    null_timestamp_doc = make_document("timeless", timestamp=None, stored_at=NOON)
    before_expiry_doc = make_document(
        "almost two hours on", stored_at=after(hours=2, seconds=-1)
    )
    epoch_doc = make_document("unset clock", stored_at=datetime(1970, 1, 1))
    feed(
        job,
        make_document_df(
            spark, epoch_doc, null_timestamp_doc, null_timestamp_doc, before_expiry_doc
        ),
    )
    query = feed(
        job,
        make_document_df(
            spark,
            null_timestamp_doc,
            make_document("later", stored_at=after(hours=2, seconds=1)),
        ),
    )
    output_ids = sorted(row["_id"] for row in spark.read.parquet(sink).collect())
    assert output_ids == ["almost two hours on", "later", "timeless", "unset clock"]
    assert count_state_rows(query) == 2


def test_headline_metrics_count_retried_batch_once(spark, feed, warehouse):
    table = warehouse.published("headline")
    job = partial(figures.headline, table=table)
    feed(job, make_raw_df(spark, make_raw_row("a", is_fraud=True)))
    with crash_before_publishing(table):
        feed(job, make_raw_df(spark, make_raw_row("b", amount=-4, is_fraud=None)))
    assert table.read().collect() == [(1, 1, 100, 10)]
    feed(job, make_raw_df(spark))
    assert table.read().collect() == [(2, 1, 50, 6)]


def test_closed_hourly_window_is_emitted_once_and_evicted(spark, feed, tmp_path):
    sink = str(tmp_path / "sink")
    job = partial(figures.hourly_activity, folder=sink)
    feed(
        job,
        make_raw_df(
            spark,
            make_raw_row("a"),
            make_raw_row("b", timestamp=after(hours=3, seconds=-1)),
        ),
    )
    feed(
        job,
        make_raw_df(
            spark,
            make_raw_row("in time", is_fraud=True),
            make_raw_row("c", timestamp=after(hours=3)),
        ),
    )
    query = feed(job, make_raw_df(spark, make_raw_row("too late")))
    assert_same_rows(spark.read.parquet(sink), [(NOON, 2, 1)])
    assert count_state_rows(query) == 2


def test_closed_hourly_windows_drop_only_late_rows(spark, awkward_data):
    _, rows = run_sql(
        "SELECT timestamp, created_at FROM transactions_raw", awkward_data
    )
    watermark_delay = timedelta(hours=2)
    min_counts = Counter()
    max_counts = Counter()
    max_event_time = max(event_time for event_time, _ in rows)
    for event_time, load_time in rows:
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        if hour + timedelta(hours=1) + watermark_delay <= max_event_time:
            max_counts[hour] += 1
            min_counts[hour] += event_time + watermark_delay > max(
                ts for ts, created_at in rows if created_at <= load_time
            )
    hourly_df = queries.stream_activity_hourly(spark, awkward_data)
    assert min_counts.total() > 100
    assert (
        min_counts
        <= Counter(collect_by_key(hourly_df, "window_start", "transactions"))
        <= max_counts
    )


def test_daily_transaction_counts_are_exact_and_user_counts_approximate(
    spark, medium_data
):
    expected_sql = "SELECT timestamp::DATE, count(*), count(DISTINCT user_id) FROM transactions_raw GROUP BY 1"
    daily_df = queries.stream_daily_users_approx(spark, medium_data)
    assert collect_by_key(
        daily_df, "event_date", "total_transactions", "approx_unique_users"
    ) == {
        day: (row_count, pytest.approx(user_count, rel=0.05))
        for day, row_count, user_count in run_sql(expected_sql, medium_data)[1]
    }


def test_user_features_emit_only_changed_users_and_handle_out_of_order_events(
    spark, feed, tmp_path
):
    sink = str(tmp_path / "features")
    job = partial(figures.user_features, folder=sink)
    feed(
        job,
        make_raw_df(
            spark, make_raw_row("b", country=None), make_raw_row("other", user_id="U2")
        ),
    )
    feed(
        job,
        make_raw_df(
            spark, make_raw_row("a", country="Peru"), make_raw_row("invalid", amount=0)
        ),
    )
    latest_df = figures.read_latest_user_features(spark, sink)
    assert collect_by_key(latest_df, "user_id", "event_count", "last_country") == {
        "U1": (2, None),
        "U2": (1, "UK"),
    }
    assert spark.read.parquet(sink).count() == 3


def test_alert_is_raised_and_cleared_across_crashes(spark, feed, warehouse):
    job = partial(alerts.watch_fraud_rate, warehouse=warehouse)
    table = alerts.get_hourly_alerts_table(warehouse)
    fraud_doc = make_document("fraud", is_fraud=True)
    non_fraud_docs = [make_document(str(n)) for n in range(20)]
    with crash_before_publishing(alerts.hourly_counts(warehouse)):
        feed(job, make_document_df(spark, fraud_doc, *non_fraud_docs[:9]))
    feed(job, make_document_df(spark, fraud_doc, *non_fraud_docs[:19]))
    assert table.read().collect() == [(NOON, 20, 1, 5, "warning")]
    with crash_before_publishing(table):
        feed(job, make_document_df(spark, *non_fraud_docs))
    feed(job, make_document_df(spark))
    assert alerts.hourly_counts(warehouse).read().collect() == [(NOON, 21, 1)]
    assert table.read().isEmpty()


def test_batch_merged_before_crash_updates_daily_table_on_restart(
    spark, feed, warehouse
):
    job = partial(loading.refresh, warehouse=warehouse, refresh_tables=refresh_daily)
    feed(job, make_raw_df(spark, make_raw_row("a")))
    with crash_before_publishing(warehouse.daily):
        feed(
            job,
            make_raw_df(
                spark,
                make_raw_row(
                    "b", transaction_id="T-a", timestamp=after(days=1), amount=7
                ),
            ),
        )
    feed(job, make_raw_df(spark))
    assert collect_by_key(
        warehouse.daily.read(), "transaction_date", "total_amount"
    ) == {after(days=1).date(): 7}


def test_late_arriving_file_with_old_mtime_is_ingested_once(
    spark, feed, warehouse, tmp_path
):
    job = partial(loading.ingest, warehouse=warehouse)
    feed(job, make_document_df(spark, make_document("new")))
    restored_path = tmp_path / "inbox" / "restored.parquet"
    old_mtime = time.time() - 30 * 86_400
    pq.write_table(
        make_arrow_table([make_document("restored")], STORED_DOCUMENT), restored_path
    )
    os.utime(restored_path, (old_mtime, old_mtime))
    feed(job, make_document_df(spark))
    assert collect_by_key(warehouse.raw.read(), "source_id", "user_id") == {
        "new": "U1",
        "restored": "U1",
    }


def test_user_feature_updates_are_idempotent_on_batch_retry(spark, feed, tmp_path):
    sink = str(tmp_path / "features")
    job = partial(figures.user_features, folder=sink)
    with crash_after_batch():
        feed(job, make_raw_df(spark, make_raw_row("a")))
    feed(job, make_raw_df(spark, make_raw_row("b")))
    assert collect_by_key(spark.read.parquet(sink), "batch", "event_count") == {
        0: 1,
        1: 2,
    }


def test_state_partition_count_does_not_affect_shared_session(spark, feed, warehouse):
    query = feed(
        partial(figures.daily_users, table=warehouse.published("days")),
        make_raw_df(spark, make_raw_row("a")),
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
