"""Predefined queries that replay a data folder through a streaming job and return its output.

Each job is stopped after every batch and resumes from its checkpoint.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.models.profiles import user_totals
from tillwatch.operators.skew import session_with_task_row_limit
from tillwatch.plans.incremental import refresh_daily, refresh_profiles
from tillwatch.run_times import PREVIOUS_RUN_TIME
from tillwatch.scoring import signals
from tillwatch.scoring.model import train
from tillwatch.session import with_small_splits
from tillwatch.sources.inputs import Inputs, split_by_arrival_time
from tillwatch.sources.scratch import materialize, allocate_scratch_folder
from tillwatch.starting_points import (
    materialize_operational_columns,
    build_operational_view,
    create_scratch_warehouse,
)
from tillwatch.streaming import alerts, figures, loading, scoring
from tillwatch.streaming.runner import StreamRun, replay_batches, replay
from tillwatch.warehouse import Warehouse


def _run_job_and_read_table(
    job: Callable[..., StreamingQuery], raw: DataFrame
) -> DataFrame:
    table = Warehouse.scratch(raw.sparkSession).published(job.__name__)
    replay(raw, "created_at", partial(job, table=table))
    return table.read()


def _read_raw_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Inputs(spark, data_dir).raw.select(
        "created_at", "timestamp", "is_fraud", *columns
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each document into the raw table exactly once, including late arrivals, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    replay(inputs.documents, "stored_at", partial(loading.ingest, warehouse=warehouse))
    return warehouse.raw.read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document stream using a two-hour watermark."""
    output_dir = allocate_scratch_folder(spark, "documents")

    def job(documents: DataFrame, run: StreamRun) -> StreamingQuery:
        output_columns = (
            "_id stored_at timestamp transaction_id user_id amount is_fraud".split()
        )
        return run.append_files(
            loading.deduplicate_documents(documents.select(*output_columns)), output_dir
        )

    replay(Inputs(spark, data_dir).documents, "stored_at", job)
    return spark.read.parquet(output_dir)


def stream_refresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table, refreshed incrementally from a stream of raw rows."""
    spark = with_small_splits(spark)
    warehouse = Warehouse.scratch(spark)
    job = partial(loading.refresh, warehouse=warehouse, refresh_tables=refresh_daily)
    replay(Inputs(spark, data_dir).raw, "created_at", job)
    return warehouse.daily.read().drop("last_loaded_at")


def stream_refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table, refreshed incrementally from a stream of raw rows."""
    spark = with_small_splits(spark)
    warehouse = Warehouse.scratch(spark)
    job = partial(loading.refresh, warehouse=warehouse, refresh_tables=refresh_profiles)
    replay(Inputs(spark, data_dir).raw, "created_at", job)
    return warehouse.profiles.read().drop("last_loaded_at")


def stream_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs incrementally, without rescanning the table."""
    return _run_job_and_read_table(
        figures.headline, _read_raw_events(spark, data_dir, "amount")
    )


def stream_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity for each finalized hourly window, using a two-hour watermark for late events."""
    output_dir = allocate_scratch_folder(spark, "hours")
    replay(
        _read_raw_events(spark, data_dir),
        "created_at",
        partial(figures.hourly_activity, folder=output_dir),
    )
    return spark.read.parquet(output_dir)


def stream_activity_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity over 24-hour windows that slide hourly."""
    return _run_job_and_read_table(
        figures.sliding_activity, _read_raw_events(spark, data_dir, "amount")
    )


def stream_daily_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming daily counts and approximate distinct users per day."""
    return _run_job_and_read_table(
        figures.daily_users, _read_raw_events(spark, data_dir, "user_id")
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's running totals and last known country, device type and IP address."""
    output_dir = allocate_scratch_folder(spark, "user-features")
    replay(
        Inputs(spark, data_dir).raw,
        "created_at",
        partial(figures.user_features, folder=output_dir),
    )
    return figures.read_latest_user_features(spark, output_dir)


def stream_fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in the document stream whose fraud percentage triggers an alert."""
    warehouse = Warehouse.scratch(spark)
    job = partial(alerts.watch_fraud_rate, warehouse=warehouse)
    replay(Inputs(spark, data_dir).documents, "stored_at", job)
    return alerts.get_hourly_alerts_table(warehouse).read()


def stream_high_risk_user_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each streamed document from a user on the fraud mart's high-risk list."""
    warehouse = Warehouse.scratch(spark)
    watch_list = materialize(
        alerts.watch_list(user_totals(build_operational_view(spark, data_dir))),
        "watch-list",
    )
    job = partial(alerts.watch_users, warehouse=warehouse, watched=watch_list)
    replay(Inputs(spark, data_dir).documents, "stored_at", job)
    return alerts.user_alerts(warehouse).read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on warehouse data and return the fraud probability of each new document."""
    operational = materialize_operational_columns(spark, data_dir, signals.SIGNAL_INPUT)
    # Size parallelism for both the stored rows that each batch joins against and the batch's own lookups.
    lookup_count = Inputs(spark, data_dir).documents.count() * signals.VALUES_PER_ROW
    spark = session_with_task_row_limit(operational.sparkSession, lookup_count)
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    training_df = materialize(signals.labelled_examples(operational), "examples")
    model_path = warehouse.path("model")
    train(training_df, signals.snapshot_signals(), model_path)
    signals.UserSnapshot(warehouse).take(operational)
    job = partial(
        scoring.score_documents,
        warehouse=warehouse,
        model_path=model_path,
        known_raw=inputs.raw,
    )
    replay(inputs.documents, "stored_at", job)
    return scoring.live_scores(warehouse).read()
