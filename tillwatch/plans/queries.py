"""Predefined queries that run the multi-step jobs over a data directory, in a scratch warehouse.

Incremental jobs run twice: at the previous run time, using only the raw rows loaded before
then, and again at the current run time.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_distinct,
    count_if,
    lit,
    to_date,
)

from tillwatch.functions.measures import sum_amounts, row_count
from tillwatch.functions.times import timestamp_literal
from tillwatch.ingest.archive import Archive
from tillwatch.models.operational import operational_transactions, add_load_metadata
from tillwatch.models.staging import is_valid, latest_versions
from tillwatch.plans import build, incremental, staleness, upkeep
from tillwatch.plans.totals import control_totals
from tillwatch.reports.dashboard import TimeRange
from tillwatch.run_times import LOAD_TIME, PREVIOUS_RUN_TIME, RUN_TIME
from tillwatch.session import with_small_splits
from tillwatch.sources.inputs import Inputs, split_by_arrival_time
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.scratch import materialize, allocate_scratch_folder
from tillwatch.starting_points import build_operational_view, create_scratch_warehouse
from tillwatch.warehouse import USER_BUCKET_LAYOUT, Warehouse

log = logging.getLogger(__name__)


def _split_at_previous_run(raw: DataFrame) -> list[DataFrame]:
    return split_by_arrival_time(raw, "created_at", [PREVIOUS_RUN_TIME])


def documents_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new documents, refresh every warehouse layer and return the fraud mart."""
    inputs = Inputs(with_small_splits(spark), data_dir)
    warehouse = create_scratch_warehouse(inputs)
    incremental.refresh_warehouse(warehouse, RUN_TIME)
    incremental.load_and_refresh(inputs.documents, warehouse, LOAD_TIME)
    return warehouse.fraud_mart.read().drop("last_loaded_at")


def refresh_daily_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table after a second run that recomputes only from the latest stored date onward."""
    raw = Inputs(spark, data_dir).raw
    table = Warehouse.scratch(spark).daily
    previous_raw, _ = _split_at_previous_run(raw)
    for raw_snapshot, run_time in ((previous_raw, PREVIOUS_RUN_TIME), (raw, RUN_TIME)):
        operational = operational_transactions(
            latest_versions(raw_snapshot, run_time), run_time
        )
        incremental.refresh_daily_from_high_water_mark(operational, table)
    return table.read()


def stale_daily_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates left stale by the high-water mark refresh, with their discrepancies."""
    stored_daily = refresh_daily_high_water_mark(spark, data_dir)
    return staleness.stale_daily_dates(
        stored_daily, build_operational_view(spark, data_dir)
    )


def publish_warehouse_layers(
    spark: SparkSession,
    data_dir: str,
    period: TimeRange = TimeRange.recent(PREVIOUS_RUN_TIME),
) -> DataFrame:
    """Return control totals for each layer's catalog view, queried with SQL after each of two builds."""
    spark = with_small_splits(spark)
    raw = Inputs(spark, data_dir).raw
    warehouse = Warehouse.scratch(spark)
    database = f"bank_{uuid4().hex}"
    warehouse.expose(database)
    period_row_count = count_if(period.holds("transaction_timestamp")).alias(
        "rows_since"
    )

    def run_build(
        run_number: int, raw_snapshot: DataFrame, run_time: datetime
    ) -> DataFrame:
        build.build_warehouse(raw_snapshot, warehouse, run_time, rules=[])
        views = {
            table.name: spark.sql(f"SELECT * FROM {database}.{table.name}")
            for table in warehouse.layers
        }
        totals = control_totals(views, operational_transactions=period_row_count)
        return materialize(totals.select(lit(run_number).alias("run"), "*"), "totals")

    return run_build(1, _split_at_previous_run(raw)[0], PREVIOUS_RUN_TIME).union(
        run_build(2, raw, RUN_TIME)
    )


def expire_old_months(
    spark: SparkSession, data_dir: str, cutoff_month: date = date(2024, 2, 1)
) -> DataFrame:
    """Return totals for the archive and each live table, before and after expiring months prior to ``cutoff_month``."""
    warehouse = create_scratch_warehouse(Inputs(spark, data_dir))
    archive = Archive(spark, allocate_scratch_folder(spark, "archive"))

    def compute_totals() -> DataFrame:
        live_tables = {
            table.name: table.read() for table in (warehouse.raw, *warehouse.layers)
        }
        return control_totals({"archive": archive.read()} | live_tables)

    build.build_warehouse(None, warehouse, RUN_TIME, rules=[])
    before = materialize(
        compute_totals().select("relation", col("relation_rows").alias("rows_before")),
        "totals",
    )
    upkeep.expire_months(warehouse, archive, cutoff_month, RUN_TIME)
    return before.join(
        compute_totals().toDF(
            "relation", "rows_after", "transactions_after", "amount_after"
        ),
        "relation",
    )


def compact_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a raw table with one file per event date and load date, and return totals and file counts by event date."""
    raw = Inputs(spark, data_dir).raw
    warehouse = Warehouse.scratch(spark)
    load_date = to_date("created_at")
    load_dates = raw.agg(collect_set(load_date)).first()[0]
    partition_id = array_position(lit(load_dates).cast("array<date>"), load_date).cast(
        "int"
    )
    warehouse.raw.regrouping(False).append(
        raw.repartitionById(len(load_dates) + 1, partition_id)
    )

    before = warehouse.raw.file_sizes()
    upkeep.compact_warehouse(warehouse)
    after = warehouse.raw.file_sizes()
    counts = [
        {"day": day, "files_before": len(before[day]), "files_after": len(after[day])}
        for day in after
    ]
    grouped_by_date = warehouse.raw.read().groupBy(
        warehouse.raw.layout.name().alias("day")
    )
    totals = grouped_by_date.agg(
        F.max(to_date("timestamp")).alias("event_date"),
        row_count().alias("row_count"),
        count_distinct(load_date).alias("load_days"),
        sum_amounts().alias("total_amount"),
    )
    file_counts = create_literal_df(
        spark, counts, "day string, files_before long, files_after long"
    )
    return totals.join(file_counts, "day").drop("day")
