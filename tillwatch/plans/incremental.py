"""Incremental warehouse refresh that recomputes only the data affected by new raw rows.

Each table records which version of the latest-version table it has processed, and resumes from
there. After an interruption or a failed check, the next run completes the remaining work.

Medians, modes and distinct counts aren't additive, so affected dates and users are fully recomputed.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.ingest.load import LoadReport, load_documents
from tillwatch.models.daily import DAILY_INPUT, DAILY_KEY, daily_aggregates
from tillwatch.models.marts import FRAUD_THRESHOLD, fraud_analysis, transaction_summary
from tillwatch.models.operational import valid_with_bands
from tillwatch.models.profiles import PROFILE_INPUT, user_profiles
from tillwatch.models.staging import STAGED_COLUMNS
from tillwatch.operators.concurrency import run_concurrently
from tillwatch.operators.merge import build_key_filter
from tillwatch.plans.gate import (
    Layer,
    Relation,
    conclude,
    publish_checked,
    stored_layer,
)
from tillwatch.plans.latest import Backlog, merged_raw_version, upsert_latest
from tillwatch.plans.report import RAW, STAGED, BuildReport
from tillwatch.quality.rules import Rule
from tillwatch.sources.scratch import ScratchTable
from tillwatch.sources.tables import PublishedTable
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)


def _refresh_dates(
    warehouse: Warehouse, table: PublishedTable, model: Callable[[DataFrame], DataFrame]
) -> None:
    backlog = Backlog.of(table, warehouse)
    if backlog.needs_rebuild:
        table.replace(model(warehouse.latest.read()), latest_version=backlog.version)
    elif dates := sorted(backlog.dates):
        table.replace_partitions(
            model(warehouse.latest.read(dates)), dates, latest_version=backlog.version
        )
        log.info("refreshed %d dates of %s", len(dates), table.name)


def refresh_operational(warehouse: Warehouse) -> None:
    """Overwrite affected operational partitions. The source is also partitioned by date, so there is no shuffle."""
    _refresh_dates(warehouse, warehouse.operational.regrouping(False), valid_with_bands)


def refresh_daily(warehouse: Warehouse) -> None:
    """Recompute the affected date partitions of the daily table, dropping any that become empty."""
    _refresh_dates(
        warehouse,
        warehouse.daily,
        lambda latest: daily_aggregates(valid_with_bands(latest)),
    )


def refresh_profiles(warehouse: Warehouse) -> None:
    """Upsert changed users' profiles from their full history, deleting those with no valid transactions."""
    table = warehouse.profiles
    backlog = Backlog.of(warehouse.profiles, warehouse)
    if backlog.needs_rebuild:
        operational = valid_with_bands(warehouse.latest.read()).select(*PROFILE_INPUT)
        table.replace(user_profiles(operational), latest_version=backlog.version)
    elif backlog.dates:
        with ScratchTable(backlog.users(), "users") as changed_users:
            transactions = warehouse.latest.read(
                keep=build_key_filter(changed_users.rows, "user_id", may_be_hot=True)
            )
            with ScratchTable(
                valid_with_bands(transactions).select(*PROFILE_INPUT), "histories"
            ) as histories:
                table.revise(
                    user_profiles(histories.rows),
                    changed_users.rows,
                    latest_version=backlog.version,
                )
        log.info("refreshed the profiles of %d users", changed_users.size)


def refresh_marts(
    warehouse: Warehouse, fraud_threshold: float = FRAUD_THRESHOLD
) -> None:
    """Fully rebuild each mart, unless its source table versions and the fraud threshold are unchanged."""
    sources = [warehouse.daily.version, warehouse.profiles.version, fraud_threshold]
    models = {
        warehouse.fraud_mart: partial(fraud_analysis, fraud_threshold=fraud_threshold),
        warehouse.summary_mart: transaction_summary,
    }

    def rebuild_if_stale(mart: PublishedTable) -> None:
        if mart.notes().get("sources") != sources:
            mart.replace(
                models[mart](warehouse.daily.read(), warehouse.profiles.read()),
                sources=sources,
            )

    run_concurrently(
        warehouse.spark, [partial(rebuild_if_stale, mart) for mart in models]
    )


def refresh_daily_from_high_water_mark(
    operational: DataFrame, table: PublishedTable
) -> None:
    """Recompute the daily table from its latest stored date onward, and upsert without deleting.

    This doesn't require the latest-version table, but misses late-arriving rows and corrections for earlier dates.
    """
    if table.exists() and (dates := table.partitions()):
        operational = operational.filter(
            col("transaction_date") >= lit(max(dates)).cast("date")
        )
    with ScratchTable(operational.select(*DAILY_INPUT), "recent") as recent:
        table.merge(daily_aggregates(recent.rows), DAILY_KEY)


def _iter_refreshed_layers(
    warehouse: Warehouse, raw: Relation, fraud_threshold: float
) -> Iterator[Layer]:
    staged = warehouse.latest.read().select(*STAGED_COLUMNS)
    staged.createOrReplaceTempView(STAGED)
    yield {RAW: raw, STAGED: Relation(lambda: staged, warehouse.latest)}

    refresh_operational(warehouse)
    yield stored_layer(warehouse.operational)

    run_concurrently(
        warehouse.spark,
        [partial(refresh_daily, warehouse), partial(refresh_profiles, warehouse)],
    )
    yield stored_layer(warehouse.daily, warehouse.profiles)

    refresh_marts(warehouse, fraud_threshold)
    yield stored_layer(warehouse.fraud_mart, warehouse.summary_mart)


def refresh_layers(
    warehouse: Warehouse,
    rules: Sequence[Rule] = (),
    fraud_threshold: float = FRAUD_THRESHOLD,
    raw: Relation | None = None,
) -> BuildReport:
    """Refresh each layer from the latest-version table, gated by its data quality checks."""
    layers = _iter_refreshed_layers(
        warehouse, raw or Relation.stored(warehouse.raw), fraud_threshold
    )
    return publish_checked(layers, warehouse, rules)


def refresh_warehouse(
    warehouse: Warehouse,
    run_time: datetime,
    rules: Sequence[Rule] = (),
    fraud_threshold: float = FRAUD_THRESHOLD,
) -> BuildReport:
    """Refresh every layer from the warehouse's raw table. The first run builds the layers.

    New rows are detected by file rather than by timestamp, so slow loads and backfills are never
    missed. ``rules`` gate the layers as they do in a full build.
    """
    merged_version = merged_raw_version(warehouse)
    raw_version = warehouse.raw.version
    if merged_version < raw_version or not warehouse.latest.exists():
        upsert_latest(
            warehouse.raw.changed_since(merged_version),
            warehouse,
            run_time,
            raw_version,
        )
    return conclude(refresh_layers(warehouse, rules, fraud_threshold), run_time)


def load_and_refresh(
    documents: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    rules: Sequence[Rule] = (),
    fraud_threshold: float = FRAUD_THRESHOLD,
) -> LoadReport:
    """Load documents, including late-arriving ones, into the raw table and refresh all downstream layers."""
    report = load_documents(documents, warehouse, run_time)
    refresh_warehouse(warehouse, run_time, rules, fraud_threshold)
    return report
