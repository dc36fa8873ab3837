"""Warehouse storage maintenance: small-file compaction and archival of expired months.

Both jobs delete superseded files written by the current run. Older ones are listed by ``obsolete_folders``.
"""

import logging
import math
from collections.abc import Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from tillwatch.ingest.archive import Archive
from tillwatch.models.marts import FRAUD_THRESHOLD
from tillwatch.plans.incremental import refresh_warehouse
from tillwatch.plans.latest import forget_dates
from tillwatch.plans.report import BuildReport
from tillwatch.quality.rules import Rule
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.tables import LandingTable, PublishedTable
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact_files(
    table: LandingTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact date partitions that have more files than their size requires, and return those dates.

    Each output file gets its own task, so large partitions are split. All partitions are replaced atomically.
    """
    file_sizes = table.file_sizes()
    target_counts = {
        day: math.ceil(sum(file_sizes[day]) / target_bytes)
        for day in table.loaded_partitions()
    }
    to_compact = {
        day: count
        for day, count in target_counts.items()
        if len(file_sizes[day]) > count
    }
    if to_compact:
        offsets = accumulate(to_compact.values(), initial=0)
        plan_rows = [
            {"_day": day, "_files": to_compact[day], "_first": offset}
            for day, offset in zip(to_compact, offsets)
        ]
        # The plan has one row per date, so it is small enough to broadcast.
        plan = broadcast(
            create_literal_df(
                table.spark, plan_rows, "_day string, _files int, _first int"
            )
        )
        partition_id = col("_first") + pmod(F.hash(table.key), "_files")
        joined = table.read(to_compact).join(plan, table.layout.name() == col("_day"))
        repartitioned = joined.repartitionById(
            sum(to_compact.values()), partition_id
        ).select(*table.schema.names)
        table.regrouping(False).replace_partitions(repartitioned, to_compact)
    log.info("compacted %d dates of %s", len(to_compact), table.name)
    return sorted(to_compact)


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact the raw table's files, and merge pending revisions into the latest-version and profile tables."""
    dates = compact_files(warehouse.raw, target_bytes)
    warehouse.latest.compact()
    warehouse.profiles.compact()
    warehouse.settle()
    return dates


def _partitions_before(table: PublishedTable, cutoff: date) -> list[str]:
    # Only years beyond 9999 have a leading plus sign, which would sort them before the cutoff.
    return [
        name
        for name in table.partitions()
        if name < cutoff.isoformat() and not name.startswith("+")
    ]


def expire_months(
    warehouse: Warehouse,
    archive: Archive,
    cutoff_month: date,
    run_time: datetime,
    rules: Sequence[Rule] = (),
    fraud_threshold: float = FRAUD_THRESHOLD,
) -> BuildReport:
    """Archive raw rows from months before ``cutoff_month`` and delete them from every layer.

    A transaction's current version has its latest event time, so it expires last and retained dates don't change.
    Each step is idempotent, and rows are dropped from the raw table only after they are archived, so an
    interrupted run is safe to retry.
    """
    cutoff = cutoff_month.replace(day=1)
    if expired := _partitions_before(warehouse.raw, cutoff):
        archive.add(warehouse.raw.read(expired))
        warehouse.raw.drop_partitions(expired)
    warehouse.latest.compact()
    if warehouse.latest.exists() and (
        expired := _partitions_before(warehouse.latest, cutoff)
    ):
        forget_dates(warehouse, expired)
    return refresh_warehouse(warehouse, run_time, rules, fraud_threshold)
