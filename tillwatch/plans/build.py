"""Full build: rebuild every layer from raw data, validating each before starting the next."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.models.marts import FRAUD_THRESHOLD
from tillwatch.plans.gate import Relation, conclude
from tillwatch.plans.incremental import refresh_layers
from tillwatch.plans.latest import rebuild_latest
from tillwatch.plans.report import BuildReport
from tillwatch.quality.rules import Rule
from tillwatch.warehouse import Warehouse


def build_warehouse(
    raw_df: DataFrame | None,
    warehouse: Warehouse,
    run_time: datetime,
    rules: Sequence[Rule],
    fraud_threshold: float = FRAUD_THRESHOLD,
) -> BuildReport:
    """Rebuild and validate the layers in order from ``raw_df``, or from the warehouse's raw table if None.

    Raw rows are staged once into the latest-version table, from which an incremental refresh can resume. The
    staging layer is a view of that table. Check results are logged in the warehouse's history.

    If a check fails, its layer stays published, its violations are stored, downstream layers keep
    their last valid data, and :class:`QualityGateError` is raised. Each table is replaced
    atomically, so an interrupted build can safely be rerun.
    """
    raw_version = warehouse.raw.version if raw_df is None else 0
    source = (
        Relation.stored(warehouse.raw) if raw_df is None else Relation(lambda: raw_df)
    )
    rebuild_latest(source.read(), warehouse, run_time, raw_version)
    return conclude(refresh_layers(warehouse, rules, fraud_threshold, source), run_time)
