"""Inputs for the predefined queries, derived from the raw table in a data folder.

A live warehouse already has these materialized and passes its own tables to the same jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models.operational import operational_transactions
from tillwatch.models.staging import latest_versions
from tillwatch.operators.skew import session_with_task_row_limit
from tillwatch.run_times import RUN_TIME
from tillwatch.sources.inputs import Inputs
from tillwatch.sources.scratch import materialize
from tillwatch.warehouse import Warehouse


def build_operational_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the operational layer as a lazy DataFrame, for jobs that read it once."""
    return operational_transactions(
        latest_versions(Inputs(spark, data_dir).raw, RUN_TIME), RUN_TIME
    )


def materialize_operational_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Materialize selected columns of the operational layer, for jobs that read them repeatedly.

    The result is built in a session with parallelism sized for the raw table, which downstream steps inherit.
    """
    spark = session_with_task_row_limit(spark, Inputs(spark, data_dir).raw.count())
    return materialize(
        build_operational_view(spark, data_dir).select(*dict.fromkeys(columns)),
        "operational",
    )


def create_scratch_warehouse(inputs: Inputs) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the input raw table."""
    warehouse = Warehouse.scratch(inputs.spark)
    warehouse.raw.append(inputs.raw)
    return warehouse
