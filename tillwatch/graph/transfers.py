"""The directed transfer graph, with edges from payer to payee."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tillwatch.functions import is_non_empty
from tillwatch.models.marts import FRAUD_THRESHOLD
from tillwatch.operators.skew import LANE, HotKeys, estimate_partition_count
from tillwatch.sources.scratch import ScratchTable


def filter_valid_transfers(transfers: DataFrame) -> DataFrame:
    """Add trimmed ``payer`` and ``payee`` ids and keep transfers where they are non-empty and differ."""
    trimmed = transfers.withColumns(
        {"payer": trim("from_user_id"), "payee": trim("to_user_id")}
    )
    return trimmed.filter(
        is_non_empty("payer") & is_non_empty("payee") & (col("payer") != col("payee"))
    )


def build_transfer_edges(transfers: DataFrame) -> DataFrame:
    """Return one edge per distinct (payer, payee) pair."""
    return filter_valid_transfers(transfers).select("payer", "payee").distinct()


def fraud_users(profiles: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """Return the ids of users whose fraud rate exceeds the threshold."""
    return profiles.filter(col("fraud_rate") > threshold).select("user_id")


@contextmanager
def outgoing_edges(edges: ScratchTable) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins values to their outgoing edges by ``user_id``, for iterative algorithms.

    The edges are partitioned, sorted and cached once, with hot keys salted, so each iteration
    shuffles only the values. Partitions lost with an executor are recomputed from the stored edges.
    """
    hot_keys = HotKeys.find(edges.rows, "payer", edges.size)
    join_keys = ["payer", LANE] if hot_keys else ["payer"]
    num_partitions = estimate_partition_count(edges.rows.sparkSession, edges.size)
    sorted_edges = (
        hot_keys.spread(edges.rows, "payee")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    sorted_edges.persist()
    try:
        yield lambda values: sorted_edges.join(
            hot_keys.replicate(values.withColumnRenamed("user_id", "payer")), join_keys
        )
    finally:
        sorted_edges.unpersist()
