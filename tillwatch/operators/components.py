"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node in its neighborhood as its leader, and the
graph is contracted to those leaders. Rehashing each iteration removes a constant fraction of the nodes
regardless of topology, so even a long chain takes O(log n) progressively cheaper iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from tillwatch.operators.skew import HotKeys
from tillwatch.sources.scratch import ScratchTable


def _normalize_edges(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias(
        "high"
    )
    return edges_df.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _choose_leaders(edges_df: DataFrame, iteration: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        # The first iteration orders by ID only, so a star centered on its lowest ID contracts immediately.
        node_hash = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
        return struct(node_hash.alias("hash"), col(node_col).alias("id"))

    bidirectional_df = edges_df.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    )
    min_priority = F.min(least(get_priority("node"), get_priority("neighbour")))
    return bidirectional_df.groupBy("node").agg(min_priority["id"].alias("leader"))


def _contract_edges(edges: ScratchTable, leaders_df: DataFrame) -> DataFrame:
    df = edges.rows
    for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
        hot_keys = HotKeys.find(edges.rows, endpoint, edges.size)
        df = hot_keys.join(
            df,
            leaders_df.toDF(endpoint, f"{endpoint}_leader"),
            spread_by=other_endpoint,
        )
    return _normalize_edges(df, "low_leader", "high_leader")


def _resolve_leaders(leaders: ScratchTable, resolved_df: DataFrame) -> DataFrame:
    """Map each node to its final leader, using the mapping resolved from later iterations."""
    hot_keys = HotKeys.find(leaders.rows, "leader", leaders.size)
    joined_df = hot_keys.join(
        leaders.rows, resolved_df.toDF("leader", "final"), spread_by="node", how="left"
    )
    return joined_df.select("node", coalesce("final", "leader").alias("leader"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that has an edge to another node.

    ``edges_df`` is a two-column undirected edge list. Each component is labeled with one of
    its node IDs, chosen deterministically.
    """
    remaining_edges = ScratchTable(
        _normalize_edges(edges_df, *edges_df.columns), "edges"
    )
    leader_tables: list[ScratchTable] = []
    while remaining_edges.size or not leader_tables:
        with remaining_edges as current_edges:
            leader_tables.append(
                ScratchTable(
                    _choose_leaders(current_edges.rows, len(leader_tables)), "leaders"
                )
            )
            remaining_edges = ScratchTable(
                _contract_edges(current_edges, leader_tables[-1].rows), "edges"
            )
    remaining_edges.discard()

    # Resolve backward from the last (smallest) iteration, so each join is bounded by its iteration's size.
    resolved_leaders = leader_tables.pop()
    for leaders in reversed(leader_tables):
        with leaders, resolved_leaders as later_leaders:
            resolved_leaders = ScratchTable(
                _resolve_leaders(leaders, later_leaders.rows), "components"
            )
    return resolved_leaders.rows.toDF("node", "component")
