"""Detect circular transfers: funds that return via two other accounts within a time window.

Joining each account's incoming and outgoing transfers would be quadratic for high-degree vertices.
Instead, account triangles are enumerated first, each from its lowest-degree vertex, which bounds the
cost at O(m^1.5) for m edges (Suri and Vassilvitskii, WWW 2011). Only the transfers on those triangles
are then matched in time order, using range joins whose cost scales with the number of cycles found.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from tillwatch.functions.times import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
    floor_to_multiple,
)
from tillwatch.graph.transfers import filter_valid_transfers
from tillwatch.operators.range_join import OrderedPoints
from tillwatch.operators.skew import HotKeys
from tillwatch.sources.scratch import ScratchTable, materialize

_LEGS = ("first", "second", "third")
_EDGE_KEY = ["span", "payer", "payee"]


def _assign_time_buckets(transfers: DataFrame, window_micros: int) -> DataFrame:
    """Assign each transfer to the two time buckets in which a cycle containing it can start."""
    with_micros = filter_valid_transfers(transfers).withColumn(
        "micros", epoch_micros("timestamp")
    )
    current_bucket = floor_to_multiple("micros", window_micros)
    buckets = explode(array(current_bucket, current_bucket - window_micros)).alias(
        "span"
    )
    return with_micros.dropna(subset="micros").select(
        buckets, "payer", "payee", "transfer_id", "micros"
    )


def _find_triangles(edges: ScratchTable) -> DataFrame:
    """Return each directed triangle once per time bucket, as an ordered array of its three edges."""
    endpoints = edges.rows.select(explode(array("payer", "payee")).alias("user_id"))
    degrees = endpoints.groupBy("user_id").count()
    with_degrees = edges.rows
    for endpoint, other_endpoint in (("payer", "payee"), ("payee", "payer")):
        hot_keys = HotKeys.find(edges.rows, endpoint, edges.size)
        with_degrees = hot_keys.join(
            with_degrees,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            spread_by=other_endpoint,
        )
    is_ascending = struct("payer_degree", "payer") < struct("payee_degree", "payee")

    def alias_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
        edge_struct = struct("payer", "payee", "earliest", "latest").alias(
            f"from_{src}"
        )
        return df.select(
            "span", col("payer").alias(src), col("payee").alias(dst), edge_struct
        )

    two_hop_paths = alias_edges(
        with_degrees.filter(~is_ascending), "before", "corner"
    ).join(
        alias_edges(with_degrees.filter(is_ascending), "corner", "after"),
        ["span", "corner"],
    )
    triangles = two_hop_paths.join(
        alias_edges(edges.rows, "after", "before"), ["span", "after", "before"]
    )
    return triangles.select(
        "span", array("from_before", "from_corner", "from_after").alias("sides")
    )


def _find_feasible_routes(triangles: DataFrame, window_micros: int) -> DataFrame:
    """Return the three rotations of each triangle, pruning those ruled out by the edges' time ranges."""
    legs = [
        get("sides", (col("start") + offset) % 3).alias(leg)
        for offset, leg in enumerate(_LEGS)
    ]
    routes = triangles.withColumn("start", explode(lit([0, 1, 2]))).select(
        "span", *legs
    )
    first, second, third = map(col, _LEGS)
    return routes.filter(
        (first.earliest < col("span") + window_micros)
        & (first.earliest < second.latest)
        & (greatest(first.earliest, second.earliest) < third.latest)
        & (greatest(second.earliest, third.earliest) <= first.latest + window_micros)
    )


def find_circular_transfers(
    transfers: DataFrame, within: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find all three-user transfer cycles with strictly increasing timestamps spanning at most ``within``."""
    window_micros = timedelta_to_micros(within)
    bucketed = _assign_time_buckets(transfers, window_micros)
    time_bounds = F.min("micros").alias("earliest"), F.max("micros").alias("latest")
    with ScratchTable(bucketed.groupBy(*_EDGE_KEY).agg(*time_bounds), "pairs") as edges:
        routes = materialize(
            _find_feasible_routes(_find_triangles(edges), window_micros), "routes"
        )
    route_edges = routes.select("span", inline(array(*_LEGS)))
    candidates = materialize(
        bucketed.distinct().join(route_edges, _EDGE_KEY, "left_semi"), "transfers"
    )
    index = OrderedPoints(candidates, _EDGE_KEY, "micros", "transfer_id")

    def join_leg(
        leg: str,
        join_fn: Callable[..., DataFrame],
        paths: DataFrame,
        low: Column,
        high: Column,
    ) -> DataFrame:
        keyed_paths = paths.withColumns(
            {endpoint: col(leg)[endpoint] for endpoint in ("payer", "payee")}
        )
        return join_fn(keyed_paths, low, high).withColumnsRenamed(
            {c: f"{leg}_{c}" for c in ("transfer_id", "micros")}
        )

    # Join the second leg first. The earliest third leg then gives a lower bound on the first leg's time, so
    # every matched first leg completes at least one cycle.
    t1, t2, t3 = [col(f"{leg}_micros") for leg in _LEGS]
    first, third = col("first"), col("third")
    with_second = join_leg(
        "second", index.within, routes, first.earliest + 1, third.latest - 1
    )
    with_earliest_third = join_leg(
        "third", index.first_within, with_second, t2 + 1, t2 + window_micros
    )
    with_first = join_leg(
        "first",
        index.within,
        with_earliest_third,
        t3 - window_micros,
        least(t2, col("span") + window_micros) - 1,
    )
    two_hop_paths = with_first.drop("third_transfer_id", "third_micros")
    cycles = join_leg("third", index.within, two_hop_paths, t2 + 1, t1 + window_micros)
    return cycles.select(
        *[f"{leg}_transfer_id" for leg in _LEGS],
        *[
            col(leg)["payer"].alias(f"user_{suffix}")
            for leg, suffix in zip(_LEGS, "abc")
        ],
        from_epoch_micros(t1).alias("started_at"),
        from_epoch_micros(t3).alias("ended_at"),
    )
