"""Transfer graph traversal and risk propagation, starting from known fraud users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit
from pyspark.sql.types import IntegerType

from tillwatch.functions.measures import coalesce_zero, row_count
from tillwatch.graph.transfers import outgoing_edges, build_transfer_edges
from tillwatch.operators.skew import HotKeys, estimate_partition_count
from tillwatch.schemas import STRING, struct_of
from tillwatch.sources.layout import Layout, read_folders
from tillwatch.sources.scratch import ScratchTable, materialize, allocate_scratch_folder

_DISTANCE_SCHEMA = struct_of(
    user_id=STRING, hops=IntegerType(), nearest_fraud_user_id=STRING
)
_MAX_UNCACHED_HOPS = 16


def find_two_hop_contacts(transfers: DataFrame, fraud_users: DataFrame) -> DataFrame:
    """Return the outgoing edges of each user paid by fraud users, with that user's count of fraud payers.

    Payers are aggregated per contact before the second hop to avoid enumerating individual paths.
    """
    edges = ScratchTable(build_transfer_edges(transfers), "edges")
    fraud_flags = materialize(fraud_users, "fraud-users").withColumn(
        "is_marked", lit(True)
    )
    hot_payers, hot_payees = [
        HotKeys.find(edges.rows, endpoint, edges.size)
        for endpoint in ("payer", "payee")
    ]

    first_hop = hot_payers.join(
        edges.rows, fraud_flags.toDF("payer", "is_marked"), spread_by="payee"
    )
    contacts = first_hop.groupBy(col("payee").alias("payer")).agg(
        row_count().alias("fraud_sources")
    )
    second_hop = hot_payers.join(edges.rows, contacts, spread_by="payee")
    flagged = hot_payees.join(
        second_hop,
        fraud_flags.toDF("payee", "is_marked"),
        spread_by="payer",
        how="left",
    )
    return flagged.select(
        col("payer").alias("contact_user_id"),
        col("payee").alias("onward_user_id"),
        "fraud_sources",
        col("is_marked").isNotNull().alias("onward_is_fraud"),
    )


class _VisitedUsers:
    """The visited set of a breadth-first search, stored in one partition folder per hop.

    All but the most recent hops are also cached, partitioned and sorted by user, so the anti-join shuffles only
    the newly reached users. The cache is rebuilt once the uncached hops hold more rows than it does, or their
    number exceeds ``_MAX_UNCACHED_HOPS``.
    """

    def __init__(self, spark: SparkSession, num_partitions: int):
        self._spark = spark
        self._partitions = num_partitions
        self._folder = allocate_scratch_folder(spark, "distances")
        self._sizes: list[int] = []
        self._cached_hops = 0
        self._cached = self.read(0).select("user_id")

    @property
    def hops(self) -> int:
        return len(self._sizes)

    def read(self, first_hop: int) -> DataFrame:
        folders = [f"hops={hop}" for hop in range(first_hop, self.hops)]
        return read_folders(self._spark, self._folder, folders, _DISTANCE_SCHEMA)

    def add(self, candidates: DataFrame) -> int:
        """Write the unvisited ``candidates`` as the next hop and return their count. Users must be distinct."""
        cached_sizes = self._sizes[: self._cached_hops]
        uncached_sizes = self._sizes[self._cached_hops :]
        if (
            sum(uncached_sizes) > sum(cached_sizes)
            or len(uncached_sizes) > _MAX_UNCACHED_HOPS
        ):
            self.release()
            user_ids = (
                self.read(0).select("user_id").repartition(self._partitions, "user_id")
            )
            self._cached, self._cached_hops = (
                user_ids.sortWithinPartitions("user_id").persist(),
                self.hops,
            )
        unvisited = candidates.repartition(self._partitions, "user_id")
        for visited in (self._cached, self.read(self._cached_hops)):
            unvisited = unvisited.join(visited, "user_id", "left_anti")
        self._sizes.append(
            Layout().write(unvisited, f"{self._folder}/hops={self.hops}")
        )
        return self._sizes[-1]

    def release(self) -> None:
        self._cached.unpersist()


def compute_contact_distance(transfers: DataFrame, fraud_users: DataFrame) -> DataFrame:
    """Compute the minimum hop count from any fraud user to each reachable user by breadth-first search.

    There is no depth limit. Ties for the nearest fraud user are broken by the smallest ID.
    """
    candidates = fraud_users.withColumn("nearest_fraud_user_id", col("user_id"))
    nearest_fraud_user = F.min("nearest_fraud_user_id").alias("nearest_fraud_user_id")
    with ScratchTable(
        build_transfer_edges(transfers), "edges"
    ) as edges, outgoing_edges(edges) as join_outgoing:
        visited = _VisitedUsers(
            transfers.sparkSession,
            estimate_partition_count(transfers.sparkSession, edges.size),
        )
        while visited.add(candidates):
            frontier_edges = join_outgoing(visited.read(visited.hops - 1))
            candidates = frontier_edges.groupBy(col("payee").alias("user_id")).agg(
                nearest_fraud_user
            )
        visited.release()
    return visited.read(0)


def propagate_risk(
    transfers: DataFrame,
    fraud_users: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each user's exposure to fraud users with personalized PageRank. Scores sum to 1.

    In each iteration, users distribute a ``damping`` fraction of their exposure evenly across their payees.
    The remaining mass is redistributed evenly across the fraud users.
    """
    seeds = ScratchTable(fraud_users, "fraud-users")
    edges = ScratchTable(build_transfer_edges(transfers), "edges")

    def distribute_to_seeds(mass: float) -> DataFrame:
        return seeds.rows.withColumn("exposure", lit(mass / max(seeds.size, 1)))

    weights = edges.rows.groupBy("payer").agg((damping / row_count()).alias("share"))
    weighted_edges = HotKeys.find(edges.rows, "payer", edges.size).join(
        edges.rows, weights, spread_by="payee"
    )
    exposure = distribute_to_seeds(1.0)
    propagated = None
    with ScratchTable(weighted_edges, "weighted-edges") as edge_table, outgoing_edges(
        edge_table
    ) as join_outgoing:
        for _ in range(iterations):
            by_payee = join_outgoing(exposure).groupBy(col("payee").alias("user_id"))
            totals = by_payee.agg(
                F.sum(col("exposure") * col("share")).alias("exposure")
            )
            previous, propagated = propagated, ScratchTable(
                totals, "exposure", mass=coalesce_zero(F.sum("exposure"))
            )
            exposure = propagated.rows.union(
                distribute_to_seeds(1 - propagated.measured["mass"])
            )
            if previous:
                previous.discard()

    endpoints = edges.rows.select(explode(array("payer", "payee")).alias("user_id"))
    fraud_flags = seeds.rows.withColumn("is_marked", lit(True))
    combined = exposure.unionByName(endpoints, allowMissingColumns=True)
    combined = combined.unionByName(fraud_flags, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(
        (count("is_marked") > 0).alias("is_fraud_user"),
        coalesce_zero(F.sum("exposure")).alias("exposure"),
    )
