"""Distributed chosen-path search over all sets, processing all independent runs together.

Buckets that fit in a task finish their recursion locally. Larger ones are split level by level in Spark, so
they are never collected into one task. Tasks emit only a spanning forest of the candidate pairs.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    substr,
    xxhash64,
)

from tillwatch.llm.batches import rebatch_by_key
from tillwatch.llm.chosen_path import (
    DENSE_BUCKET_FRACTION,
    SKETCH_SIZE,
    ChosenPathSearch,
    sketches_to_matrix,
)
from tillwatch.llm.frames import LookupTable
from tillwatch.operators.components import connected_components
from tillwatch.sources.scratch import ScratchTable


def _filter_shared_buckets(members: DataFrame) -> ScratchTable:
    """Materialize the few members of non-singleton buckets, with their bucket's ``size``."""
    with LookupTable(
        members.groupBy("path").count().filter("count > 1"), "buckets"
    ) as buckets:
        matched = buckets.attach(members, "path", "bucket", spread_by="node").filter(
            "bucket IS NOT NULL"
        )
        shared = matched.select("node", "path", col("bucket.count").alias("size"))
        return ScratchTable(shared, "bucket-members", largest=F.max("size"))


def _search_buckets_locally(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(search.spanning_edges, rebatch_by_key(batches, "path"))

    by_bucket = members.repartition("path").sortWithinPartitions("path", "node")
    return by_bucket.mapInArrow(find_edges, "node binary, other binary")


def _sketch_distance(left_col: str, right_col: str) -> Column:
    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.count_nonzero(
                sketches_to_matrix(left) != sketches_to_matrix(right), axis=1
            )
        )

    return arrow_udf(compute_distances, "long")(left_col, right_col)


def _extend_paths(branching_factor: float) -> Column:
    """Explode each member into one child path per sketch position that its bucket splits on."""
    split_hashes = [
        xxhash64("path", lit(branch)) for branch in range(math.ceil(branching_factor))
    ]
    child_paths = [
        xxhash64(h, substr("sketch", pmod(h, lit(SKETCH_SIZE)) + 1, lit(1)))
        for h in split_hashes
    ]
    num_branches = floor(branching_factor + pmod(xxhash64("path"), lit(2**20)) / 2**20)
    return explode(F.slice(array(*child_paths), 1, num_branches.cast("int"))).alias(
        "path"
    )


def _split(
    members: DataFrame, search: ChosenPathSearch, stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets by one level, returning dense-group edges and the next level's members.

    No single task holds such a dense group, so all nearby sets join its cluster and are compared there.
    """
    pivot = min_by(struct("node", "sketch"), xxhash64("node", "path")).alias("pivot")
    with LookupTable(
        members.groupBy("path").agg(pivot), "pivots", 2 * SKETCH_SIZE
    ) as pivots:
        distance = _sketch_distance("sketch", "entry.pivot.sketch").alias("distance")
        joined = pivots.attach(members, "path", "entry", spread_by="node")
        with_distances = joined.select(
            *members.columns, col("entry.pivot.node").alias("other"), distance
        )
        rows = stack.enter_context(ScratchTable(with_distances, "large-buckets")).rows

    is_close = col("distance") <= search.close
    close_fractions = rows.groupBy("path").agg(avg(is_close.cast("int")).alias("share"))
    dense_buckets = stack.enter_context(
        LookupTable(
            close_fractions.filter(col("share") >= DENSE_BUCKET_FRACTION), "crowds"
        )
    )
    rows = dense_buckets.attach(rows, "path", "crowd", spread_by="node")
    is_dense = col("crowd").isNotNull()
    edges = rows.filter(is_dense & (col("distance") <= 2 * search.close)).select(
        "node", "other"
    )
    return edges, rows.filter(~is_dense | ~is_close).select(
        "node", _extend_paths(search.branching)
    )


def find_candidate_clusters(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return ``node`` and ``cluster`` for each set in a candidate pair. Paired sets share a cluster.

    ``sets`` must be materialized, with a unique binary ``node`` and the columns of ``search.summarizer()``.
    """
    members = sets.select("node", explode("paths").alias("path"))
    edges = []
    with ExitStack() as stack:
        while True:
            shared = stack.enter_context(_filter_shared_buckets(members))
            with_sketches = shared.rows.join(sets.select("node", "sketch"), "node")
            fits_in_task = col("size") <= search.task_bucket
            edges.append(
                _search_buckets_locally(
                    with_sketches.filter(fits_in_task).drop("size"), search
                )
            )
            if (shared.measured["largest"] or 0) <= search.task_bucket:
                return connected_components(reduce(DataFrame.union, edges)).toDF(
                    "node", "cluster"
                )
            dense_edges, members = _split(
                with_sketches.filter(~fits_in_task).drop("size"), search, stack
            )
            edges.append(dense_edges)
