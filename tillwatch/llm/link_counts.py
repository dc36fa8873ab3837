"""Compute exact similarity link counts within candidate clusters, without materializing the pairs.

A cluster that fits in one task forms a single tile, whose similarities come from one matrix product. In a
larger cluster, each text is first compared with a centre text. Texts within half the maximum Jaccard distance
of the centre form the core. By the triangle inequality they are all linked to each other, so they only need
to be counted. The remaining texts are compared with the whole cluster, in tiles of two blocks each.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions import alias_columns
from tillwatch.llm.batches import (
    label_connected_components,
    iter_chunk_ranges,
    run_offsets,
    rebatch_by_key,
)
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.shingles import intersection_and_union_sizes, shingle_hashes
from tillwatch.sources.scratch import ScratchTable

# Fixed per-text overhead added to a block's load on top of the shingle count. Bounds the texts per block.
_LOAD_PER_TEXT = 512


def _count_links_in_tiles(
    tiles: pa.RecordBatch, width: int, threshold: Fraction
) -> pa.RecordBatch:
    hashes, offsets = shingle_hashes(tiles["text"], width)
    is_left, is_right, copies = (
        np.asarray(tiles[name]) for name in ("is_left", "is_right", "copies")
    )
    link_counts = np.zeros(len(tiles), np.int64)
    anchors = np.arange(len(tiles))
    for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
        tile = slice(start, end)
        left = np.flatnonzero(is_left[tile])
        right = np.flatnonzero(is_right[tile])
        tile_hashes = hashes[offsets[start] : offsets[end]]
        tile_offsets = offsets[start : end + 1]
        intersection, union = intersection_and_union_sizes(
            tile_hashes, tile_offsets, left, right
        )
        rows, columns = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        src, dst = left[rows], right[columns]
        # Texts on both sides of a tile produce self-pairs and symmetric duplicates; drop those.
        is_unique_pair = (src < dst) | ~(is_right[tile][src] & is_left[tile][dst])
        src = src[is_unique_pair]
        dst = dst[is_unique_pair]
        np.add.at(link_counts[tile], src, copies[tile][dst])
        np.add.at(link_counts[tile], dst, copies[tile][src])
        anchors[tile] = start + label_connected_components(end - start, src, dst)
    results = {
        "node": tiles["node"],
        "anchor": tiles["node"].take(anchors),
        "links": link_counts,
    }
    return pa.record_batch(results).filter(link_counts > 0)


@dataclass(frozen=True)
class LinkCounter:
    """Counts links between texts whose Jaccard similarity over ``width``-word shingles is at least ``threshold``.

    Each block holds about ``block_load`` shingles.
    """

    width: int
    threshold: Fraction
    block_load: int

    def _compare(
        self, texts: DataFrame, block: Column, other_blocks: Column, threshold: Fraction
    ) -> DataFrame:
        """Compare each text in ``block`` with the texts in ``other_blocks`` of the same cluster."""
        width, other_block = self.width, col("other")

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in rebatch_by_key(batches, "tile"):
                starts = run_offsets(tiles["tile"].to_numpy())
                boundaries = starts[
                    np.searchsorted(
                        starts,
                        [0, *(end for _, end in iter_chunk_ranges(tiles["text"]))],
                    )
                ]
                for start, end in pairwise(np.unique(boundaries)):
                    yield _count_links_in_tiles(tiles[start:end], width, threshold)

        tile_exprs = {
            "tile": xxhash64(
                "cluster", least(block, other_block), greatest(block, other_block)
            ),
            "is_left": block <= other_block,
            "is_right": block >= other_block,
        }
        tiled_df = texts.withColumn("other", explode(other_blocks)).select(
            "node", "text", "copies", *alias_columns(tile_exprs)
        )
        partitioned_df = tiled_df.repartition("tile").sortWithinPartitions(
            "tile", "node"
        )
        return partitioned_df.mapInArrow(
            count_links, "node binary, anchor binary, links long"
        )

    def _blocks(self, condition: Column) -> Column:
        load = when(condition, col("n_shingles") + _LOAD_PER_TEXT).otherwise(0)
        return least(ceil(F.sum(load) / self.block_load), count_if(condition))

    def _cores(self, texts: DataFrame) -> LookupTable:
        """Return the nodes within half the maximum distance of their cluster's centre, omitting isolated centres."""
        n_blocks = col("large.blocks")
        is_centre = col("node") == col("large.centre")
        block = when(is_centre, n_blocks).otherwise(_assign_hash_block(n_blocks))
        other_blocks = when(is_centre, _index_range(n_blocks)).otherwise(
            array(n_blocks)
        )
        centre_links = self._compare(
            texts, block, other_blocks, (1 + self.threshold) / 2
        )
        return LookupTable(centre_links.select("node").distinct(), "cores", 16)

    def _links_in_large_clusters(self, texts: DataFrame, stack: ExitStack) -> DataFrame:
        texts = stack.enter_context(self._cores(texts)).attach(
            texts, "node", "core", spread_by="node"
        )
        in_core = col("core").isNotNull()
        sizes = texts.groupBy("cluster").agg(
            self._blocks(~in_core).alias("rim_blocks"),
            self._blocks(in_core).alias("core_blocks"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
        )
        texts = stack.enter_context(LookupTable(sizes, "cluster-sizes", 16)).attach(
            texts, "cluster", "size", "node"
        )

        n_non_core_blocks = col("size.rim_blocks")
        n_core_blocks = col("size.core_blocks")
        block = when(
            in_core, n_non_core_blocks + _assign_hash_block(n_core_blocks)
        ).otherwise(_assign_hash_block(n_non_core_blocks))
        other_blocks = _index_range(
            when(in_core, n_non_core_blocks).otherwise(
                n_non_core_blocks + n_core_blocks
            )
        )
        core_links = texts.filter(in_core).select(
            "node", "large.centre", col("size.core_copies") - col("copies")
        )
        return self._compare(texts, block, other_blocks, self.threshold).union(
            core_links
        )

    def count(self, texts: DataFrame) -> ScratchTable:
        """Return rows of ``node``, ``anchor`` and ``links`` for nodes linked to at least one other node.

        Summing a node's ``links`` gives the total ``copies`` of its neighbours. The node-to-anchor edges have
        the same connected components as the full link graph. ``texts`` must be materialized, with one row per
        ``node`` and the columns ``cluster``, ``text``, ``copies``, ``first_id`` and ``n_shingles``.
        """
        # Near-duplicates usually derive from the most duplicated text; break ties by the lowest id.
        centre = min_by("node", struct(-col("copies"), "first_id", "node")).alias(
            "centre"
        )
        clusters = texts.groupBy("cluster").agg(
            self._blocks(lit(True)).alias("blocks"), centre
        )
        with ExitStack() as stack:
            large_clusters = stack.enter_context(
                LookupTable(clusters.filter("blocks > 1"), "large-clusters", 32)
            )
            texts = large_clusters.attach(texts, "cluster", "large", spread_by="node")
            links = self._compare(
                texts.filter("large IS NULL"), lit(0), array(lit(0)), self.threshold
            )
            if large_clusters.size:
                links = links.union(
                    self._links_in_large_clusters(
                        texts.filter("large IS NOT NULL"), stack
                    )
                )
            return ScratchTable(links, "links")


def _assign_hash_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), greatest(n_blocks, lit(1)))


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1))
