"""Task-local chosen-path set similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

Each run first buckets all sets by one token each, sampled so that similar sets tend to collide. Small
buckets are searched by brute force. Large buckets sample further tokens, split on each of them, and recurse
into the child buckets. Runs are independent, and their number is determined by the target recall.

Splitting can't separate a dense group of near-duplicates. If a large fraction of a bucket is close to a
random pivot, those sets are removed from the recursion. By the triangle inequality, any set close to one of
them is within twice that distance of the pivot, so comparing only such sets with the group loses no pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwatch.llm.batches import (
    matrix_to_list_array,
    label_connected_components,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    sum_runs,
)
from tillwatch.llm.words import splitmix64

# Number of MinHash values per sketch. One byte of each is stored.
SKETCH_SIZE = 256

# Minimum fraction of a bucket that must be close to its pivot to form a dense group.
DENSE_BUCKET_FRACTION = 0.25

# Expected number of child buckets shared by a pair at the threshold after a split. Because this exceeds 1,
# the probability of finding the pair doesn't vanish as the recursion deepens.
_GROWTH_FACTOR = 1.2

# Sketches count as close up to this many standard deviations beyond the threshold.
_SKETCH_TOLERANCE = 4.5

_MAX_RUNS = 500
_PAIR_BATCH_SIZE = 2**14


def sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, SKETCH_SIZE
    )


def _compute_hamming_distances(
    sketches: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between the sketches of each pair of rows."""
    distances = np.zeros(len(left_rows), int)
    for start in range(0, len(left_rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        distances[batch] = np.count_nonzero(
            sketches[left_rows[batch]] != sketches[right_rows[batch]], axis=1
        )
    return distances


def _compute_minhashes(
    tokens: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute each set's MinHash values, permuting tokens with odd multipliers. Empty sets get 0."""
    minhashes = np.zeros((len(offsets) - 1, len(multipliers)), tokens.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(tokens)
    for i, multiplier in enumerate(multipliers.astype(tokens.dtype) | 1):
        minhashes[non_empty, i] = np.minimum.reduceat(
            np.multiply(tokens, multiplier, out=permuted), starts
        )
    return minhashes


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search that finds each pair of Jaccard similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``small_bucket`` sets are searched by brute
    force, and those of up to ``task_bucket`` sets within one task.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    small_bucket: int = 32
    task_bucket: int = 10_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def branching(self) -> float:
        """The branching factor: the mean number of tokens that a bucket splits on."""
        return _GROWTH_FACTOR / self.threshold

    @property
    def close(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair."""
        std_dev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        return min(
            math.floor(
                SKETCH_SIZE * (1 - self.threshold) + _SKETCH_TOLERANCE * std_dev
            ),
            SKETCH_SIZE,
        )

    @property
    def runs(self) -> int:
        """The minimum number of runs that achieves the target recall at any recursion depth.

        For each sketch distance, a pair's shared buckets form a branching process. A run finds the
        pair if both sets share the first token and that process survives.
        """
        similarity = self.threshold
        size = SKETCH_SIZE
        distances = range(self.close + 1)
        distance_probs = [
            math.comb(size, d) * (1 - similarity) ** d * similarity ** (size - d)
            for d in distances
        ]
        p_match = 1 - np.array(distances) / size
        min_branches, p_extra_branch = divmod(self.branching, 1)
        p_survival = np.ones(len(distances))
        for _ in range(1000):
            p_survival = 1 - (1 - p_match * p_survival) ** min_branches * (
                1 - p_extra_branch * p_match * p_survival
            )
        for num_runs in range(1, _MAX_RUNS + 1):
            if (
                np.dot(distance_probs, 1 - (1 - similarity * p_survival) ** num_runs)
                >= self.recall
            ):
                return num_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
        )

    def summarizer(self) -> Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]]:
        """Return a function mapping tokens and offsets to each set's ``sketch`` and per-run initial ``paths``."""
        multipliers = splitmix64(np.arange(SKETCH_SIZE + self.runs))

        def summarize(tokens: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
            sketches = splitmix64(
                _compute_minhashes(
                    tokens.astype(np.uint32), offsets, multipliers[:SKETCH_SIZE]
                )
            )
            paths = (
                _compute_minhashes(tokens, offsets, multipliers[SKETCH_SIZE:])
                ^ multipliers[SKETCH_SIZE:]
            )
            return {
                "sketch": pa.array(
                    [sketch.tobytes() for sketch in sketches.astype(np.uint8)]
                ),
                "paths": matrix_to_list_array(paths.view(np.int64)),
            }

        return summarize

    def _brute_force(
        self, sketches: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> Iterator[np.ndarray]:
        indices = np.arange(len(rows))
        for gap in range(1, self.small_bucket):
            indices = indices[indices + gap < len(rows)]
            indices = indices[paths[indices] == paths[indices + gap]]
            pairs = np.stack([rows[indices], rows[indices + gap]])
            yield pairs[:, _compute_hamming_distances(sketches, *pairs) <= self.close]

    def _first_partners(
        self,
        sketches: np.ndarray,
        rows: np.ndarray,
        dense_rows: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield each row's first match in its range of ``dense_rows``. One edge links it to the whole group."""
        while len(rows):
            is_close = (
                _compute_hamming_distances(sketches, rows, dense_rows[cursors])
                <= self.close
            )
            if is_close.any():
                yield np.stack([rows, dense_rows[cursors]])[:, is_close]
            is_active = ~is_close & (cursors + 1 < ends)
            rows = rows[is_active]
            cursors = cursors[is_active] + 1
            ends = ends[is_active]

    def _split(
        self, sketches: np.ndarray, rows: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        num_branches = (self.branching + splitmix64(paths) / 2.0**64).astype(int)
        offsets = lengths_to_offsets(num_branches)
        parent = offsets_to_run_ids(offsets)
        split_hashes = splitmix64(
            paths[parent] ^ splitmix64(np.arange(len(parent)) - offsets[parent])
        )
        child_paths = splitmix64(
            split_hashes + sketches[rows[parent], split_hashes % SKETCH_SIZE]
        )
        order = np.argsort(child_paths, kind="stable")
        return rows[parent][order], child_paths[order]

    def _recurse(self, sketches: np.ndarray, paths: np.ndarray) -> Iterator[np.ndarray]:
        """Yield pairs of rows to connect, processing all buckets breadth-first."""
        rows = np.arange(len(paths))
        while len(rows):
            sizes = np.diff(run_offsets(paths))
            is_small = np.repeat(sizes <= self.small_bucket, sizes)
            yield from self._brute_force(sketches, rows[is_small], paths[is_small])

            rows = rows[~is_small]
            paths = paths[~is_small]
            sizes = sizes[sizes > self.small_bucket]
            offsets = lengths_to_offsets(sizes)
            pivot_indices = offsets[:-1] + paths[offsets[:-1]].view(np.int64) % sizes
            pairs = np.stack([rows, np.repeat(rows[pivot_indices], sizes)])
            distances = _compute_hamming_distances(sketches, *pairs)
            is_dense = np.repeat(
                sum_runs(distances <= self.close, offsets)
                >= DENSE_BUCKET_FRACTION * sizes,
                sizes,
            )
            in_dense_group = is_dense & (distances <= self.close)
            yield pairs[:, in_dense_group]

            is_nearby = is_dense & ~in_dense_group & (distances <= 2 * self.close)
            bucket_ids = offsets_to_run_ids(offsets)[is_nearby]
            group_offsets = lengths_to_offsets(in_dense_group)[offsets]
            dense_groups = (
                rows[in_dense_group],
                group_offsets[bucket_ids],
                group_offsets[bucket_ids + 1],
            )
            yield from self._first_partners(sketches, rows[is_nearby], *dense_groups)
            rows, paths = self._split(
                sketches, rows[~in_dense_group], paths[~in_dense_group]
            )

    def spanning_edges(self, buckets: pa.RecordBatch) -> pa.RecordBatch:
        """Return a spanning forest of the close pairs in complete buckets of ``path``, ``node`` and ``sketch``."""
        paths = buckets["path"].to_numpy().view(np.uint64)
        nodes = buckets["node"].dictionary_encode()
        node_indices = nodes.indices.to_numpy()
        labels = np.arange(len(nodes.dictionary))
        for pairs in self._recurse(sketches_to_matrix(buckets["sketch"]), paths):
            labels = label_connected_components(
                len(labels), *labels[node_indices[pairs]]
            )[labels]
        edges = pa.record_batch(
            {"node": nodes.dictionary, "other": nodes.dictionary.take(labels)}
        )
        return edges.filter(labels != np.arange(len(labels)))
