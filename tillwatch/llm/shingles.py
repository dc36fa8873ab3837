"""Word shingle hashing and exact overlap counts for small groups of shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    iter_chunk_ranges,
    run_offsets,
)
from tillwatch.llm.words import Words, extend_hash, splitmix64

_COLUMN_BATCH_SIZE = 1024


def _hash_chunk_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(pc.utf8_lower(texts))
    # Zero-pad after each text so that a text shorter than the shingle width still yields one shingle.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * words.text_of] = words.hashes()
    hashes = padded[:-width]
    for step in range(1, width):
        hashes = extend_hash(hashes, padded[step : step - width])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    index_shifts = (
        words.offsets[:-1]
        + width * np.arange(len(texts))
        - lengths_to_offsets(counts)[:-1]
    )
    return (
        splitmix64(hashes[np.arange(counts.sum()) + np.repeat(index_shifts, counts)]),
        counts,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of all ``width``-word shingles, and each text's offsets into it.

    Texts are lowercased and split on ASCII whitespace. A non-blank text under ``width`` words yields one shingle.
    """
    hashes, counts = zip(
        *(
            _hash_chunk_shingles(texts[start:end], width)
            for start, end in iter_chunk_ranges(texts)
        )
    )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def intersection_and_union_sizes(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes of the ``left`` and ``right`` sets (not valid for self-pairs).

    Shingles that occur in exactly the same sets are merged into one weighted column of an incidence matrix.
    Near-duplicates differ in few places, so the matrix has few columns and is cheap to multiply by its transpose.
    """
    n_sets = len(offsets) - 1
    cells = np.sort(
        pa.array(hashes).dictionary_encode().indices.to_numpy() * np.int64(n_sets)
        + offsets_to_run_ids(offsets)
    )
    shingle_ids, set_ids = np.divmod(cells[run_offsets(cells)[:-1]], n_sets)
    set_sizes = np.bincount(set_ids, minlength=n_sets)

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    set_ids = set_ids[is_shared]
    shingle_offsets = run_offsets(shingle_ids[is_shared])
    membership_hashes = np.add.reduceat(splitmix64(set_ids), shingle_offsets[:-1])
    _, shingle_to_column, weights = np.unique(
        membership_hashes, return_inverse=True, return_counts=True
    )
    batch_ids, column_ids = np.divmod(
        shingle_to_column[offsets_to_run_ids(shingle_offsets)], _COLUMN_BATCH_SIZE
    )

    intersection_sizes = np.zeros((len(left), len(right)))
    for batch_id, start in enumerate(range(0, len(weights), _COLUMN_BATCH_SIZE)):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((n_sets, len(batch_weights)))
        incidence[set_ids[batch_ids == batch_id], column_ids[batch_ids == batch_id]] = 1
        intersection_sizes += (incidence[left] * batch_weights) @ incidence[right].T
    return (
        intersection_sizes,
        np.add.outer(set_sizes[left], set_sizes[right]) - intersection_sizes,
    )
