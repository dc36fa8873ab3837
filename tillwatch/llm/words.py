"""Vectorized word tokenization for batches of texts, using NumPy arrays over their UTF-8 bytes."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import offsets_to_run_ids


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values match the pattern."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_WHITESPACE = byte_class(rb"[^\x20\x09-\x0D]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return hashes * np.uint64(0xD1342543DE82EF95) + next_values


class Words:
    """A batch of texts tokenized into maximal runs of ``word_bytes``. Null texts are treated as empty.

    ``data`` holds the concatenated, newline-terminated texts, which start at ``text_offsets``. Word
    ``i`` is ``data[starts[i]:ends[i]]``, equals ``vocabulary[ids[i]]`` and belongs to text ``text_of[i]``.
    Text ``t`` contains the words from ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NON_WHITESPACE):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.text_offsets = _get_bytes_and_offsets(terminated_texts)
        boundaries = np.flatnonzero(np.diff(word_bytes.take(self.data), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.text_of = offsets_to_run_ids(self.offsets)
        encoded = self.excerpts(self.starts, self.ends).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges from ``data``. The ranges must be ascending and non-overlapping."""
        boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        gaps_and_ranges = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return gaps_and_ranges.take(np.arange(1, len(boundaries) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word IDs, hashes are stable across batches."""
        vocab_bytes, offsets = _get_bytes_and_offsets(self.vocabulary)
        positions = np.arange(len(vocab_bytes)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        return splitmix64(
            np.add.reduceat(splitmix64(positions * 256 + vocab_bytes), offsets[:-1])
        )[self.ids]

    def windows(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a single text."""
        num_windows = max(len(self) - width + 1, 0)
        hashes = word_hashes[:num_windows]
        for offset in range(1, width):
            hashes = extend_hash(hashes, word_hashes[offset : offset + num_windows])
        start_indices = np.flatnonzero(
            self.text_of[:num_windows] == self.text_of[width - 1 :]
        )
        return start_indices, hashes[start_indices]


def _get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow binary array. The array must not be a slice."""
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
