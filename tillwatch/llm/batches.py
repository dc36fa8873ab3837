"""Process Arrow batches with numpy in chunks small enough to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are about 30x the size of the input text, and are fastest when they fit in CPU cache.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each run. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node id in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def iter_chunk_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Return row ranges of about ``CHUNK_BYTES`` each. A longer text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES))


def make_text_udf(
    compute: Callable[..., Mapping], schema_ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column, plus any extra columns, to a ``schema_ddl`` struct.

    ``compute`` takes Arrow arrays with about ``CHUNK_BYTES`` of whole texts and returns an array per field.
    """
    spark_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(spark_type)

    def to_struct_array(arrays: Mapping) -> pa.StructArray:
        typed_arrays = [
            pa.array(arrays[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(typed_arrays, fields=list(arrow_type))

    def process_in_chunks(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        columns = texts, *extra_columns
        chunks = [
            to_struct_array(compute(*(column[start:end] for column in columns)))
            for start, end in iter_chunk_ranges(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in each filter on its result.
    return arrow_udf(process_in_chunks, spark_type).asNondeterministic()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)
