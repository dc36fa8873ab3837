"""Assign documents to shards by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard gets a score for a record, derived from the hash of the record's key and the shard index and
exponentially distributed with the shard's weight as its rate. The shard with the lowest score is selected.
Scores are independent across shards, so adding, removing or reweighting a shard only moves records into or
out of that shard. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from tillwatch.functions import as_column
from tillwatch.llm.positions import SortOrder, get_shuffled_order, with_position

_FRACTION_BITS = 52


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Keys are hashed as strings, and null is a valid key.

    Shard ``i`` receives ``weights[i] / sum(weights)`` of the keys. A weight of 0 disables a shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(as_column(key).cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = try_divide(-log((hash_bits + 0.5) / 2**_FRACTION_BITS), weight)
        return struct(
            coalesce(score, lit(math.inf)).alias("wait"), shard.alias("shard")
        )

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    order: SortOrder | None = None,
) -> DataFrame:
    """Return ``docs`` with a ``shard`` derived from ``key`` and a zero-based ``slot`` within that shard.

    Slots follow ``order``, by default a pseudorandom order derived from ``doc_id``. All rows are kept regardless of
    text: rows with duplicate or null keys share a shard and get distinct slots. Empty input gives empty output.
    """
    sharded = docs.withColumn("shard", shard_for_key(key, weights))
    return with_position(sharded, "shard", "slot", order or get_shuffled_order(docs))


def find_reassigned_documents(
    docs: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that change shard under the new weights, with their ``old_shard`` and new ``shard``."""
    assigned = docs.withColumns(
        {
            "old_shard": shard_for_key(key, old_weights),
            "shard": shard_for_key(key, new_weights),
        }
    )
    return assigned.filter("old_shard != shard")


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot."""
    parts = sharded.withColumn("part", floor(col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
