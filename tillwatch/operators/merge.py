"""Key-based deduplication, filtering and upserts against a stored table. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc_nulls_last,
    expr,
    lit,
    octet_length,
    row_number,
)

from tillwatch.functions import window_by
from tillwatch.functions.measures import coalesce_zero
from tillwatch.operators.sieve import split_by_bloom_filter
from tillwatch.operators.skew import HotKeys

# Broadcast threshold for a key list, including the per-key hash table overhead.
MAX_BROADCAST_BYTES = 128 * 2**20
_OVERHEAD_BYTES_PER_KEY = 64

# Pushing down more keys than this would cause a false positive in nearly every Bloom filter.
_MAX_PUSHED_KEYS = 200


def first_rows_per_key(
    df: DataFrame, key: Sequence[str], limit: int, *order: Column
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given order.

    Spark also applies the rank filter before the shuffle, so each task sends at most ``limit``
    rows per key, even for a hot key.
    """
    rank = row_number().over(window_by(*key).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")


def first_per_key(df: DataFrame, key: Sequence[str], *order: Column) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``, or an arbitrary row if no order is given."""
    return first_rows_per_key(df, key, 1, *(order or map(col, key)))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``key``, keeping the left side's key columns."""
    right_aliases = {column: f"_right_{column}" for column in key}
    join_condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def estimate_key_bytes(key: str) -> Column:
    """Estimate the broadcast size of each row's key in bytes."""
    return (
        coalesce_zero(octet_length(col(key).cast("string"))) + _OVERHEAD_BYTES_PER_KEY
    )


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def prepare_join_keys(keys_df: DataFrame, size_bytes: int) -> DataFrame:
    """Prepare keys for a semi or anti join: broadcast them if small enough, otherwise deduplicate them."""
    return broadcast(keys_df) if fits_broadcast(size_bytes) else keys_df.distinct()


def build_key_filter(
    batch: DataFrame, key: str, may_be_hot: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a large table to rows whose ``key`` occurs in a much smaller batch.

    The batch's key range is pushed down to the scan, which skips most files when keys increase over time.
    Small key sets are pushed down as an IN predicate instead, which can use Bloom filters. If the keys can
    be broadcast, the table isn't shuffled. Otherwise it is prefiltered with a Bloom filter or, if
    ``may_be_hot`` is set and hot keys are found, their rows use a broadcast join to avoid the shuffle.
    """
    min_key, max_key, size_bytes, key_count = batch.agg(
        F.min(key), F.max(key), F.sum(estimate_key_bytes(key)), count(key)
    ).first()
    pushdown_predicate = col(key).between(lit(min_key), lit(max_key))
    if 0 < key_count <= _MAX_PUSHED_KEYS:
        pushdown_predicate = col(key).isin(batch.agg(collect_set(key)).first()[0])
    keys_df = prepare_join_keys(batch.select(key), size_bytes or 0)

    def apply_key_filter(stored: DataFrame) -> DataFrame:
        scanned_df = stored.filter(pushdown_predicate | col(key).isNull())
        hot_keys = (
            may_be_hot
            and not fits_broadcast(size_bytes or 0)
            and HotKeys.find(scanned_df, key)
        )
        if not hot_keys:
            candidates_df = (
                scanned_df
                if fits_broadcast(size_bytes or 0)
                else split_by_bloom_filter(scanned_df, batch, key)[1]
            )
            return join_null_safe(candidates_df, keys_df, [key], "left_semi")
        (non_hot_df, hot_df), (_, hot_keys_df) = hot_keys.split(
            scanned_df
        ), hot_keys.split(keys_df)
        hot_matches_df = join_null_safe(
            hot_df, broadcast(hot_keys_df), [key], "left_semi"
        )
        return join_null_safe(non_hot_df, keys_df, [key], "left_semi").union(
            hot_matches_df
        )

    return apply_key_filter


def filter_by_keys(
    stored: DataFrame, batch: DataFrame, key: str, may_be_hot: bool = False
) -> DataFrame:
    """Return the rows of ``stored`` whose ``key`` occurs in ``batch``. See :func:`build_key_filter`."""
    return build_key_filter(batch, key, may_be_hot)(stored)


def get_new_rows(
    batch: DataFrame, stored: DataFrame, key: str, *order: Column
) -> DataFrame:
    """Return the first row, in the given order, for each key in ``batch`` that is not in ``stored``.

    Existing keys are ranked ahead of the batch rows, so a single shuffle removes both
    duplicates within the batch and rows that are already stored.
    """
    existing_keys_df = filter_by_keys(stored.select(key), batch, key).withColumn(
        "_is_stored", lit(True)
    )
    candidates_df = batch.unionByName(existing_keys_df, allowMissingColumns=True)
    deduplicated_df = first_per_key(
        candidates_df, [key], desc_nulls_last("_is_stored"), *order
    )
    return deduplicated_df.filter("_is_stored IS NULL").drop("_is_stored")


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target`` with matched rows updated and unmatched updates inserted. No rows are deleted.

    Columns only in ``updates`` are added and are null for unchanged rows. Columns only in
    ``target`` keep their values for matched rows and are null for inserted rows.
    """
    target_only_cols = [
        column for column in target.columns if column not in updates.columns
    ]
    unchanged_df = join_null_safe(target, updates.select(*key), key, "left_anti")
    if target_only_cols:
        updates = join_null_safe(
            updates, target.select(*key, *target_only_cols), key, "left"
        )
    return unchanged_df.unionByName(updates, allowMissingColumns=True)
