"""Prefilters that isolate the few rows requiring a shuffle, so the remaining rows can skip it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillwatch.functions import get_unique_column_name
from tillwatch.functions.measures import row_count
from tillwatch.sources.scratch import ScratchTable

# Bloom filter size in 64-bit words. Each word is one row, so this caps the broadcast regardless of key count.
WORDS = 2**20


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(key_hash, lit(WORDS)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is definitely not in ``keys_df`` and possible matches (null-safe).

    The keys are broadcast as a Bloom filter, so possible matches need an exact check for false positives.
    Each output reads both inputs, so the inputs must be deterministic.
    """
    word_col = get_unique_column_name(df, "word")
    bits_col = get_unique_column_name(df, "bits")
    build_word, build_mask = _bloom_word_and_mask(
        col(key).try_cast(df.schema[key].dataType)
    )
    bloom_filter_df = broadcast(
        keys_df.groupBy(build_word.alias(word_col)).agg(
            bit_or(build_mask).alias(bits_col)
        )
    )
    probe_word, probe_mask = _bloom_word_and_mask(col(key))
    might_contain = (probe_word == col(word_col)) & (
        probe_mask.bitwiseAND(bitwise_not(bits_col)) == 0
    )
    return df.join(bloom_filter_df, might_contain, "left_anti"), df.join(
        bloom_filter_df, might_contain, "left_semi"
    )


def find_duplicate_keys(df: DataFrame, key: str) -> ScratchTable:
    """Return the values of ``key`` that occur more than once. No other column is shuffled."""
    count_col = get_unique_column_name(df, "uses")
    return ScratchTable(
        df.groupBy(key)
        .agg(row_count().alias(count_col))
        .filter(col(count_col) > 1)
        .drop(count_col),
        "repeats",
    )
