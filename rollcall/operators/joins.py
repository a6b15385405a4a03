"""Lookup joins, semi-joins and upserts."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollcall.storage.location import Location

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
# Broadcasts pass through the driver, so jobs that process many batches broadcast a full key list only if it is small.
MAX_KEY_LIST_BYTES = 1024 * 1024

# The Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
_MAX_FILTER_WORDS = 8_000_000
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4


def is_small(df: DataFrame, max_bytes: float = inf) -> bool:
    """Return whether ``df`` is file-backed with a total file size within the broadcast limit and ``max_bytes``."""
    files = df.inputFiles()
    limit = min(max_bytes, MAX_BROADCAST_BYTES)
    sizes = (Location(df.sparkSession, file, is_uri=True).size() for file in files)
    return bool(files) and all(total <= limit for total in accumulate(sizes))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the lookup table is known to be small.

    Otherwise leave the join strategy to Spark, which shuffles both sides and splits skewed partitions.
    """
    return broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key_col: str, max_bytes: float = inf
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the stored ``keys_df``, without shuffling it.

    Uses a size-capped Bloom filter if the keys are too large to broadcast or exceed ``max_bytes``.
    The false positive rate is about 1% for up to 40 million keys and rises gradually beyond that.
    """
    filter_df, join_condition = (
        (keys_df.select(key_col), key_col)
        if is_small(keys_df, max_bytes)
        else _build_bloom_filter(keys_df, key_col)
    )
    candidates_df, unmatched_df = (
        df.join(broadcast(filter_df), join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df


def _build_bloom_filter(keys_df: DataFrame, key_col: str) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a DataFrame of words, and the join condition that tests key membership."""
    key_hash = xxhash64(key_col)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    bloom_df = keys_df.groupBy(word_index.alias(f"{key_col}_word")).agg(
        bit_or(bitmask).alias(f"{key_col}_bits")
    )
    return bloom_df, (word_index == col(f"{key_col}_word")) & (
        bitmask.bitwiseAND(col(f"{key_col}_bits")) == bitmask
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose key is in the stored table ``keys_df``, possibly with false positives."""
    return split_by_candidate_keys(df, keys_df, key_col)[0]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return exactly the rows whose key is in the stored table ``keys_df``, prefiltering to minimize the shuffle."""
    candidates_df, _ = split_by_candidate_keys(df, keys_df, key_col, MAX_KEY_LIST_BYTES)
    if is_small(keys_df, MAX_KEY_LIST_BYTES):
        return candidates_df
    # Spark underestimates the size of one column of a wide table and would broadcast the keys without this hint.
    return candidates_df.join(
        keys_df.select(key_col).hint("merge"), key_col, "left_semi"
    )


def upsert(target_df: DataFrame, batch_df: DataFrame, key_col: str) -> DataFrame:
    """Return ``target_df`` merged with ``batch_df``, replacing rows with matching keys and inserting the rest."""
    return (
        target_df.join(batch_df.select(key_col), key_col, "left_anti")
        .unionByName(batch_df)
        .select(*target_df.columns)
    )
