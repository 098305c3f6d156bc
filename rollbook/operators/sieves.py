"""Bloom filtering to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count_if,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

MAX_BITMAP_WORDS = 2**19


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    max_words: int = MAX_BITMAP_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    Each key sets one bit in a broadcast bitmap of at most ``max_words`` words. Hash collisions only
    add false positives to the first DataFrame, which still needs an exact join. Matching is
    null-safe, and the key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(max_words)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    # Keep the predicate null-safe so both outputs retain the same outer join and reuse its broadcast.
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], predicate: Column
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` satisfies ``predicate`` in ``keys_df``.

    ``keys_df`` must be a materialized table containing every key. The Bloom filter is built from
    the included or the excluded keys, whichever set is smaller, so few rows are shuffled whether
    nearly all are kept or nearly all are dropped. Matching is null-safe.
    """
    num_included, num_excluded = keys_df.agg(
        count_if(predicate), count_if(~predicate)
    ).first()
    filter_keys = keys_df.filter(
        predicate if num_included <= num_excluded else ~predicate
    ).select(*key)
    candidates, unmatched = split_by_bloom_filter(df, filter_keys, key)
    filter_keys = filter_keys.toDF(*(f"_{name}" for name in key))
    join_condition = [equal_null(name, f"_{name}") for name in key]
    if num_included <= num_excluded:
        return candidates.join(filter_keys, join_condition, "left_semi")
    return unmatched.unionByName(
        candidates.join(filter_keys, join_condition, "left_anti")
    )
