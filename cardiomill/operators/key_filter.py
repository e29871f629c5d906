"""A Bloom filter stored as a small broadcast table, used to drop large non-matching rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum filter size in 64-bit words, regardless of key count. The false positive rate is 3% at 30 million keys.
BLOOM_FILTER_WORDS = 1 << 22
BITS_PER_KEY = 3


def _probe_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index_sql = (
        f"pmod(shiftright({hash_sql}, {6 * BITS_PER_KEY}), {BLOOM_FILTER_WORDS})"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    filter_df = keys_df.groupBy(expr(f"{word_index_sql} as filter_word")).agg(
        expr(f"bit_or({bitmask_sql}) as filter_bits")
    )
    return df.join(
        broadcast(filter_df),
        expr(
            f"filter_word = {word_index_sql} and (~filter_bits & ({bitmask_sql})) = 0"
        ),
        how,
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` on all columns of `keys_df` without shuffling `df`. The result may include false positives.

    The join keys must have the same types on both sides, because the hash depends on the type.
    """
    return _probe_bloom_filter(df, keys_df, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that `bloom_semi_join` filters out."""
    return _probe_bloom_filter(df, keys_df, "left_anti")
