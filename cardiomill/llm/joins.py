"""Joins that handle key skew and avoid shuffling document text where possible."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cardiomill.operators.key_filter import bloom_semi_join, bloom_anti_join
from cardiomill.runtime import checkpoint, fits_broadcast

MIN_ROWS_PER_SALT = 128
MAX_HOT_KEYS = 100_000


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    key: str,
    size_col: str,
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's single row in `groups_df`, adding a `salt` derived from a hash of column `by`.

    `groups_df` is a checkpointed or written table whose `size_col` holds the row count for each `key`. A group's salt
    count is proportional to its size. The rows-per-salt target is at least 1 / `MAX_HOT_KEYS` of all rows, so fewer
    than `MAX_HOT_KEYS` groups have multiple salts, and only those hot keys are broadcast.
    """
    total_rows = groups_df.agg(F.sum(size_col)).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(total_rows / MAX_HOT_KEYS))
    num_salts = ceil(col(size_col) / rows_per_salt)
    hot_keys = groups_df.filter(col(size_col) > rows_per_salt).select(
        key, num_salts.alias("salts")
    )
    salt = pmod(xxhash64(by), coalesce("salts", lit(1)))
    salted = (
        df.join(broadcast(hot_keys), key, "left").withColumn("salt", salt).drop("salts")
    )
    return salted.join(
        groups_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
        [key, "salt"],
        how,
    )


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join a wide table to a narrow lookup table keyed by id.

    The lookup table is broadcast if it is small enough. Otherwise, only rows that pass a Bloom filter on its ids are
    shuffled. A `left` or `left_anti` join reads the remaining rows in a second scan, without shuffling them.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    ids = lookup_df.select(col(key).cast(df.schema[key].dataType))
    joined = bloom_semi_join(df, ids).join(lookup_df.hint("shuffle_hash"), key, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_anti_join(df, ids), allowMissingColumns=True)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded_df`, preserving all columns and their order."""
    packed = docs.select("doc_id", struct("*").alias("row"))
    return join_by_id(packed, excluded_df.select("doc_id"), "left_anti").select("row.*")
