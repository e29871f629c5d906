"""An extendible hash index stored as two Parquet tables on shared storage, built using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, shiftright

from cardiomill.llm.corpus import written
from cardiomill.runtime import checkpoint


@dataclass(frozen=True)
class ExtendibleHashIndex:
    """The directory and bucket tables of an extendible hash index.

    `directory` maps each `slot` (the first `depth` bits of a key) to a `bucket`, its `local_depth` and its `owner`.
    `buckets` has one row per key: `owner`, `bucket`, `key` and `chain_length`, the number of entries with that key.
    A bucket's id is its first slot. Each of the `owners` partitions holds whole buckets covering one key range.
    """

    depth: int
    owners: int
    directory: DataFrame
    buckets: DataFrame


def build_index(
    entries: DataFrame, output_dir: str, key_bits: int, capacity: int
) -> ExtendibleHashIndex:
    """Index the `key_bits`-bit `key` column so that no bucket holds more than `capacity` distinct keys.

    The initial depth is a lower bound derived from the distinct key count. The directory doubles while any bucket
    overflows: overflowing buckets split on the next bit, and all others are shared by twice as many slots. Entries
    with the same key form one chain and count once toward capacity, so duplicates never force a split.
    """
    spark = entries.sparkSession
    key_counts = checkpoint(
        entries.groupBy("key").agg(count("*").alias("chain_length"))
    )

    def slot_col(depth: int) -> Column:
        return shiftright("key", key_bits - depth).alias("slot")

    depth = max(0, (key_counts.count() // capacity).bit_length() - 1)
    directory = spark.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while (
        overflowing := checkpoint(
            key_counts.groupBy(slot_col(depth)).count().filter(col("count") > capacity)
        )
    ).count():
        directory = directory.join(overflowing, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) as slot",
            "local_depth + int(count is not null) as local_depth",
        )
        depth += 1

    num_partitions = min(
        1 << depth, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    directory = directory.withColumn(
        "bucket", expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    )
    directory = directory.withColumn(
        "owner", expr(f"int(shiftright(bucket * {num_partitions}, {depth}))")
    )
    directory = written(directory, f"{output_dir}/directory")
    bucketed = (
        key_counts.select("*", slot_col(depth))
        .join(directory, "slot")
        .select("owner", "bucket", "key", "chain_length")
    )
    buckets = written(
        bucketed.repartitionById(num_partitions, "owner").sortWithinPartitions("key"),
        f"{output_dir}/buckets",
    )
    return ExtendibleHashIndex(depth, num_partitions, directory, buckets)
