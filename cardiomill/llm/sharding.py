"""Stratified sharding: interleave sources proportionally so that each shard preserves the corpus's source mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, struct, to_json, xxhash64

from cardiomill.functions.expressions import uniform
from cardiomill.llm.corpus import ROW_GROUP_BYTES
from cardiomill.operators.ordering import slice_randomly, with_global_ranks, with_ranks


def assign_shards(docs: DataFrame, num_shards: int = 8, seed: int = 0) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based position within that shard.

    Rows are ordered by a seeded hash of `doc_id` and ranked within their `source`. Row r of n gets the fractional
    position (r + phase) / n, where the phase is random per source so that small sources do not cluster in the middle.
    All sources are merged by that position and split into shards whose row counts differ by at most one. Each shard,
    and each range of slots in it, therefore holds the sources in proportion. Both rankings are computed in parallel
    slices, so a large source is spread over all tasks. The result does not depend on the input partitioning. The output
    partitions are evenly sized, consecutive ranges of the merged order.

    Every row gets a unique slot. Ties between duplicate or null ids are broken by a hash of all columns. A null source
    is its own stratum, and duplicate texts are distributed like any other rows. Empty input gives empty output. All
    columns are preserved, except that existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    stratum = to_json(struct("source")).alias("stratum")
    rows_df = docs.select("doc_id", stratum, struct("*").alias("row"))
    rows_df = rows_df.withColumn("tie", xxhash64(to_json("row")))
    rows_df = slice_randomly(rows_df, seed, "doc_id", "if(doc_id is null, tie, null)")
    ranked_df = with_ranks(rows_df, ["stratum"], ["draw", "doc_id", "tie"])

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged_df = (
        ranked_df.selectExpr(
            "row", "stratum", f"(rank + {uniform(seed, 'stratum')}) / n as fraction"
        )
        .withColumn(
            "slice",
            expr(f"least(int(fraction * {num_partitions}), {num_partitions - 1})"),
        )
        .repartitionById(num_partitions, "slice")
    )
    local_rank = (
        row_number().over(Window.partitionBy("slice").orderBy("fraction", "stratum"))
        - 1
    )
    sharded_df = with_global_ranks(
        merged_df.withColumn("place", local_rank)
    ).withColumn("shard", expr(f"rank * {num_shards} div n"))
    slot = expr(f"rank - (shard * n + {num_shards - 1}) div {num_shards}")
    row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, path: str, num_shards: int = 8, seed: int = 0
) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives rows in slot order.

    `assign_shards` already partitions the rows in that order, so the write needs no extra shuffle.
    """
    sorted_df = assign_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        "shard"
    ).parquet(path)
