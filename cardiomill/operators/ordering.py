"""Ranks, lag/lead, exact quantiles and joins within groups that may be far too large for a single task.

These functions add or use a `slice` column that splits each group into bounded slices. Windows and joins run per
slice, and only a few summary rows per slice are combined across the group. For order-dependent operations, slice
numbers must increase with the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, lead, struct

from cardiomill.functions.expressions import array_literal, seeded_hash
from cardiomill.runtime import checkpoint

SLICES_PER_PARTITION = 4
ROW_IDS_PER_PARTITION = 1 << 33


def slice_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition rows into balanced, sorted slices and add `place`, the zero-based index within each slice.

    `order_by` should start with the group keys and end with a tie-breaker for frequent values. Range boundaries are
    sampled and would change on recomputation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_expr = f"monotonically_increasing_id() % {ROW_IDS_PER_PARTITION} as place"
    return checkpoint(
        sorted_df.selectExpr("*", "spark_partition_id() as slice", index_expr)
    )


def slice_by_position(
    df: DataFrame, position_column: str, slice_size: int
) -> DataFrame:
    """Bucket an integer position column into slices of about `slice_size` positions, without scanning the data."""
    return df.withColumn("slice", expr(f"{position_column} div {slice_size}"))


def slice_randomly(df: DataFrame, seed: int, *keys: str) -> DataFrame:
    """Add `draw`, a seeded hash of the keys, and slice by it. The random order is independent of the slice count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (n_partitions * SLICES_PER_PARTITION).bit_length()
    hash_expr = seeded_hash(seed, *keys)
    return df.selectExpr(
        "*",
        f"{hash_expr} as draw",
        f"int(shiftrightunsigned({hash_expr}, {64 - slice_bits})) as slice",
    )


def join_group_values(
    sliced_df: DataFrame,
    per_group_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join one row per group to every row in that group, salting by `slice` so that larger groups get more salts."""
    per_slice_df = (
        sliced_df.select(*keys, "slice").distinct().join(per_group_df, list(keys))
    )
    return sliced_df.join(per_slice_df.hint("shuffle_hash"), [*keys, "slice"], how)


def _compute_slice_offsets(
    sliced_df: DataFrame, keys: Sequence[str], weight: str, *extra_aggs: Column
) -> DataFrame:
    """For each group and slice, compute `ahead`, the total weight of preceding slices, and `n`, the group total."""
    partition_clause = f"partition by {', '.join(keys)}"
    sizes_df = sliced_df.groupBy(*keys, "slice").agg(
        expr(f"sum({weight}) as size"), *extra_aggs
    )
    window_exprs = (
        f"sum(size) over ({partition_clause} order by slice) - size as ahead",
        f"sum(size) over ({partition_clause}) as n",
    )
    return sizes_df.selectExpr("*", *window_exprs).drop("size").hint("shuffle_hash")


def with_sorted_ranks(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a zero-based `rank` and the group size `n` to the output of `slice_by_range`, without sorting it again."""
    offsets_df = _compute_slice_offsets(
        sliced_df, keys, "1", expr("min(place) as first_place")
    )
    ranked_df = sliced_df.join(offsets_df, [*keys, "slice"]).withColumn(
        "rank", expr("ahead + place - first_place")
    )
    return ranked_df.drop("ahead", "first_place")


def with_ranks(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Add `rank`, the cumulative weight of the preceding rows in the group, and `n`, the group's total weight."""
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumn("rank", expr(f"sum({weight})").over(running_window))
        .join(_compute_slice_offsets(sliced_df, keys, weight), [*keys, "slice"])
        .withColumn("rank", expr(f"ahead + rank - ({weight})"))
        .drop("ahead")
    )


def with_global_ranks(sliced_df: DataFrame) -> DataFrame:
    """Add a zero-based global `rank` and the total row count `n`. Rows must have `place`, their index in the slice.

    Slice sizes are collected to the driver, so the slices must come from `slice_by_range` or `slice_randomly`, which
    create only a few per shuffle partition.
    """
    slice_sizes = dict(sliced_df.groupBy("slice").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                slice_sizes.get(slice_id, 0)
                for slice_id in range(max(slice_sizes, default=0) + 1)
            ),
        ]
    )
    return sliced_df.selectExpr(
        "*",
        f"{array_literal(offsets, 'bigint')}[slice] + place as rank",
        f"{offsets[-1]}L as n",
    )


def quantile(value: str, probability: Fraction) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of rows ranked by `value`."""
    scaled_rank = f"(n - 1) * {probability.numerator}"
    scale = probability.denominator
    lower = f"max(if(rank <= {scaled_rank} div {scale}, {value}, null))"
    upper = f"max(if(rank <= {scaled_rank} div {scale} + 1, {value}, null))"
    return expr(
        f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % {scale}) / {scale})"
    )


def with_lag_lead(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    **offsets: int,
) -> DataFrame:
    """Apply `lag` and `lead` across slices: `previous=-1` adds a struct `previous` with the prior row's `columns`.

    Only the few rows at slice boundaries are shuffled a second time, to look up adjacent rows in other slices.
    """
    row_struct = struct(*columns)
    max_offset = max(map(abs, offsets.values()))
    slice_window = Window.partitionBy(*keys, "slice").orderBy(order_by)
    group_window = Window.partitionBy(*keys).orderBy(order_by)
    is_boundary = (
        lag(order_by, max_offset).over(slice_window).isNull()
        | lead(order_by, max_offset).over(slice_window).isNull()
    )
    windowed_df = sliced_df.withColumns(
        {"at_end": is_boundary}
        | {name: lead(row_struct, k).over(slice_window) for name, k in offsets.items()}
    )
    boundary_df = windowed_df.filter("at_end").withColumns(
        {
            name: coalesce(name, lead(row_struct, k).over(group_window))
            for name, k in offsets.items()
        }
    )
    return windowed_df.filter("not at_end").unionByName(boundary_df).drop("at_end")
