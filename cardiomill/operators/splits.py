"""Deterministic folds, holdout sets and batches with exact sizes, based only on the seed and the row keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.expressions import array_literal
from cardiomill.operators.ordering import (
    slice_randomly,
    slice_by_range,
    with_global_ranks,
    with_ranks,
)

# Sentinel for a fit on all rows, where no fold is held out.
NO_FOLD = -1


def _with_random_ranks(df: DataFrame, seed: int) -> DataFrame:
    row_number_expr = (
        "row_number() over (partition by slice order by draw, id) - 1 as place"
    )
    return with_global_ranks(
        slice_randomly(df, seed, "id").selectExpr("*", row_number_expr)
    )


def assign_folds(df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a random `fold` and its `fold_size`. The first `n mod folds` folds each get one extra row."""
    return _with_random_ranks(df, seed).selectExpr(
        *df.columns,
        f"int(rank % {folds}) as fold",
        f"n div {folds} + int(rank % {folds} < n % {folds}) as fold_size",
    )


def assign_consecutive_folds(df: DataFrame, folds: int) -> DataFrame:
    """Add an unshuffled `fold`. Folds are contiguous id ranges of near-equal size, with the larger folds first."""
    base_size = f"(n div {folds})"
    remainder = f"(n % {folds})"
    fold_expr = f"if(rank < {remainder} * ({base_size} + 1), rank div ({base_size} + 1), (rank - {remainder}) div greatest({base_size}, 1))"
    return with_global_ranks(slice_by_range(df, "id")).selectExpr(
        *df.columns, f"int({fold_expr}) as fold"
    )


def get_class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class `y`, ordered by class label."""
    return dict(sorted(df.groupBy("y").count().collect()))


def class_lookup_sql(values_by_class: dict[int, int], label_col: str = "y") -> str:
    """Build a SQL expression that looks up a row's class label in `values_by_class`."""
    keys_sql = array_literal([*values_by_class], "int")
    values_sql = array_literal([*values_by_class.values()], "bigint")
    return f"map_from_arrays({keys_sql}, {values_sql})[{label_col}]"


def with_stratified_random_ranks(
    df: DataFrame, stratum_expr: str, seed: int
) -> DataFrame:
    """Add a random zero-based `rank` within each stratum defined by the SQL expression `stratum_expr`."""
    sliced_df = slice_randomly(df.withColumn("stratum", expr(stratum_expr)), seed, "id")
    return with_ranks(sliced_df, ["stratum"], ["draw", "id"]).select(
        *df.columns, "rank"
    )


def assign_stratified_folds(df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a random `fold` such that fold sizes differ by at most one, both within each class `y` and overall."""
    class_sizes = get_class_sizes(df)
    class_offset_expr = class_lookup_sql(
        dict(zip(class_sizes, accumulate(class_sizes.values(), initial=0)))
    )
    fold_expr = f"int(({class_offset_expr} + rank) % {folds}) as fold"
    return with_stratified_random_ranks(df, "y", seed).selectExpr(
        *df.columns, fold_expr
    )


def assign_holdout(df: DataFrame, validation_share: float, seed: int) -> DataFrame:
    """Add `role`: 'validation' for `ceil(validation_share * n)` random rows and 'fit' for the rest."""
    fraction = Fraction(validation_share).limit_denominator(10_000)
    is_validation = f"rank * {fraction.denominator} < n * {fraction.numerator}"
    return _with_random_ranks(df, seed).selectExpr(
        *df.columns, f"if({is_validation}, 'validation', 'fit') as role"
    )


def compute_holdout_sizes(
    class_sizes: dict[int, int], validation_share: float
) -> dict[int, int]:
    """Allocate `ceil(validation_share * n)` holdout rows across classes proportionally, to within one row."""
    total = sum(class_sizes.values())
    n_holdout = math.ceil(Fraction(validation_share).limit_denominator(10_000) * total)
    quotas = {label: size * n_holdout // total for label, size in class_sizes.items()}
    for label in sorted(
        class_sizes, key=lambda label: -(class_sizes[label] * n_holdout % total)
    )[: n_holdout - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def assign_stratified_holdout(
    df: DataFrame, validation_share: float, seed: int
) -> DataFrame:
    """Add `role` as in `assign_holdout`, preserving the proportion of each class `y` to within one row."""
    role_expr = f"if(rank < {class_lookup_sql(compute_holdout_sizes(get_class_sizes(df), validation_share))}, 'validation', 'fit')"
    return with_stratified_random_ranks(df, "y", seed).selectExpr(
        *df.columns, f"{role_expr} as role"
    )


def assign_batches(
    examples_df: DataFrame, keys: Sequence[str], epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Return one row per example and one-based `epoch`, with its `batch` and `slot`. Each epoch is reshuffled."""
    exploded_df = examples_df.withColumn(
        "epoch", expr(f"explode(sequence(1, {epochs}))")
    )
    ranked_df = with_ranks(
        slice_randomly(exploded_df, seed, "epoch", *keys), ["epoch"], ["draw", *keys]
    )
    return ranked_df.selectExpr(
        "epoch",
        *examples_df.columns,
        f"rank div {batch_size} as batch",
        f"int(rank % {batch_size}) as slot",
    )


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add `class_size` and a balanced `weight`. Every class `y` has equal total weight, and the weights sum to n."""
    class_sizes = get_class_sizes(df)
    with_size_df = df.withColumn("class_size", expr(class_lookup_sql(class_sizes)))
    return with_size_df.withColumn(
        "weight",
        expr(f"{sum(class_sizes.values())}D / ({len(class_sizes)} * class_size)"),
    )
