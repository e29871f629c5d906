"""Feature vectors and per-feature statistics. Only model-sized aggregates are collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.arrow import reduce_batches, to_numpy
from cardiomill.functions.expressions import finite_or_null

QUANTILE_BINS = 256


def with_features(
    df: DataFrame, features: Column | str, num_features: int
) -> DataFrame:
    """Set the `features` column and store its length in the schema metadata, so later stages need not read the data."""
    column = expr(features) if isinstance(features, str) else features
    features_col = column.alias("features", metadata={"width": int(num_features)})
    return df.select(
        *({name: name for name in df.columns} | {"features": features_col}).values()
    )


def get_num_features(df: DataFrame) -> int:
    num_features = df.schema["features"].metadata.get("width")
    return (
        num_features
        if num_features is not None
        else sum(size for (size,) in df.selectExpr("size(features)").head(1))
    )


def assemble_features(df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into `features` in the given order. NaN and infinite values become null."""
    other_cols = [name for name in df.columns if name not in input_cols]
    assembled_df = df.selectExpr(*other_cols, f"array({', '.join(input_cols)}) as raw")
    return with_features(
        assembled_df,
        f"transform(raw, cell -> {finite_or_null('cell')})",
        len(input_cols),
    ).drop("raw")


def sanitize_features(df: DataFrame, num_features: int) -> DataFrame:
    """Replace non-finite feature values with null, and vectors of the wrong length with all-null vectors."""
    cleaned_sql = f"transform(features, cell -> {finite_or_null('cell')})"
    return with_features(
        df,
        f"if(size(features) = {num_features}, {cleaned_sql}, array_repeat(double(null), {num_features}))",
        num_features,
    )


def cells(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `features` into one row per element, with its feature index `j` and `value`."""
    # posexplode_outer stops Catalyst from inferring a filter that would evaluate `features` a second time.
    return df.selectExpr(
        *passthrough_cols, "posexplode_outer(features) as (j, value)"
    ).filter("j is not null")


def missing_indices_sql(condition: str = "true") -> str:
    """Build a SQL expression for the feature indices `j` where the value is null and `condition` holds."""
    return f"array_compact(transform(features, (cell, j) -> if(cell is null and {condition}, j, null)))"


def collect_column_vectors(stats_df: DataFrame, num_features: int) -> list[np.ndarray]:
    """Collect each column other than `j` into a vector indexed by `j`, with NaN for nulls and absent rows."""
    table = stats_df.toArrow()
    vectors = np.full((table.num_columns - 1, num_features), np.nan)
    vectors[:, to_numpy(table["j"])] = [
        to_numpy(column) for column in table.drop_columns("j").columns
    ]
    return list(vectors)


@dataclass(frozen=True)
class ColumnStats:
    """Per-feature statistics of non-null values. The mean is 0 if all null; the variance is 0 if all null or constant."""

    n_rows: int
    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


def compute_column_stats(df: DataFrame) -> ColumnStats:
    has_variance_sql = "min(value) < max(value)"
    stats_df = (
        cells(df)
        .groupBy("j")
        .agg(
            expr("count(*)"),
            expr("count(value)"),
            expr(f"if({has_variance_sql}, avg(value), min(value))"),
            expr(f"if({has_variance_sql}, var_pop(value), 0)"),
        )
    )
    n_rows, count, mean, variance = np.nan_to_num(
        collect_column_vectors(stats_df, get_num_features(df))
    )
    return ColumnStats(
        int(n_rows.max(initial=0)), count.astype(np.int64), mean, variance
    )


def count_missing_values(df: DataFrame, group_col: str) -> DataFrame:
    """Count missing values and affected rows by `group_col` and feature `j`. Totals across features have `j` = -1."""
    num_features = get_num_features(df)
    return (
        df.selectExpr(group_col, f"concat(array(-1), {missing_indices_sql()}) as gaps")
        .selectExpr(group_col, "size(gaps) - 1 as in_row", "explode_outer(gaps) as j")
        .groupBy(group_col, "j")
        .agg(
            expr("count(*) as n_rows"),
            expr("sum(if(j < 0, in_row, 1)) as n_missing"),
            expr("count_if(in_row > 0) as n_rows_missing"),
        )
        .groupBy(group_col)
        .agg(
            expr(
                "map_from_entries(collect_list((j, struct(n_rows, n_missing, n_rows_missing)))) as counts"
            )
        )
        .selectExpr(
            group_col, "counts", f"explode(sequence(-1, {num_features - 1})) as j"
        )
        .selectExpr(
            group_col,
            "j",
            "counts[-1].n_rows as n_rows",
            f"counts[-1].n_rows * if(j < 0, {num_features}, 1) as n_cells",
            "coalesce(counts[j].n_missing, 0) as n_missing",
            "coalesce(counts[j].n_rows_missing, 0) as n_rows_missing",
        )
        .withColumn("share", expr("n_missing / n_cells"))
    )


def approximate_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each feature's `n` and approximate `q1`, `median` and `q3` in one pass, within `rank_error * n` ranks."""
    # Request extra accuracy because merging quantile sketches loosens their error bound.
    quartiles_sql = f"percentile_approx(value, array(0.25, 0.5, 0.75), {round(4 / rank_error)}) as quartiles"
    all_features_df = df.sparkSession.range(
        get_num_features(df), numPartitions=1
    ).selectExpr("int(id) as j", "null as value")
    summary_df = (
        cells(df)
        .union(all_features_df)
        .groupBy("j")
        .agg(expr("count(value) as n"), expr(quartiles_sql))
    )
    return summary_df.selectExpr(
        "j", "n", "quartiles[0] as q1", "quartiles[1] as median", "quartiles[2] as q3"
    )


def _compute_histograms(x: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the count, minimum and maximum per feature and bin.

    `edges` are inclusive upper bounds. The first bin contains only values equal to its edge.
    """
    sorted_values = np.sort(x.T)
    offsets = np.array(
        [
            np.hstack(
                [
                    values.searchsorted(feature_edges[:, :1]),
                    values.searchsorted(feature_edges, "right"),
                ]
            )
            for values, feature_edges in zip(sorted_values, edges)
        ]
    )
    counts = np.diff(offsets)
    feature_idx = np.arange(len(sorted_values))[:, None, None]
    mins = sorted_values[feature_idx, offsets[..., :-1] % len(x)]
    maxs = sorted_values[feature_idx, offsets[..., 1:] - 1]
    return counts, np.where(counts, mins, np.inf), np.where(counts, maxs, -np.inf)


def _merge_histograms(left: tuple, right: tuple) -> tuple[np.ndarray, ...]:
    return (
        left[0] + right[0],
        np.minimum(left[1], right[1]),
        np.maximum(left[2], right[2]),
    )


def _bin_edges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    fractions = np.linspace(0, 1, QUANTILE_BINS)
    return np.sort(np.clip(low * (1 - fractions) + high * fractions, low, high))


def compute_column_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> np.ndarray:
    """Compute exact, linearly interpolated quantiles, indexed by `[probability, feature]`. All-null features yield NaN.

    Feature values are never shuffled. Each pass builds a histogram around each target rank and narrows the search to
    one bin, so a billion rows take about five passes regardless of skew or duplicate values.
    """
    num_features = get_num_features(df)
    features_df = df.select("features")
    unbounded_edges = np.tile([-np.inf, np.inf], (num_features, 1, 1))
    totals = reduce_batches(
        features_df,
        lambda x: _compute_histograms(x, unbounded_edges),
        _merge_histograms,
    )
    if totals is None:
        return np.full((len(probabilities), num_features), np.nan)
    n, mins, maxs = (stat[..., 1] for stat in totals)
    position = np.round(np.maximum(n - 1, 0) * np.asarray(probabilities), 9)
    rank = np.hstack([np.floor(position), np.ceil(position)])[..., None]
    low, high = (
        np.broadcast_to(np.where(n, bound, 0)[..., None], rank.shape)
        for bound in (mins, maxs)
    )
    while (low < high).any():
        counts, mins, maxs = reduce_batches(
            features_df,
            lambda x: _compute_histograms(x, _bin_edges(low, high)),
            _merge_histograms,
        )
        is_below_rank = counts.cumsum(-1) <= rank
        rank = rank - (counts * is_below_rank).sum(-1, keepdims=True)
        target_bin = is_below_rank.argmin(-1, keepdims=True)
        low, high = (
            np.where(n[..., None], np.take_along_axis(bound, target_bin, -1), 0)
            for bound in (mins, maxs)
        )
    lower_values, upper_values = np.hsplit(low[..., 0], 2)
    return np.where(
        n, lower_values + (upper_values - lower_values) * (position % 1), np.nan
    ).T


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix. `+` is a numerically stable merge (Chan, Golub and LeVeque)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> Moments:
        x = np.column_stack(columns)
        mean = x.sum(axis=0) / max(len(x), 1)
        centred = x - mean
        return cls(len(x), mean, centred.T @ centred)

    def inverse_deviations(self) -> np.ndarray:
        """Return each column's inverse population standard deviation, or 0 if it is constant up to rounding error."""
        std = np.sqrt(self.scatter.diagonal() / max(self.n, 1))
        return 1 / np.where(std > 1e-12 * np.abs(self.mean), std, np.inf)

    def scaled(self, factors: np.ndarray) -> Moments:
        """Return the moments after multiplying each column by its scale factor."""
        return Moments(
            self.n, self.mean * factors, self.scatter * np.outer(factors, factors)
        )

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / max(n, 1)
        return Moments(
            n,
            self.mean + delta * weight,
            self.scatter + other.scatter + np.outer(delta, delta) * self.n * weight,
        )


def compute_moments(df: DataFrame, *extra_cols: str) -> Moments:
    """Compute the moments of `features` followed by `extra_cols` in one pass. `features` must not contain nulls."""
    moments = reduce_batches(df.select("features", *extra_cols), Moments.of)
    return moments or Moments.of(np.empty((0, get_num_features(df) + len(extra_cols))))
