"""Feature selection by variance, by F-tests against the target, and by pairwise correlation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.distributions import f_upper_tail
from cardiomill.functions.expressions import array_literal
from cardiomill.ml.base import BaseModel, BaseEstimator
from cardiomill.ml.scaling import ScalerModel, StandardScaler
from cardiomill.operators.columns import (
    collect_column_vectors,
    cells,
    compute_column_stats,
    compute_moments,
    get_num_features,
    with_features,
)


@dataclass(eq=False)
class SelectorModel(BaseModel):
    """Keeps the `selected` features in their original order. `scores` holds each feature's score, NaN if undefined."""

    selected: np.ndarray
    scores: np.ndarray

    def _transform(self, rows: DataFrame) -> DataFrame:
        mask_sql = array_literal(self.selected, "boolean")
        return with_features(
            rows, f"filter(features, (cell, j) -> {mask_sql}[j])", self.selected.sum()
        )


@dataclass(eq=False)
class VarianceSelectorModel(SelectorModel):
    counts: np.ndarray


@dataclass(eq=False)
class SignificanceSelectorModel(SelectorModel):
    p_values: np.ndarray


@dataclass(eq=False)
class CorrelationSelectorModel(SelectorModel):
    first_partners: np.ndarray


@dataclass(eq=False)
class ConstantFeatureFallback(BaseModel):
    """Adds a constant feature if none were selected, so that a downstream model falls back to a baseline prediction."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows if get_num_features(rows) else with_features(rows, "array(0D)", 1)


def regression_f(rows: DataFrame) -> DataFrame:
    """Compute the `f_score` of each feature `j` from its correlation with `y`. Missing values are mean-imputed."""
    r2_sql = "try_divide(count(value) * pow(covar_pop(value, y), 2), count(*) * var_pop(value) * var_pop(y))"
    is_defined_sql = "min(value) < max(value) and min(y) < max(y) and count(*) >= 3"
    score_sql = f"if({r2_sql} > 1 - 1e-14, double('inf'), {r2_sql} / (1 - {r2_sql}) * (count(*) - 2))"
    return (
        cells(rows, "y")
        .groupBy("j")
        .agg(expr(f"if({is_defined_sql}, {score_sql}, null) as f_score"))
    )


def anova_f(rows: DataFrame) -> DataFrame:
    """Compute the one-way ANOVA `f_score` and degrees of freedom of each feature `j`, grouped by class `y`.

    Missing values are mean-imputed.
    """
    class_stats_df = (
        cells(rows, "y")
        .groupBy("j", "y")
        .agg(
            expr("count(*) as size"),
            expr("count(value) as n"),
            expr("avg(value) as mean"),
            expr("var_pop(value) as variance"),
            expr("min(value) as low"),
            expr("max(value) as high"),
        )
    )
    mean_diff_sql = "mean - try_divide(sum(n * mean) over (partition by j), sum(n) over (partition by j))"
    sum_squares_df = (
        class_stats_df.withColumn("shift", expr(mean_diff_sql))
        .groupBy("j")
        .agg(
            expr("sum(pow(n * shift, 2) / size) as explained"),
            expr(
                "sum(n * variance + n * shift * shift * (1 - n / size)) as unexplained"
            ),
            expr("count(*) - 1 as df_between"),
            expr("sum(size) - count(*) as df_within"),
            expr("min(low) < max(high) as varies"),
        )
    )
    score_sql = "coalesce(try_divide(explained * df_within, unexplained * df_between), double('inf'))"
    return sum_squares_df.selectExpr(
        "j",
        f"if(varies and df_between > 0 and df_within > 0, {score_sql}, null) as f_score",
        "df_between",
        "df_within",
    )


def absolute_correlations(rows: DataFrame) -> np.ndarray:
    """Compute the absolute Pearson correlation matrix after mean imputation. Constant features yield NaN."""
    scatter = compute_moments(
        StandardScaler(fill=True).fit(rows).transform(rows)
    ).scatter
    norms = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), np.nan))
    return np.minimum(np.abs(scatter) / np.outer(norms, norms), 1)


@dataclass(eq=False)
class VarianceSelector(BaseEstimator):
    """Selects the features whose population variance exceeds the threshold."""

    threshold: float = 0.01

    def _fit(self, rows: DataFrame) -> VarianceSelectorModel:
        stats = compute_column_stats(rows)
        variance = np.where(stats.count > 0, stats.variance, np.nan)
        return VarianceSelectorModel(variance > self.threshold, variance, stats.count)


@dataclass(eq=False)
class NonConstantScalerModel(BaseModel):
    selection: SelectorModel
    scaler: ScalerModel

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.scaler.transform(self.selection.transform(rows))


@dataclass(eq=False)
class NonConstantScaler(BaseEstimator):
    """Fits `StandardScaler` then `VarianceSelector` in one pass, since a standardised feature has variance 1 or 0."""

    def _fit(self, rows: DataFrame) -> NonConstantScalerModel:
        stats = compute_column_stats(rows)
        has_variance = stats.variance > 0
        scaler = ScalerModel(
            stats.mean[has_variance], np.sqrt(stats.variance[has_variance]), fill=False
        )
        return NonConstantScalerModel(
            SelectorModel(has_variance, has_variance.astype(float)), scaler
        )


@dataclass(eq=False)
class KBestSelector(BaseEstimator):
    """Selects the top `k` features by `f_score`, breaking ties in favour of the higher index.

    Features with an undefined score, including constant features, are never selected.
    """

    score: Callable[[DataFrame], DataFrame]
    k: int

    def _fit(self, rows: DataFrame) -> SelectorModel:
        (scores,) = collect_column_vectors(
            self.score(rows).select("j", "f_score"), get_num_features(rows)
        )
        # Round the scores so that duplicate features tie even if their partial sums were merged in different orders.
        ranking = sorted(
            (float(f"{score:.10e}"), j)
            for j, score in enumerate(scores)
            if not np.isnan(score)
        )
        top_indices = [j for _, j in ranking[::-1][: self.k]]
        return SelectorModel(np.isin(np.arange(len(scores)), top_indices), scores)


@dataclass(eq=False)
class SignificanceSelector(BaseEstimator):
    """Selects the features whose ANOVA p-value is at most `level`."""

    level: float = 0.05

    def _fit(self, rows: DataFrame) -> SignificanceSelectorModel:
        scores, dof_between, dof_within = collect_column_vectors(
            anova_f(rows), get_num_features(rows)
        )
        p_values = np.array([*map(f_upper_tail, scores, dof_between, dof_within)])
        return SignificanceSelectorModel(p_values <= self.level, scores, p_values)


@dataclass(eq=False)
class CorrelationSelector(BaseEstimator):
    """Drops a feature if its absolute correlation with any earlier feature, dropped or not, exceeds the threshold.

    For each feature, `scores` counts these earlier features and `first_partners` holds their lowest index, or -1.
    """

    threshold: float = 0.9

    def _fit(self, rows: DataFrame) -> CorrelationSelectorModel:
        is_correlated = np.triu(absolute_correlations(rows) > self.threshold, 1)
        counts = is_correlated.sum(axis=0)
        return CorrelationSelectorModel(
            counts == 0, counts, np.where(counts, is_correlated.argmax(axis=0), -1)
        )
