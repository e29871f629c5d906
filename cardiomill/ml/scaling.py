"""Per-feature imputation and scaling, fitted on training data and applied unchanged to other data.

MLlib's scalers are not used because they rely on sample standard deviations and approximate quartiles, and do not
accept missing values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.expressions import array_literal
from cardiomill.ml.base import BaseModel, BaseEstimator
from cardiomill.operators.columns import (
    compute_column_quantiles,
    compute_column_stats,
    with_features,
)


@dataclass(eq=False)
class ImputerModel(BaseModel):
    """Replaces missing values with a fixed value per feature."""

    values: np.ndarray

    def _transform(self, df: DataFrame) -> DataFrame:
        imputed_sql = f"zip_with(features, {array_literal(self.values)}, (cell, usual) -> coalesce(cell, usual))"
        return with_features(df, imputed_sql, len(self.values))


@dataclass(eq=False)
class ScalerModel(BaseModel):
    """Scales each value to `(value - center) / scale`. Missing values stay null, or become 0 if `fill` is set."""

    center: np.ndarray
    scale: np.ndarray
    fill: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_sql = (
            f"(cell - {array_literal(self.center)}[j]) / {array_literal(self.scale)}[j]"
        )
        value_sql = f"coalesce({scaled_sql}, 0D)" if self.fill else scaled_sql
        return with_features(
            df, f"transform(features, (cell, j) -> {value_sql})", len(self.center)
        )


@dataclass(eq=False)
class MeanImputer(BaseEstimator):
    """Imputes missing values with the feature's mean, or 0 if the feature is all null."""

    def _fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(compute_column_stats(df).mean)


@dataclass(eq=False)
class MedianImputer(BaseEstimator):
    """Imputes missing values with the feature's exact median, or 0 if the feature is all null."""

    def _fit(self, df: DataFrame) -> ImputerModel:
        return ImputerModel(np.nan_to_num(compute_column_quantiles(df, [0.5])[0]))


@dataclass(eq=False)
class StandardScaler(BaseEstimator):
    """Standardises features by mean and population standard deviation. Constant features use a scale of 1.

    If `fill` is set, missing values are mean-imputed before the standard deviation is computed, and constant features
    become 0 in every row.
    """

    fill: bool = False

    def _fit(self, df: DataFrame) -> ScalerModel:
        stats = compute_column_stats(df)
        variance = (
            stats.variance * stats.count / max(stats.n_rows, 1)
            if self.fill
            else stats.variance
        )
        return ScalerModel(
            stats.mean,
            np.where(variance > 0, np.sqrt(variance), np.inf if self.fill else 1),
            self.fill,
        )


@dataclass(eq=False)
class RobustScaler(BaseEstimator):
    """Scales features by exact median and IQR (1 if the IQR is 0). With `fill`, missing values are median-imputed."""

    fill: bool = False

    def _fit(self, df: DataFrame) -> ScalerModel:
        q1, median, q3 = np.nan_to_num(compute_column_quantiles(df, [0.25, 0.5, 0.75]))
        return ScalerModel(median, np.where(q3 > q1, q3 - q1, 1), self.fill)
