"""Single-pass PCA from the scatter matrix. Unlike MLlib's PCA, the model centres rows and uses deterministic signs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import apply_matrix_udf
from cardiomill.ml.base import BaseModel, BaseEstimator
from cardiomill.operators.columns import Moments, compute_moments, with_features


def compute_principal_axes(scatter: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top unit eigenvectors as columns, signed so that each one's largest-magnitude loading is positive."""
    axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_components]
    return axes * np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=0, keepdims=True), axis=0)
    )


@dataclass(eq=False)
class PcaModel(BaseModel):
    """Replaces `features` with its projection onto the principal axes."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.axes

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_features(
            df,
            apply_matrix_udf(self.project, "array<double>", "features"),
            self.axes.shape[1],
        )


def standardised_pca(summary: Moments, components: int = 2) -> PcaModel:
    """Build a model that combines standardisation and PCA into a single projection of the unscaled features."""
    scale = summary.inverse_deviations()
    return PcaModel(
        summary.mean,
        scale[:, None]
        * compute_principal_axes(summary.scaled(scale).scatter, components),
    )


@dataclass(eq=False)
class Pca(BaseEstimator):
    components: int = 2

    def _fit(self, df: DataFrame) -> PcaModel:
        moments = compute_moments(df)
        return PcaModel(
            moments.mean, compute_principal_axes(moments.scatter, self.components)
        )
