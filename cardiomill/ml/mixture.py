"""Full-covariance Gaussian mixtures for density estimation on low-dimensional data.

MLlib's implementation initializes from a sample that depends on the partitioning and fits one mixture at a time. This
one is deterministic and can fit several mixtures in shared passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import apply_matrix_udf, reduce_batches
from cardiomill.ml.base import BaseModel, BaseEstimator, warn_not_converged
from cardiomill.ml.sampling import fit_on_samples
from cardiomill.operators.columns import get_num_features

INIT_SAMPLE_ROWS = 4096
VARIANCE_FLOOR = 1e-6
# Expectation-maximisation (EM) stops when the mean log-likelihood improves by less than this.
TOLERANCE = 1e-4
MAX_STEPS = 200


@dataclass(frozen=True)
class MixtureParams:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, stats: np.ndarray) -> MixtureParams:
        """M-step: return the maximum-likelihood mixture given each component's weighted cross products of `(1, x)`."""
        counts = stats[:, 0, 0] + 1e-12
        moments = stats / counts[:, None, None]
        means = moments[:, 0, 1:]
        floor = VARIANCE_FLOOR * np.eye(means.shape[1])
        return cls(
            counts / counts.sum(),
            means,
            moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :] + floor,
        )

    def log_density(self, x: np.ndarray) -> np.ndarray:
        return self._posterior(x)[0]

    def expectations(self, x: np.ndarray) -> tuple[float, np.ndarray]:
        """E-step: return the total log-likelihood and the sufficient statistics that `of` uses for the next mixture."""
        log_density, responsibilities = self._posterior(x)
        return log_density.sum(), _weighted_products(x, responsibilities)

    def _posterior(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        diffs = x.T - self.means[:, :, None]
        sq_mahalanobis = (np.linalg.inv(self.covariances) @ diffs * diffs).sum(axis=1)
        log_coeffs = (
            np.log(self.weights)
            - np.linalg.slogdet(2 * math.pi * self.covariances).logabsdet / 2
        )
        log_joint = log_coeffs[:, None] - sq_mahalanobis / 2
        max_log_joint = log_joint.max(axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        return max_log_joint + np.log(
            scaled_joint.sum(axis=0)
        ), scaled_joint / scaled_joint.sum(axis=0)


def _weighted_products(x: np.ndarray, responsibilities: np.ndarray) -> np.ndarray:
    z = np.vstack([np.ones(len(x)), x.T])
    return (responsibilities[:, None, :] * z) @ z.T


def _init_with_kmeans(
    x: np.ndarray, num_components: int, rng: np.random.Generator
) -> MixtureParams:
    centroids = x[rng.choice(len(x), min(num_components, len(x)), replace=False)]
    for _ in range(20):
        labels = ((x.T - centroids[:, :, None]) ** 2).sum(axis=1).argmin(axis=0)
        mixture = MixtureParams.of(
            _weighted_products(x, labels == np.arange(len(centroids))[:, None])
        )
        centroids = mixture.means
    return mixture


def _run_em(
    mixtures: list[MixtureParams], e_step: Callable[[list[MixtureParams]], list]
) -> list[MixtureParams]:
    prev_log_likelihood = -np.inf
    for _ in range(MAX_STEPS):
        results = e_step(mixtures)
        mixtures = [MixtureParams.of(stats) for _, stats in results]
        log_likelihood = np.array(
            [total / stats[:, 0, 0].sum() for total, stats in results]
        )
        if (log_likelihood - prev_log_likelihood < TOLERANCE).all():
            break
        prev_log_likelihood = log_likelihood
    else:
        warn_not_converged("the Gaussian mixture", MAX_STEPS)
    return mixtures


def fit_mixtures(
    df: DataFrame, specs: Sequence[tuple[slice, int]], seed: int, num_rows: int
) -> list[MixtureParams]:
    """Fit one mixture per `(column_slice, num_components)` in `specs`. `num_rows` is the row count of `df`.

    Each mixture is first fitted to convergence on a sample, so only a few passes over the full dataset are needed.
    """
    column_slices, component_counts = zip(*specs)
    features_df = df.select("features")

    def fit_sample(task: int, sample: np.ndarray) -> MixtureParams:
        x = sample[:, column_slices[task]]
        initial_mixture = _init_with_kmeans(
            x, component_counts[task], np.random.default_rng(seed)
        )
        return _run_em(
            [initial_mixture], lambda mixtures: [mixtures[0].expectations(x)]
        )[0]

    def distributed_e_step(mixtures: list[MixtureParams]) -> list:
        pairs = list(zip(mixtures, column_slices))
        return reduce_batches(
            features_df,
            lambda x: [mixture.expectations(x[:, cols]) for mixture, cols in pairs],
        )

    sampling_options = {
        "samples": len(specs),
        "size": INIT_SAMPLE_ROWS,
        "population": num_rows,
        "seed": seed,
    }
    return _run_em(
        fit_on_samples(df, ["features"], fit_sample, **sampling_options),
        distributed_e_step,
    )


@dataclass(eq=False)
class GaussianMixtureModel(BaseModel):
    """Adds a `log_density` column."""

    mixture: MixtureParams

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "log_density",
            apply_matrix_udf(self.mixture.log_density, "double", "features"),
        )


@dataclass(eq=False)
class GaussianMixture(BaseEstimator):
    """Fits a Gaussian mixture by maximum likelihood. Empty input yields the standard normal distribution."""

    components: int = 2
    seed: int = 42

    def _fit(self, df: DataFrame) -> GaussianMixtureModel:
        if not (num_rows := df.count()):
            return GaussianMixtureModel(
                MixtureParams.of(np.eye(get_num_features(df) + 1)[None])
            )
        return GaussianMixtureModel(
            *fit_mixtures(df, [(slice(None), self.components)], self.seed, num_rows)
        )
