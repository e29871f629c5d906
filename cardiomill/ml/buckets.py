"""Locality-sensitive bucketing for approximate nearest neighbour search. Model size is logarithmic in bucket count."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import apply_matrix_udf
from cardiomill.ml.pca import compute_principal_axes
from cardiomill.ml.sampling import fit_on_samples
from cardiomill.operators.columns import Moments

SAMPLE_ROWS = 4096


@dataclass(frozen=True)
class BucketQuantizer:
    """Splits the feature space in two at each level, like a binary residual quantizer.

    Each level splits at the median along the residuals' first principal axis, then subtracts `shifts[level, side]`
    to align the two halves, so that the next level can use a single split for all buckets.
    """

    mean: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, mean: np.ndarray, num_levels: int, num_rows: int, seed: int
    ) -> BucketQuantizer:
        def fit_sample(_task: int, x: np.ndarray) -> BucketQuantizer:
            residual = np.nan_to_num(x - mean)
            level_params = []
            for _ in range(num_levels):
                axis = compute_principal_axes(Moments.of(residual).scatter, 1)[:, 0]
                projection = residual @ axis
                lower, median, upper = np.quantile(projection, [0.25, 0.5, 0.75])
                residual -= np.outer(np.where(projection > median, upper, lower), axis)
                level_params.append((axis, median, (lower, upper)))
            return cls(mean, *map(np.array, zip(*level_params)))

        sampling_options = {
            "samples": 1,
            "size": SAMPLE_ROWS,
            "population": num_rows,
            "seed": seed,
        }
        return fit_on_samples(df, ["features"], fit_sample, **sampling_options)[0]

    def closest(self, x: np.ndarray, num_probes: int) -> np.ndarray:
        """Return `num_probes` buckets per row by beam search: its own, then those across the nearest splits."""
        gram = self.axes @ self.axes.T
        projections = (np.nan_to_num(x - self.mean) @ self.axes.T)[:, None, :]
        buckets = np.zeros((len(x), 1), np.int64)
        costs = np.zeros((len(x), 1))
        row_idx = np.arange(len(x))[:, None]
        for level, threshold in enumerate(self.cuts):
            margin = projections[:, :, level] - threshold
            costs = np.hstack(
                [costs + np.maximum(margin, 0) ** 2, costs + np.minimum(margin, 0) ** 2]
            )
            buckets = np.hstack([2 * buckets, 2 * buckets + 1])
            projections = np.hstack(
                [projections - shift * gram[level] for shift in self.shifts[level]]
            )
            best = costs.argsort(kind="stable")[:, :num_probes]
            costs, buckets, projections = (
                costs[row_idx, best],
                buckets[row_idx, best],
                projections[row_idx, best],
            )
        return buckets

    def assign(self, df: DataFrame, num_probes: int) -> DataFrame:
        """Add a `bucket` column with each row's bucket, or an array of its closest buckets if `num_probes` > 1."""
        closest = apply_matrix_udf(
            lambda x: self.closest(x, num_probes), "array<bigint>", "features"
        )
        return df.withColumn("bucket", closest if num_probes > 1 else closest[0])
