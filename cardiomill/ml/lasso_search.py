"""Lasso grid search that fits each stage once and reuses it across all folds and candidates that can share it."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cardiomill.functions.arrow import apply_matrix_udf, reduce_batches
from cardiomill.ml.imputation import KnnImputer
from cardiomill.ml.linear import LinearModel, solve_lasso
from cardiomill.ml.mixture import fit_mixtures
from cardiomill.ml.outliers import USUAL_SHARE
from cardiomill.ml.pca import standardised_pca
from cardiomill.ml.validation import Fold, map_folds
from cardiomill.operators.columns import (
    Moments,
    compute_column_quantiles,
    with_features,
)
from cardiomill.runtime import checkpoint


@dataclass(frozen=True)
class LassoGrid:
    alphas: Sequence[float] = (1.0, 5.0, 10.0)
    neighbors: Sequence[int] = (3, 5, 7)
    clusters: Sequence[int] = (2, 3, 4, 5)
    seed: int = 42

    @property
    def candidates(self) -> list[tuple[float, int, int]]:
        return list(itertools.product(self.alphas, self.neighbors, self.clusters))

    def cross_validate(self, df: DataFrame) -> DataFrame:
        """Return `candidate`, `fold`, `y` and the out-of-fold `prediction` for every row.

        All folds and neighbour counts share one neighbour search. Each row then holds one imputed vector per count,
        concatenated so that they share every later pass. Folds are scanned too few times to be worth checkpointing.
        """
        folds = KnnImputer(max(self.neighbors)).impute_folds(
            df, *self.neighbors, stored=False
        )
        return map_folds(self._predict_fold, folds)

    def _predict_fold(self, fold: Fold) -> DataFrame:
        models = self._fit(fold.fit)

        def predict(x: np.ndarray) -> np.ndarray:
            features_by_k = self._versions(x)
            return np.column_stack(
                [
                    models[alpha, k, num_components].predict(features_by_k[k])
                    for alpha, k, num_components in self.candidates
                ]
            )

        predictions = fold.held.select(
            "y", apply_matrix_udf(predict, "array<double>", "features").alias("all")
        )
        return predictions.selectExpr(
            "y", "posexplode_outer(all) as (candidate, prediction)"
        )

    def _versions(self, x: np.ndarray) -> dict[int, np.ndarray]:
        return dict(zip(self.neighbors, np.hsplit(x, len(self.neighbors))))

    def _fit(self, df: DataFrame) -> dict[tuple[float, int, int], LinearModel]:
        """Fit one lasso per candidate on the standardised inliers, with weights converted back to the original scale."""
        moments = reduce_batches(
            df.select("features"),
            lambda x: [*map(Moments.of, self._versions(x).values())],
        )
        scales = {k: m.inverse_deviations() for k, m in zip(self.neighbors, moments)}
        preprocessing_grid = list(itertools.product(self.neighbors, self.clusters))
        get_inlier_masks = self._outlier_rule(df, moments)

        def compute_inlier_moments(x: np.ndarray, y: np.ndarray) -> list[Moments]:
            return [
                Moments.of(self._versions(x)[k][mask], y[mask])
                for (k, _), mask in zip(preprocessing_grid, get_inlier_masks(x).T)
            ]

        models = {}
        for (k, num_components), inlier_moments in zip(
            preprocessing_grid,
            reduce_batches(df.select("features", "y"), compute_inlier_moments),
        ):
            for alpha in self.alphas:
                lasso = solve_lasso(
                    inlier_moments.scaled(np.append(scales[k], 1)), alpha
                )
                models[alpha, k, num_components] = LinearModel(
                    lasso.weights * scales[k], lasso.intercept
                )
        return models

    def _outlier_rule(
        self, df: DataFrame, moments: list[Moments]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes inlier masks, with one column per neighbour count and mixture size."""
        pca_models = [*map(standardised_pca, moments)]
        specs = [
            (slice(2 * i, 2 * i + 2), num_components)
            for i in range(len(self.neighbors))
            for num_components in self.clusters
        ]

        def project(x: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    pca.project(features)
                    for pca, features in zip(pca_models, self._versions(x).values())
                ]
            )

        projected_df = checkpoint(
            df.select(
                "id",
                apply_matrix_udf(project, "array<double>", "features").alias(
                    "features"
                ),
            )
        )
        mixtures = fit_mixtures(projected_df, specs, self.seed, moments[0].n)

        def compute_log_densities(points: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    mixture.log_density(points[:, cols])
                    for mixture, (cols, _) in zip(mixtures, specs)
                ]
            )

        scored_df = with_features(
            projected_df,
            apply_matrix_udf(compute_log_densities, "array<double>", "features"),
            len(mixtures),
        )
        (thresholds,) = compute_column_quantiles(checkpoint(scored_df), [USUAL_SHARE])
        # The tolerance keeps rows that lie exactly on a threshold, even if the recomputed density rounds differently.
        return lambda x: compute_log_densities(project(x)) >= thresholds - 1e-9
