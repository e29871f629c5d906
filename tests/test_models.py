"""Tests for the estimators against exact solutions and synthetic data with known ground truth."""

import numpy as np
import pytest
from pyspark import SparkContext
from cardiomill.ml.autoencoder import Autoencoder
from cardiomill.ml.mixture import GaussianMixture
from tests.support import column, vectors


def test_network_weights_are_independent_of_parallelism_and_partitioning(
    spark, curved, monkeypatch
):
    weights = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        df = vectors(spark, curved[0], partitions=min(cores, 7))
        weights.append(Autoencoder(units=3, epochs=3).fit(df).network.parameters)
    assert np.array_equal(*weights)


def test_mixture_recovers_true_components_from_full_dataset(spark):
    rng = np.random.default_rng(0)
    narrow = rng.normal(size=(15_000, 2)) @ [[1, 0.5], [0, 0.4]]
    wide = rng.normal(12, 2, (5000, 2))
    mixture = GaussianMixture().fit(vectors(spark, np.vstack([narrow, wide]))).mixture
    for k, points in zip(np.argsort(-mixture.weights), (narrow, wide)):
        np.testing.assert_allclose(mixture.weights[k], len(points) / 20_000, atol=1e-4)
        np.testing.assert_allclose(mixture.means[k], points.mean(axis=0), atol=1e-3)
        np.testing.assert_allclose(
            mixture.covariances[k], np.cov(points.T, bias=True), atol=1e-2
        )
    grid = np.mgrid[-10:25:0.1, -10:25:0.1].reshape(2, -1).T
    assert np.exp(mixture.log_density(grid)).sum() * 0.01 == pytest.approx(1)
