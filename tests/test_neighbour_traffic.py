"""Tests that exact neighbour search across many blocks avoids excessive row replication in the shuffle."""

import numpy as np
import pytest

from cardiomill.functions.distances import MAX_CANDIDATES_IN_RADIUS, DonorBlock
from cardiomill.operators.neighbours import exact_neighbours
from tests.support import count_shuffled_rows, vectors
from tests.test_neighbours import (
    distances_to,
    collect_donor_ids,
    nearest_by_brute_force,
)


def test_shuffled_rows_do_not_grow_with_block_count(spark):
    x = np.random.default_rng(5).normal(size=(1200, 30))
    x[np.arange(1200), np.arange(1200) % 30] = np.nan
    df = vectors(spark, x).localCheckpoint()
    neighbours_df = exact_neighbours(df, df, 3, block_cells=30 * 100)
    assert collect_donor_ids(neighbours_df) == nearest_by_brute_force(x, 3)
    assert count_shuffled_rows(neighbours_df) <= 2 * len(x)


@pytest.mark.parametrize("scale", [1e-30, 1, 1e19, 1e40])
def test_float32_prefilter_keeps_all_donors_within_radius(scale):
    rng = np.random.default_rng(6)
    x = (
        rng.normal(size=(MAX_CANDIDATES_IN_RADIUS, 6))
        + 1e5 * rng.integers(0, 2, (MAX_CANDIDATES_IN_RADIUS, 1))
    ) * scale
    x[rng.random(x.shape) < 0.1] = np.nan
    distances = np.array([distances_to(row, x) for row in x])
    radii = np.sort(distances)[:, 4] * (1 + 1e-12)
    donors, donor_distances, overflowed = DonorBlock(x, ~np.isnan(x.T)).within(
        x, radii, np.arange(len(x))
    )
    expected = [
        np.flatnonzero(row <= radius).tolist() for row, radius in zip(distances, radii)
    ]
    assert [
        row[row_distances < np.inf].tolist()
        for row, row_distances in zip(donors, donor_distances)
    ] == expected and not overflowed.any()


def test_tiling_replicates_rows_no_more_often_than_a_sweep_writes_them(spark):
    x = np.random.default_rng(7).normal(size=(300, 30))
    x[np.arange(300), np.arange(300) % 30] = np.nan
    df = vectors(spark, x).localCheckpoint()
    neighbours_df = exact_neighbours(df, df, 3, block_cells=30 * 140)
    assert collect_donor_ids(neighbours_df) == nearest_by_brute_force(x, 3)
    assert count_shuffled_rows(neighbours_df) <= 4 * len(x)
