import numpy as np
import pytest

from cardiomill.operators.neighbours import find_bucket_neighbours
from tests.support import count_shuffled_rows, vectors
from tests.test_neighbours import distances_to, collect_donor_ids


@pytest.mark.parametrize(("block_rows", "most_copies"), [(1000, 1), (60, 4)])
def test_query_is_shuffled_once_per_bucket_region(spark, block_rows, most_copies):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 6))
    donor_buckets = np.arange(400) % 16
    x[np.arange(400), np.arange(400) % 6] = np.nan
    probed_buckets = (donor_buckets[:, None] + np.arange(6)) % 16
    queries, donors = (
        vectors(spark, x, bucket=buckets).localCheckpoint()
        for buckets in (probed_buckets, donor_buckets)
    )
    neighbours_df = find_bucket_neighbours(
        queries, donors, 3, block_cells=6 * block_rows
    )
    expected = {}
    for i, j in np.argwhere(np.isnan(x)):
        distances = np.where(
            np.isin(donor_buckets, probed_buckets[i]) & ~np.isnan(x[:, j]),
            distances_to(x[i], x),
            np.inf,
        )
        expected[i, j] = distances.argsort(kind="stable")[:3].tolist()
    assert collect_donor_ids(neighbours_df) == expected
    assert count_shuffled_rows(neighbours_df) <= (2 * most_copies + 2) * len(x)
