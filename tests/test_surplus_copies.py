"""Tests that dropping excess duplicate donors does not shuffle rows that are within the duplicate limit."""

import numpy as np
import pytest

from cardiomill.operators import neighbours
from cardiomill.operators.neighbours import drop_excess_duplicates
from tests.support import count_shuffled_rows, vectors


@pytest.fixture
def copied(spark):
    x = np.random.default_rng(2).normal(size=(200, 4))
    x[:10], x[10:13] = [1, np.nan, 2, 3], [4, 5, 6, 7]
    return vectors(spark, x).localCheckpoint()


def test_only_rows_with_excess_duplicates_are_shuffled(copied):
    deduplicated_df = drop_excess_duplicates(copied, 3)
    assert sorted(row.id for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        *range(10, 200),
    ]
    assert count_shuffled_rows(deduplicated_df) <= 10 and deduplicated_df.schema[
        "features"
    ].metadata == {"width": 4}
    assert count_shuffled_rows(drop_excess_duplicates(copied, 10)) == 0


def test_keeps_same_rows_when_duplicate_hashes_exceed_broadcast_limit(
    copied, monkeypatch
):
    monkeypatch.setattr(neighbours, "fits_broadcast", lambda _keys: False)
    assert sorted(row.id for row in drop_excess_duplicates(copied, 2).collect()) == [
        0,
        1,
        10,
        11,
        *range(13, 200),
    ]
