"""Tests for the memory overhead of a neighbour search task beyond its input blocks."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cardiomill.functions.arrow import to_arrow, to_numpy
from cardiomill.functions.distances import DonorBlock
from cardiomill.operators.neighbours import _nulls_to_nan


def test_prefilter_is_built_without_extra_block_copies():
    x = np.random.default_rng(0).normal(size=(4000, 500))
    x[::7, ::5] = np.nan
    observed_mask = np.ascontiguousarray(~np.isnan(x.T))
    tracemalloc.start()
    terms = DonorBlock(x, observed_mask).fine.terms
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < terms.nbytes + x.nbytes


def test_block_vectors_are_read_zero_copy():
    x = np.arange(900.0).reshape(300, 3)
    x[::4, 1] = np.nan
    block = _nulls_to_nan(
        pa.table({"features": pa.chunked_array([*map(to_arrow, np.split(x, [7, 7]))])})
    )
    np.testing.assert_array_equal(to_numpy(block["features"]), x)
    assert np.shares_memory(to_numpy(block["features"]), to_numpy(block["features"]))
