"""Tests that frame preprocessing and scoring match the reference implementations and the training pass."""

import numpy as np
import pytest

from cardiomill.functions import images


@pytest.mark.parametrize("shape", [(256, 256), (2, 5), (7, 3)])
def test_denoise_matches_reference_gaussian_and_median_filters(shape):
    image = np.random.default_rng(1).integers(0, 256, shape, np.uint8)
    blurred = np.pad(image.astype(int), 1, "reflect")
    windows = np.lib.stride_tricks.sliding_window_view
    blurred = (
        (windows(blurred, (3, 3)) * np.outer([1, 2, 1], [1, 2, 1])).sum(axis=(2, 3)) + 8
    ) // 16
    np.testing.assert_array_equal(
        images.denoise(image),
        np.median(windows(np.pad(blurred, 1, "edge"), (3, 3)), (2, 3)),
    )
