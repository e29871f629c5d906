import numpy as np
import pytest

from cardiomill.functions import images


@pytest.mark.parametrize("degrees", [0, 13.7, 45, 90, 201.3])
def test_rotate_matches_float64_reference_with_few_fallback_pixels(
    degrees, monkeypatch
):
    rng = np.random.default_rng(1)
    rotate_float64 = images._turned_pixels
    fallback_counts = []
    monkeypatch.setattr(
        images,
        "_turned_pixels",
        lambda *args: fallback_counts.append(len(args[1])) or rotate_float64(*args),
    )
    for frame in (
        rng.integers(0, 256, (256, 256), np.uint8),
        255 * rng.integers(0, 2, (256, 256), np.uint8),
    ):
        expected = rotate_float64(
            np.pad(frame, (1, 2)), *np.indices(frame.shape), degrees
        )
        np.testing.assert_array_equal(images.rotate(frame, degrees), expected)
    assert fallback_counts[0] < 256**2 / 100
