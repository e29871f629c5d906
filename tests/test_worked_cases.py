"""Tests with small hand-computed examples and degenerate training data."""

import numpy as np
import pytest

from cardiomill.functions import images
from cardiomill.ml.autoencoder import Autoencoder
from cardiomill.ml.selection import (
    KBestSelector,
    CorrelationSelector,
    anova_f,
    regression_f,
)
from cardiomill.operators.sessions import compute_hrv
from tests.support import assert_rows_equal, column, vectors


@pytest.mark.parametrize(("two_sided", "pnn50"), [(False, 50.0), (True, 100.0)])
def test_hrv_metrics(spark, two_sided, pnn50):
    marks_df = spark.createDataFrame(
        [(1, r) for r in (0, 240, 510, 750, 1050)], "session_id bigint, r bigint"
    )
    assert_rows_equal(
        compute_hrv(marks_df, two_sided),
        [{"rmssd": 0.141421, "sdnn": 0.082916, "pnn50": pnn50}],
        [],
        1e-6,
    )


def test_column_correlated_with_dropped_column_is_also_dropped(spark):
    angles = np.radians([0, 18, 36])
    x = np.array([[1, 0], [-1, 0], [0, 1], [0, -1]]) @ [np.cos(angles), np.sin(angles)]
    selector = CorrelationSelector().fit(df := vectors(spark, x))
    assert selector.first_partners.tolist() == [-1, 0, 1]
    np.testing.assert_array_equal(column(selector.transform(df)), x[:, :1])


@pytest.mark.parametrize("score", [regression_f, anova_f])
def test_perfect_predictors_score_infinity_and_ties_select_later_column(spark, score):
    y = np.array([0, 0, 1, 1, 1, 2], np.int32)
    x = np.column_stack([y * 0.1, y * -7.3 + 2, [1, 2, 1, 3, 2, 2], np.ones(6)])
    selector = KBestSelector(score, 1).fit(vectors(spark, x, y=y))
    assert np.isinf(selector.scores).tolist() == [
        True,
        True,
        False,
        False,
    ] and np.isnan(selector.scores[3])
    assert selector.selected.tolist() == [False, True, False, False]


def test_bounding_box_and_raster_centres_differ_for_slanted_mask():
    mask = np.zeros((5, 5), np.uint8)
    mask[[0, 2, 4], [4, 0, 2]] = 1
    assert (images.bounding_box_centre(mask), images.raster_centre(mask)) == (
        (2, 2),
        (2, 3),
    )
    assert images.BoundingBox.around(10.9, 300) == (0, 74, 191, 255)


def test_linear_output_autoencoder_reconstructs_unbounded_values(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 2)) @ rng.normal(size=(2, 8))
    model = Autoencoder(epochs=8, batch_size=16, rate=0.03, linear_output=True).fit(
        vectors(spark, x)
    )
    assert model.held_out_loss[-1] < 0.1 * x.var()
