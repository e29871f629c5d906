"""Tests for imputing cross-validation folds from one shared table of missing values."""

import numpy as np

from cardiomill.ml import imputation
from cardiomill.ml.imputation import KnnImputer
from cardiomill.ml.validation import split_folds
from cardiomill.runtime import checkpoint
from tests.support import column, vectors


def test_fold_views_share_checkpoints_and_match_per_fold_imputation(spark, monkeypatch):
    rng = np.random.default_rng(3)
    checkpointed_dfs = []
    x = np.where(rng.random((90, 6)) < 0.2, np.nan, rng.normal(size=(90, 6)))
    x[0], x[1], x[np.arange(90) % 3 > 0, 5] = np.nan, 1.0, np.nan
    folds_df = vectors(spark, x, fold=np.arange(90, dtype=np.int32) % 3)
    monkeypatch.setattr(
        imputation,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    views = KnnImputer(4).impute_folds(folds_df, 1, 4, stored=False)
    assert len(checkpointed_dfs) == 2
    fold_imputer = KnnImputer(4).fit(split_folds(folds_df)[0].fit)
    expected = column(
        fold_imputer.fill(folds_df, fold_imputer.neighbours(folds_df), 1, 4)
    )
    np.testing.assert_allclose(
        column(views[0].fit.union(views[0].held)), expected, rtol=1e-14
    )
