"""Tests that an imputer fitted on checkpointed data can reuse it without writing a second copy."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from cardiomill.ml.imputation import KnnImputer
from cardiomill.runtime import checkpoint, get_shared_dir
from tests.support import column, vectors


def test_disabling_copy_donors_saves_disk_and_imputes_same_values(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 30))
    x[rng.random(x.shape) < 0.05] = np.nan
    x[:10] = x[0]
    df = checkpoint(vectors(spark, x))
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    files_before = set(shared_dir.rglob("part-*"))
    model = KnnImputer(3, copy_donors=False).fit(df)
    assert (
        sum(
            path.stat().st_size
            for path in set(shared_dir.rglob("part-*")) - files_before
        )
        < x.nbytes / 10
    )
    np.testing.assert_array_equal(
        column(model.transform(df)), column(KnnImputer(3).fit(df).transform(df))
    )
