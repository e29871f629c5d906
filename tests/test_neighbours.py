import numpy as np
import pytest

from cardiomill.ml import imputation
from cardiomill.ml.imputation import KnnImputer
from cardiomill.ml.validation import split_folds
from cardiomill.operators.neighbours import (
    ExactSearch,
    find_bucket_neighbours,
    exact_neighbours,
)
from cardiomill.operators.pivots import VoronoiCells, Pivots
from cardiomill.plans.sampling import adasyn_oversample
from tests.support import (
    column,
    load_labelled_ecg_vectors,
    collect_rows,
    read_stored_table,
    vectors,
)


def distances_to(query, donors):
    squared_diffs = (donors - query) ** 2
    n_observed = np.sum(~np.isnan(squared_diffs), axis=1)
    return np.where(
        n_observed,
        np.sqrt(np.nansum(squared_diffs, axis=1) / np.maximum(n_observed, 1)),
        np.inf,
    )


def nearest_by_brute_force(x, k, barred=False):
    donors_by_cell = {}
    for i, j in np.argwhere(np.isnan(x)):
        distances = np.where(np.isnan(x[:, j]) | barred, np.inf, distances_to(x[i], x))
        if nearest := [
            d for d in distances.argsort(kind="stable")[:k] if distances[d] < np.inf
        ]:
            donors_by_cell[i, j] = nearest
    return donors_by_cell


def collect_donor_ids(neighbours_df):
    return {
        (row["id"], row["j"]): [donor["id"] for donor in row["donors"]]
        for row in collect_rows(neighbours_df)
        if row["donors"]
    }


@pytest.fixture
def tied():
    """Return a matrix of small integers plus a large offset, so that many distances tie.

    It includes duplicate rows, a sparse column, and an all-NaN row and column.
    """
    rng = np.random.default_rng(0)
    x = rng.integers(0, 4, (300, 8)) + 1e7
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:100], x[100], x[4:-3, 0], x[:, 1], x[150, 2] = x[0], np.nan, np.nan, np.nan, 1e13
    return x


@pytest.mark.parametrize("block_rows", [70, 1000])
def test_exact_search_matches_brute_force(spark, tied, block_rows):
    df = vectors(spark, tied)
    assert collect_donor_ids(
        exact_neighbours(df, df, 5, block_cells=8 * block_rows)
    ) == nearest_by_brute_force(tied, 5)


@pytest.mark.parametrize("widest", [[3, 3, 3], [90, 3, 3], [90, 80, 70]])
def test_exact_search_with_and_without_dominant_columns(like_a_cluster, widest):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(400, 8)) * [*widest, 3, 3, 3, 3, 3])
    x[rng.random(x.shape) < 0.1] = np.nan
    df = vectors(like_a_cluster, x)
    assert collect_donor_ids(
        exact_neighbours(df, df, 5, block_cells=8 * 70)
    ) == nearest_by_brute_force(x, 5)


@pytest.mark.parametrize("gap_share", [0, 0.01, 0.4])
def test_voronoi_lower_bound_never_exceeds_donor_distance(gap_share):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2)) @ rng.normal(0, 50, (2, 12)) + rng.normal(
        1e6, 1, (500, 12)
    )
    x[rng.random(x.shape) < gap_share] = np.nan
    pivots = Pivots.of(x[::2])
    cell_ids = pivots.cells_of(x)
    bounds = VoronoiCells(pivots, *pivots.measure(x, cell_ids)).lower_bounds(x)[
        :, cell_ids
    ]
    assert (bounds <= [distances_to(row, x) for row in x]).all() and bounds.any()


def test_bounds_prune_pairs_when_variance_is_not_axis_aligned(spark):
    rng = np.random.default_rng(4)
    tiled_fractions = []
    for n_rows in (1500, 6000):
        x = rng.normal(0, 100, (n_rows, 1)) * np.ones(16) + rng.normal(
            size=(n_rows, 16)
        )
        x[rng.random(x.shape) < 0.01] = np.nan
        df = vectors(spark, x)
        search = ExactSearch(
            df.filter("exists(features, cell -> cell is null)"),
            df,
            3,
            block_cells=16 * 300,
        )
        assert collect_donor_ids(search.neighbours()) == nearest_by_brute_force(x, 3)
        assert (
            search.open_pairs <= search.tiled_pairs
            and search.all_pairs == np.isnan(x).any(axis=1).sum() * n_rows
        )
        tiled_fractions.append(search.tiled_pairs / search.all_pairs)
    assert tiled_fractions[1] < 0.5 * tiled_fractions[0] < 0.35


@pytest.mark.parametrize(
    ("folds", "block_rows"), [("in turn", 70), ("by value", 70), ("by value", 1000)]
)
def test_single_search_returns_out_of_fold_neighbours_for_every_fold(
    spark, tied, folds, block_rows
):
    fold_ids = (
        np.arange(300) % 3 if folds == "in turn" else np.nan_to_num(tied[:, 3]) % 3
    ).astype(np.int32)
    df = vectors(spark, tied, fold=fold_ids)
    neighbour_rows = collect_rows(
        exact_neighbours(df.drop("fold"), df, 4, block_cells=8 * block_rows)
    )
    for held_out_fold in range(3):
        out_of_fold = {
            (row["id"], row["j"]): [
                d["id"] for d in row["donors"] if d["fold"] != held_out_fold
            ]
            for row in neighbour_rows
        }
        nearest = {cell: donors[:4] for cell, donors in out_of_fold.items() if donors}
        assert nearest == nearest_by_brute_force(
            tied, 4, barred=fold_ids == held_out_fold
        )


def test_shared_search_matches_per_fold_imputation(spark, tied, monkeypatch):
    search_calls = []
    tied[np.arange(300) % 2 == 0, 4] = np.nan
    folds_df = vectors(spark, tied, fold=np.arange(300, dtype=np.int32) % 2)
    monkeypatch.setattr(
        imputation,
        "exact_neighbours",
        lambda *args: search_calls.append(1) or exact_neighbours(*args),
    )
    imputed_folds = KnnImputer(3).impute_folds(folds_df)
    assert len(search_calls) == 1
    for imputed_fold, raw_fold in zip(
        imputed_folds, split_folds(folds_df), strict=True
    ):
        expected = column(KnnImputer(3).fit(raw_fold.fit).transform(folds_df))
        np.testing.assert_allclose(
            column(imputed_fold.fit.union(imputed_fold.held)), expected, rtol=1e-14
        )


@pytest.mark.parametrize(("asking", "giving"), [("true", "false"), ("false", "true")])
def test_search_with_empty_donors_or_queries_returns_no_rows(
    spark, tied, asking, giving
):
    df = vectors(spark, tied)
    assert exact_neighbours(df.filter(asking), df.filter(giving), 5).collect() == []


def test_small_table_uses_approximate_search_when_requested(spark, tied):
    imputer = KnnImputer(approximate=True).fit(vectors(spark, tied))
    assert 2 ** len(imputer.buckets.cuts) == 2 * imputer.probes


def test_skewed_bucket_is_split_without_losing_neighbours(like_a_cluster, tied):
    df = vectors(like_a_cluster, tied, bucket=np.zeros(len(tied), int))
    assert collect_donor_ids(
        find_bucket_neighbours(df, df, 3, block_cells=8 * 70)
    ) == nearest_by_brute_force(tied, 3)


def test_approximate_search_finds_as_many_donors_as_brute_force(spark, tied):
    df = vectors(spark, tied)
    imputer = KnnImputer(approximate=True, bucket_rows=8, probes=2).fit(df)
    assert imputer.buckets is not None
    donor_counts = {
        cell: len(set(donors))
        for cell, donors in collect_donor_ids(imputer.neighbours(df)).items()
    }
    assert donor_counts == {
        cell: len(donors) for cell, donors in nearest_by_brute_force(tied, 5).items()
    }
    imputed = column(imputer.transform(df))
    assert np.isfinite(imputed).all()
    assert np.array_equal(imputed[~np.isnan(tied)], tied[~np.isnan(tied)])


def test_adasyn_oversamples_in_proportion_to_hardness(spark, data, tmp_path):
    ids, y, x = load_labelled_ecg_vectors(data)
    x = np.where(np.isfinite(x), x, np.ma.masked_invalid(x).mean(axis=0).filled(0))
    ranked_neighbours = [
        order[order != i]
        for i, row in enumerate(x)
        for order in [distances_to(row, x).argsort(kind="stable")]
    ]
    hardness = np.array(
        [
            np.sum(y[nearest[:5]] != label)
            for nearest, label in zip(ranked_neighbours, y)
        ]
    )
    class_size, class_hardness = (
        np.array([values[y == label].sum() for label in y])
        for values in (np.ones(len(y)), hardness)
    )
    sample_counts = np.rint(
        (class_size.max() - class_size) * hardness / np.maximum(class_hardness, 1)
    ) * (class_size > 1)

    synthetic_rows = collect_rows(adasyn_oversample(spark, data, str(tmp_path)))
    assert sorted((row["source_id"], row["copy"]) for row in synthetic_rows) == [
        (source_id, copy)
        for source_id, n_samples in zip(ids, sample_counts)
        for copy in range(int(n_samples))
    ]
    for row in synthetic_rows:
        source, neighbour = ids.searchsorted([row["source_id"], row["neighbor_id"]])
        assert (
            neighbour
            in ranked_neighbours[source][y[ranked_neighbours[source]] == row["y"]][:5]
            and 0 <= row["step"] < 1
        )
        np.testing.assert_allclose(
            row["features"],
            x[source] + row["step"] * (x[neighbour] - x[source]),
            atol=1e-9,
        )
    assert (
        read_stored_table(spark, tmp_path, "oversampled").count()
        == len(synthetic_rows) + len(ids)
        > len(ids)
    )
