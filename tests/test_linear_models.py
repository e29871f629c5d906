import math
import shutil
from statistics import NormalDist

import numpy as np
import pytest

from cardiomill.functions.distributions import f_upper_tail, normal_quantile
from cardiomill.plans import evaluation, linear_models
from tests.support import (
    assert_rows_equal,
    column,
    read_input_rows,
    load_measurements,
    r_squared,
    impute_and_standardise,
    read_stored_table,
    vectors,
)


def fit_ridge(x, y):
    return np.linalg.lstsq(
        np.vstack([x, np.eye(x.shape[1])]), np.pad(y - y.mean(), (0, x.shape[1]))
    )[0]


def test_ridge_weights(spark, data):
    _, _, x, y = load_measurements(data)
    labelled = ~np.isnan(y)
    weights = [
        y[labelled].mean(),
        *fit_ridge(impute_and_standardise(x, labelled)[labelled], y[labelled]),
    ]
    assert_rows_equal(
        linear_models.ridge_fit(spark, data),
        [{"j": j, "weight": w} for j, w in enumerate(weights, -1)],
        ["j"],
    )


def test_lasso_weights_satisfy_optimality_conditions(spark, data):
    _, _, x, y = load_measurements(data)
    x = impute_and_standardise(x, ~np.isnan(y))[~np.isnan(y)]
    y = y[~np.isnan(y)]
    for alpha, fit in (
        linear_models.lasso_fit(spark, data)
        .toPandas()
        .sort_values("j")
        .groupby("alpha")
    ):
        intercept = fit.weight.iloc[0]
        weights = fit.weight.to_numpy()[1:]
        residuals = y - intercept - x @ weights
        neg_gradient = residuals @ x / len(y)
        assert intercept == pytest.approx(y.mean()) and abs(
            neg_gradient
        ).max() <= alpha * (1 + 1e-6)
        np.testing.assert_allclose(
            neg_gradient[weights != 0],
            alpha * np.sign(weights[weights != 0]),
            rtol=1e-6,
        )
        np.testing.assert_allclose(
            fit.objective, np.mean(residuals**2) / 2 + alpha * abs(weights).sum()
        )


def test_scoring_requires_only_saved_model_and_test_rows(spark, small, tmp_path):
    _, is_train, x, y = load_measurements(small)
    labelled = ~np.isnan(y)
    z = impute_and_standardise(x, labelled)
    top_features = np.argsort((y[labelled] @ z[labelled]) ** 2, kind="stable")[-205:]
    expected = y[labelled].mean() + z[~is_train][:, top_features] @ fit_ridge(
        z[labelled][:, top_features], y[labelled]
    )
    np.testing.assert_allclose(
        column(linear_models.saved_model_scoring(spark, small, str(tmp_path)), "y"),
        expected,
    )
    shutil.copy(f"{small}/tabular_features.parquet", tmp_path)
    rescored_df = linear_models.score_with_saved_model(
        spark, str(tmp_path), str(tmp_path)
    )
    np.testing.assert_allclose(column(rescored_df, "y"), expected)


def test_polynomial_holdout(spark, small, tmp_path):
    result = linear_models.polynomial_lasso_holdout(
        spark, small, str(tmp_path)
    ).toPandas()
    holdout = result[result.role == "validation"]
    assert len(holdout) == math.ceil(len(result) / 5) == result.prediction.count()
    assert (
        abs(sum(result.role == "outlier") - 0.025 * (len(result) - len(holdout))) <= 1
    )
    assert (
        holdout.r2.iloc[0] == pytest.approx(r_squared(holdout.y, holdout.prediction))
        and holdout.r2.iloc[0] > 0.4
    )
    assert read_stored_table(
        spark, tmp_path, "histogram"
    ).toPandas().n_rows.sum() == len(holdout)
    assert [
        read_stored_table(spark, tmp_path, name).count()
        for name in ("density", "normal_quantiles")
    ] == [200, len(holdout)]


def test_grid_search(spark, small, tmp_path):
    result = (
        linear_models.lasso_grid_search(spark, small, str(tmp_path))
        .toPandas()
        .set_index("candidate")
        .sort_index()
    )
    param_grid = result[["alpha", "n_neighbors", "n_clusters"]].to_numpy().tolist()
    assert param_grid == [
        [a, k, c] for a in (1, 5, 10) for k in (3, 5, 7) for c in (2, 3, 4, 5)
    ]
    np.testing.assert_allclose(
        np.stack(result.fold_r2).sum(axis=1) / 10, result.mean_r2
    )
    assert (
        result.mean_r2[result.alpha == 1].min()
        > 0.5
        > result.mean_r2[result.alpha == 10].max()
    )
    best_candidate = read_stored_table(spark, tmp_path, "best_parameters").first()[
        "candidate"
    ]
    assert (
        result.index[result.is_best].tolist()
        == [result.mean_r2.idxmax()]
        == [best_candidate]
    )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-6, 0.07, 0.08, 0.5, 0.8, 0.99, 1 - 1e-13]
    quantiles_df = spark.createDataFrame(
        [(p,) for p in probabilities], "p double"
    ).selectExpr("p", f"{normal_quantile('p')} as x")
    assert_rows_equal(
        quantiles_df,
        [{"p": p, "x": NormalDist().inv_cdf(p)} for p in probabilities],
        ["p"],
        1e-13,
    )


def test_residual_qq_points(spark, data):
    groups, expected = {}, []
    for row in read_input_rows(data, "fold_predictions"):
        residual = np.subtract(*np.array([row["y"], row["prediction"]], float))
        if row["task"] == "regression" and np.isfinite(residual):
            groups.setdefault((row["search_id"], row["candidate"]), {})[
                row["row_id"]
            ] = residual
    for key, residuals_by_id in groups.items():
        residuals, n = sorted(residuals_by_id.values()), len(residuals_by_id)
        probabilities = (np.arange(n) + 1 - 0.3175) / (n + 0.365)
        probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [*map(NormalDist().inv_cdf, probabilities)]
        line = np.polyfit(quantiles, residuals, 1) if n > 1 else (None, None)
        expected += [
            (*key, rank, *point, *line)
            for rank, point in enumerate(zip(residuals, quantiles), 1)
        ]
    result = evaluation.residual_qq_points(spark, data)
    assert_rows_equal(
        result, [dict(zip(result.columns, row)) for row in expected], result.columns[:3]
    )


@pytest.mark.parametrize("score", [0, 0.01, 1, 3.2, 40])
@pytest.mark.parametrize("within", [1, 9, 140, 1_000_000])
def test_f_upper_tail_matches_closed_forms(score, within):
    assert f_upper_tail(score, 2, within) == pytest.approx(
        (1 + 2 * score / within) ** (-within / 2), rel=1e-7
    )
    assert f_upper_tail(score, 1, 1) == pytest.approx(
        1 - 2 * math.atan(score**0.5) / math.pi
    )
