"""Jobs that fit, tune, diagnose and deploy linear models of the regression target."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardiomill.functions.arrow import create_local_dataframe
from cardiomill.ml import outliers
from cardiomill.ml.base import load_pipeline, save_pipeline
from cardiomill.ml.imputation import KnnImputer
from cardiomill.ml.lasso_search import LassoGrid
from cardiomill.ml.linear import Ridge, lasso_objective, solve_lasso
from cardiomill.ml.polynomial import StandardTerms, TermLasso, TermPca
from cardiomill.ml.scaling import StandardScaler
from cardiomill.ml.selection import KBestSelector, ConstantFeatureFallback, regression_f
from cardiomill.ml.validation import build_search_results
from cardiomill.operators.columns import compute_moments
from cardiomill.operators.metrics import regression_scores
from cardiomill.operators.residuals import Residuals
from cardiomill.operators.splits import assign_folds, assign_holdout
from cardiomill.plans.selection import BEST_MEASUREMENTS
from cardiomill.runtime import checkpoint, run_concurrently, resolve_output_dir
from cardiomill.sources.store import overwrite_table
from cardiomill.sources.vectors import (
    TEST_FILTER,
    checkpoint_labelled_measurements,
    read_measurement_vectors,
)

LASSO_PENALTIES = (1, 5, 10)


def _load_standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = checkpoint_labelled_measurements(spark, data_dir)
    return StandardScaler(fill=True).fit(labelled_df).transform(labelled_df)


def ridge_fit(spark: SparkSession, data_dir: str, penalty: float = 1.0) -> DataFrame:
    """Return the ridge coefficient of each standardised feature `j`, with the intercept at `j` = -1."""
    model = Ridge(penalty).fit(_load_standardised_features(spark, data_dir))
    return create_local_dataframe(
        spark, "j int, weight double", enumerate([model.intercept, *model.weights], -1)
    )


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse lasso coefficients and objective value for three penalties, which share one data pass."""
    moments = compute_moments(_load_standardised_features(spark, data_dir), "y")
    rows = []
    for alpha in LASSO_PENALTIES:
        model = solve_lasso(moments, alpha)
        objective = lasso_objective(moments, model, alpha)
        rows += [
            (alpha, j, weight, objective)
            for j, weight in enumerate([model.intercept, *model.weights], -1)
        ]
    return create_local_dataframe(
        spark, "alpha int, j int, weight double, objective double", rows
    )


def lasso_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate all combinations of penalty, imputation neighbour count and outlier mixture component count.

    Outliers are removed only from each fold's training set. The best candidate is written to `best_parameters`.
    """
    grid = LassoGrid(seed=seed)
    folds_df = checkpoint(
        assign_folds(
            checkpoint_labelled_measurements(spark, data_dir), folds, seed
        ).drop("fold_size")
    )
    scores_df = regression_scores(grid.cross_validate(folds_df), ["candidate", "fold"])
    candidate_rows = ((index, *params) for index, params in enumerate(grid.candidates))
    candidates_df = create_local_dataframe(
        spark,
        "candidate int, alpha double, n_neighbors int, n_clusters int",
        candidate_rows,
    )
    results_df = build_search_results(candidates_df, scores_df, "r2")
    overwrite_table(results_df.filter("is_best"), output_dir, "best_parameters")
    return results_df


def polynomial_lasso_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Fit a lasso on polynomial terms up to degree two, and return its residuals and R-squared on a 20% holdout set.

    Residual diagnostics are written to the `histogram`, `density` and `normal_quantiles` tables.
    """
    output_path = resolve_output_dir(spark, output_dir)
    split_df = checkpoint(
        assign_holdout(checkpoint_labelled_measurements(spark, data_dir), 0.2, seed)
    )
    imputed_df = (
        KnnImputer(3, copy_donors=False)
        .fit(split_df.filter("role = 'fit'"))
        .transform(split_df)
    )
    train_df = imputed_df.filter("role = 'fit'")
    terms = StandardTerms.fit(train_df)
    flagged_df = outliers.by_mixture(
        TermPca(terms).fit(train_df).transform(train_df), components=4
    )
    model = TermLasso(terms, alpha).fit(
        checkpoint(outliers.without_outliers(train_df, flagged_df))
    )
    predictions_df = model.transform(imputed_df.filter("role = 'validation'"))
    holdout_df = checkpoint(
        predictions_df.selectExpr(
            "id", "y", "role", "prediction", "y - prediction as residual"
        )
    )

    diagnostics = Residuals(holdout_df, ["role"], "id")
    diagnostic_methods = (
        diagnostics.histogram,
        diagnostics.density,
        diagnostics.normal_quantiles,
    )
    run_concurrently(
        spark,
        lambda method: overwrite_table(method(), output_path, method.__name__),
        diagnostic_methods,
    )
    r2 = lit(regression_scores(holdout_df, []).first()["r2"]).cast("double")
    train_roles_df = flagged_df.selectExpr(
        "id", "y", "if(is_outlier, 'outlier', role) as role"
    )
    return holdout_df.withColumn("r2", r2).unionByName(
        train_roles_df, allowMissingColumns=True
    )


def fit_scoring_model(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Fit an imputation, scaling, feature selection and ridge pipeline on the labelled rows, and save it as `model`."""
    selection_stages = [
        KBestSelector(regression_f, BEST_MEASUREMENTS),
        ConstantFeatureFallback(),
    ]
    pipeline = Pipeline(stages=[StandardScaler(fill=True), *selection_stages, Ridge()])
    save_pipeline(
        spark,
        pipeline.fit(checkpoint_labelled_measurements(spark, data_dir)),
        f"{output_dir}/model",
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Score the test rows with the `model` saved in `output_dir`, without reading any training rows or targets."""
    model = load_pipeline(spark, f"{output_dir}/model")
    return model.transform(
        read_measurement_vectors(spark, data_dir, TEST_FILTER)
    ).selectExpr("id", "prediction as y")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the scoring model, then score the test rows using only the saved model."""
    output_path = resolve_output_dir(spark, output_dir)
    fit_scoring_model(spark, data_dir, output_path)
    return score_with_saved_model(spark, data_dir, output_path)
