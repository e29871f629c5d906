"""Jobs that evaluate models from hyperparameter search and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cardiomill.functions.expressions import is_finite
from cardiomill.operators import metrics
from cardiomill.operators.residuals import Residuals
from cardiomill.sources.tables import read_table

MODEL_KEYS = ["search_id", "candidate"]
FOLD_KEYS = [*MODEL_KEYS, "fold"]


def _read_predictions(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Read the deduplicated predictions for `task`, keeping only rows with a finite label and prediction."""
    predictions_df = (
        read_table(spark, data_dir, "fold_predictions")
        .filter(col("task") == task)
        .drop("task")
    )
    return predictions_df.filter(
        f"{is_finite('y')} and {is_finite('prediction')}"
    ).dropDuplicates([*MODEL_KEYS, "row_id"])


def _compute_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.regression_scores(
        _read_predictions(spark, data_dir, "regression"), FOLD_KEYS
    )


def _compute_classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_scores(
        _read_predictions(spark, data_dir, "classification"), FOLD_KEYS
    )


def _load_residual_diagnostics(spark: SparkSession, data_dir: str) -> Residuals:
    predictions_df = _read_predictions(spark, data_dir, "regression")
    return Residuals(
        predictions_df.withColumn("residual", expr("y - prediction")),
        MODEL_KEYS,
        "row_id",
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, MAE and RMSE for each regression candidate and fold."""
    return _compute_regression_scores(spark, data_dir)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each classifier and fold."""
    rename_map = {name: f"weighted_{name}" for name in ("precision", "recall", "f1")}
    return _compute_classification_scores(spark, data_dir).withColumnsRenamed(
        rename_map
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each candidate's scores, weighting all folds equally."""
    regression_df = metrics.summarise_folds(
        _compute_regression_scores(spark, data_dir),
        MODEL_KEYS,
        metrics.REGRESSION_METRICS,
    )
    classification_df = metrics.summarise_folds(
        _compute_classification_scores(spark, data_dir),
        MODEL_KEYS,
        metrics.CLASSIFICATION_METRICS,
    )
    return regression_df.unionByName(classification_df)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best candidate by mean R-squared or weighted F1, excluding any with a failed fold."""
    regression_df = _compute_regression_scores(spark, data_dir).selectExpr(
        *FOLD_KEYS, "'regression' as task", "r2 as score"
    )
    classification_df = _compute_classification_scores(spark, data_dir).selectExpr(
        *FOLD_KEYS, "'classification' as task", "f1 as score"
    )
    return metrics.best_candidates(
        regression_df.unionByName(classification_df), ["search_id", "task"]
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each regression candidate's residuals in equal-width bins."""
    return _load_residual_diagnostics(spark, data_dir).histogram()


def residual_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each regression candidate's residuals at 200 points."""
    return _load_residual_diagnostics(spark, data_dir).density()


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points for checking the normality of each regression candidate's residuals."""
    return _load_residual_diagnostics(spark, data_dir).normal_quantiles()


def percentile_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions in the bottom or top 2.5% of each candidate's residuals."""
    return _load_residual_diagnostics(spark, data_dir).extremes()


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training run's loss curve. If a batch was rerun after a restart, its latest loss is used."""
    return metrics.loss_curve(
        metrics.latest_batch_losses(read_table(spark, data_dir, "training_log"))
    )
