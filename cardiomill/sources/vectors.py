"""Load the tabular and ECG feature tables as feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiomill.functions.expressions import is_finite
from cardiomill.operators.columns import assemble_features, sanitize_features
from cardiomill.runtime import checkpoint
from cardiomill.sources.tables import read_measurements, read_table

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"
ECG_FEATURE_COUNT = 665
VALID_LENGTH_FILTER = f"size(features) = {ECG_FEATURE_COUNT}"


def read_measurement_vectors(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    """Read `id`, `split` and `features` for the regression rows that match a SQL condition."""
    df = read_measurements(spark, data_dir)
    return assemble_features(
        df.filter(condition),
        [name for name in df.columns if name not in ("id", "split")],
    )


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite regression targets, deduplicated by `id`."""
    return (
        read_table(spark, data_dir, "tabular_targets")
        .filter(is_finite("y"))
        .dropDuplicates(["id"])
    )


def read_labelled_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `id`, `y` and `features` for the training rows that have a target."""
    joined_df = read_measurement_vectors(spark, data_dir, TRAIN_FILTER).join(
        targets(spark, data_dir).hint("merge"), "id"
    )
    return joined_df.select("id", "y", "features")


def checkpoint_labelled_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the result of `read_labelled_measurements` for reuse across training passes."""
    return checkpoint(read_labelled_measurements(spark, data_dir))


def get_ecg_vectors(features_df: DataFrame, condition: str = "true") -> DataFrame:
    """Return `id`, `split`, `y` and `features` per recording. Arrays not of length 665 are treated as all missing."""
    return sanitize_features(
        features_df.filter(condition).select("id", "split", "y", "features"),
        ECG_FEATURE_COUNT,
    )


def get_labelled_ecg_vectors(features_df: DataFrame) -> DataFrame:
    """Return `id`, `y` and `features` for the training recordings with a label and a feature array of length 665."""
    return get_ecg_vectors(
        features_df, f"{TRAIN_FILTER} and y is not null and {VALID_LENGTH_FILTER}"
    ).drop("split")
