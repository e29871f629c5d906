"""Jobs that prepare training data: folds, holdout splits, batches, class weights and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiomill.ml.scaling import MeanImputer
from cardiomill.operators import splits
from cardiomill.operators.frames import explode_labelled_entries
from cardiomill.operators.oversampling import generate_synthetic_rows
from cardiomill.runtime import checkpoint
from cardiomill.sources.store import overwrite_table
from cardiomill.sources.tables import read_table
from cardiomill.sources.vectors import TRAIN_FILTER, get_labelled_ecg_vectors


def _read_training_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "tabular_features")
        .filter(TRAIN_FILTER)
        .select("id")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "ecg_features")
        .filter(f"{TRAIN_FILTER} and y is not null")
        .select("id", "y")
    )


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 10, seed: int = 42
) -> DataFrame:
    """Randomly assign the regression training rows to folds of near-equal size."""
    return splits.assign_folds(_read_training_ids(spark, data_dir), folds, seed)


def stratified_kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly assign the labelled ECG vectors to folds, stratified by class."""
    return splits.assign_stratified_folds(
        _read_training_labels(spark, data_dir), folds, seed
    )


def holdout_split(
    spark: SparkSession, data_dir: str, validation_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly hold out an exact fraction of the regression training rows for validation."""
    return splits.assign_holdout(
        _read_training_ids(spark, data_dir), validation_share, seed
    )


def shuffled_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 70,
    batch_size: int = 32,
    seed: int = 42,
) -> DataFrame:
    """Assign the labelled frames of the training videos to batches, reshuffling every epoch."""
    examples_df = explode_labelled_entries(
        read_table(spark, data_dir, "videos")
    ).select("name", "pos", "t")
    return splits.assign_batches(examples_df, ["name", "pos"], epochs, batch_size, seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled ECG vector so that all classes have equal total weight."""
    return splits.with_class_weights(_read_training_labels(spark, data_dir))


def adasyn_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbors: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic minority-class ECG vectors, and write them with the labelled originals to `oversampled`."""
    labelled_df = get_labelled_ecg_vectors(read_table(spark, data_dir, "ecg_features"))
    imputed_df = checkpoint(MeanImputer().fit(labelled_df).transform(labelled_df))
    synthetic_df = generate_synthetic_rows(imputed_df, neighbors, seed)
    original_df = imputed_df.selectExpr(
        "id as source_id", "y", "features", "'original' as origin"
    )
    combined_df = synthetic_df.selectExpr("*", "'synthetic' as origin").unionByName(
        original_df, allowMissingColumns=True
    )
    return (
        overwrite_table(combined_df, output_dir, "oversampled", ["origin"])
        .filter("origin = 'synthetic'")
        .select(synthetic_df.columns)
    )
