"""Jobs that create the input tables in a data directory from raw files. Existing tables are never overwritten.

Row ids start at 0 in both the training and test files. Submissions must preserve the test ids, so training ids are
remapped to `-1 - id` to avoid collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cardiomill.runtime import checkpoint
from cardiomill.sources.csv_lines import parse_recording_lines, get_rejected_lines
from cardiomill.sources.raw_files import (
    read_lines,
    read_numeric_csv,
    read_video_archives,
)


def _union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return train_df.withColumn("split", lit("train")).unionByName(
        test_df.withColumn("split", lit("test"))
    )


def _with_unique_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("id", expr("if(split = 'train', -1 - id, id)"))


def import_measurements(
    spark: SparkSession, data_dir: str, train: str, targets: str, test: str
) -> None:
    """Create `tabular_features` from two `id,x0,x1,...` CSV files and `tabular_targets` from an `id,y` CSV file."""
    features_df = _union_splits(
        read_numeric_csv(spark, train), read_numeric_csv(spark, test)
    )
    _with_unique_ids(features_df).write.parquet(f"{data_dir}/tabular_features.parquet")
    targets_df = read_numeric_csv(spark, targets).selectExpr("-1 - id as id", "y")
    targets_df.write.parquet(f"{data_dir}/tabular_targets.parquet")


def import_recordings(
    spark: SparkSession, data_dir: str, train: str, test: str
) -> DataFrame:
    """Create `ecg_recordings` from two wide-format CSV files, and return the malformed lines.

    Recordings are deduplicated by id, keeping the last valid line.
    """
    line_dfs = (read_lines(spark, path, "recordings") for path in (train, test))
    parsed_df = checkpoint(_union_splits(*map(parse_recording_lines, line_dfs)))
    last_record_expr = (
        "max_by(struct(split, y, samples, received_at), struct(path, line_no)) as last"
    )
    recordings_df = (
        _with_unique_ids(parsed_df.filter("status = 'ok'"))
        .groupBy("id")
        .agg(expr(last_record_expr))
    )
    recordings_df.select("id", "last.*").write.parquet(
        f"{data_dir}/ecg_recordings.parquet"
    )
    return get_rejected_lines(parsed_df)


def import_deliveries(
    spark: SparkSession, data_dir: str, files: str, kind: str
) -> None:
    """Append incoming CSV files of one kind ('features', 'targets' or 'recordings') to `csv_lines`."""
    read_lines(spark, files, kind).write.parquet(
        f"{data_dir}/csv_lines.parquet", mode="append"
    )


def import_videos(spark: SparkSession, data_dir: str, train: str, test: str) -> None:
    """Create `videos` and `video_frames` from two directories containing one `.npz` archive per video."""
    frame_dfs, video_dfs = zip(
        read_video_archives(spark, train), read_video_archives(spark, test)
    )
    DataFrame.unionByName(*frame_dfs).write.parquet(f"{data_dir}/video_frames.parquet")
    _union_splits(*video_dfs).write.parquet(f"{data_dir}/videos.parquet")
