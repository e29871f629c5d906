"""Schemas and readers for the input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "tabular_features": "id bigint, split string",
    "tabular_targets": "id bigint, y double",
    "ecg_recordings": "id bigint, split string, y int, samples array<smallint>, received_at timestamp_ntz",
    "ecg_features": "id bigint, split string, y int, features array<float>",
    "beat_marks": "session_id bigint, r bigint, q bigint, s bigint, t bigint, received_at timestamp_ntz",
    "csv_lines": "path string, line_no int, kind string, line string, received_at timestamp_ntz",
    "videos": "name string, split string, dataset string, h int, w int, labelled array<int>, box binary",
    "video_frames": "name string, t int, pixels binary, label binary, received_at timestamp_ntz",
    "saved_masks": "name string, t int, h int, w int, mask binary",
    "saved_networks": (
        "model string, layers array<struct<op: string, source: int, weights: array<double>, bias: array<double>>>"
    ),
    "fold_predictions": (
        "search_id bigint, task string, candidate int, fold int, row_id bigint, y double, prediction double"
    ),
    "training_log": (
        "run_id bigint, model string, epoch int, batch int, n_examples int, loss double, logged_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `tabular_features` with `x0`, `x1`, ... as doubles, in order. The column count is inferred from the files."""
    path = f"{data_dir}/tabular_features.parquet"
    num_measurements = sum(
        bool(re.fullmatch(r"x\d+", name)) for name in spark.read.parquet(path).columns
    )
    schema = ", ".join(
        [
            SCHEMAS["tabular_features"],
            *(f"x{j} double" for j in range(num_measurements)),
        ]
    )
    return spark.read.schema(schema).parquet(path)


def read_frames_and_videos(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the `video_frames` and `videos` tables."""
    return read_table(spark, data_dir, "video_frames"), read_table(
        spark, data_dir, "videos"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream that picks up new files as they are added."""
    # The file source requires a directory or a glob pattern. A glob also matches single-file tables.
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
