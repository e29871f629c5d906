"""Readers for raw input files: wide CSV files and one NumPy archive per video."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from numpy.lib.npyio import NpzFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiomill.functions.arrow import ROWS_PER_RESULT_BATCH
from cardiomill.operators.ordering import with_sorted_ranks
from cardiomill.runtime import checkpoint, ship_package


def read_lines(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read text files into the `csv_lines` schema. Line numbers stay correct when a file is read in parallel splits."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_block_start as slice",
        "monotonically_increasing_id() as place",
        "value as line",
        "convert_timezone('UTC', _metadata.file_modification_time) as received_at",
    )
    ranked_df = with_sorted_ranks(checkpoint(lines_df), ["path"])
    return ranked_df.select(
        "path",
        expr("int(rank) as line_no"),
        lit(kind).alias("kind"),
        "line",
        "received_at",
    )


def read_numeric_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a numeric CSV file whose `id` may be formatted as a float, such as `7.0`. Fails on malformed lines."""
    schema = ", ".join(
        f"`{name}` double" for name in spark.read.csv(path, header=True).columns
    )
    df = spark.read.csv(
        path, schema, header=True, nanValue="nan", mode="FAILFAST", enforceSchema=False
    )
    return df.withColumn("id", expr("bigint(id)"))


def _decode_archives(
    files_df: DataFrame, schema: str, extract_rows: Callable[[NpzFile], Iterator[dict]]
) -> DataFrame:
    ship_package(files_df.sparkSession)
    output_schema = StructType.fromDDL(
        f"name string, {schema}, received_at timestamp_ntz"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_file(path: str, received_at, content: bytes) -> Iterator[dict]:
        with np.load(io.BytesIO(content), allow_pickle=False) as archive:
            for row in extract_rows(archive):
                yield {
                    "name": PurePosixPath(path).stem,
                    "received_at": received_at,
                    **row,
                }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_file(**file)
        )
        for chunk in batched(rows, ROWS_PER_RESULT_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    input_df = files_df.selectExpr(
        "path", "convert_timezone('UTC', modificationTime) as received_at", "content"
    )
    return input_df.mapInArrow(decode_batches, output_schema)


def read_video_archives(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read `.npz` archives into DataFrames of frames and video metadata. The file stem is the video name.

    Each archive contains `video`, of shape (height, width, time). Annotated archives also contain `label` of the same
    shape, the labelled frame indices `frames`, one `box` and the annotator group `dataset`.
    """

    def extract_metadata(archive: NpzFile) -> Iterator[dict]:
        h, w, _ = archive["video"].shape
        if "label" not in archive:
            yield {"h": h, "w": w}
            return
        box = (archive["box"] != 0).tobytes()
        yield {
            "dataset": str(archive["dataset"]),
            "h": h,
            "w": w,
            "labelled": archive["frames"].tolist(),
            "box": box,
        }

    def extract_frames(archive: NpzFile) -> Iterator[dict]:
        video = archive["video"]
        labels = archive.get("label")
        labelled_frames = archive.get("frames", ())
        for t in range(video.shape[2]):
            label = (labels[..., t] != 0).tobytes() if t in labelled_frames else None
            yield {
                "t": t,
                "pixels": video[..., t].astype(np.uint8).tobytes(),
                "label": label,
            }

    files_df = spark.read.format("binaryFile").load(path, pathGlobFilter="*.npz")
    frames_df = _decode_archives(
        files_df, "t int, pixels binary, label binary", extract_frames
    )
    return frames_df, _decode_archives(
        files_df,
        "dataset string, h int, w int, labelled array<int>, box binary",
        extract_metadata,
    )
