"""Corpus table schemas and helpers shared by all corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, max_by, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardiomill.operators.key_filter import bloom_semi_join, bloom_anti_join
from cardiomill.runtime import checkpoint, get_shared_dir, ship_package

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
# Parquet readers and writers buffer a whole row group in memory, so use small row groups for tables with large values.
ROW_GROUP_BYTES = 16 << 20
TEXT_BYTES_PER_CHUNK = 1 << 19
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES_PER_BATCH = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory on the driver, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def coalesce_to_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Materialise `df` as a new Parquet table and read it back. Unlike a checkpoint, this supports column pruning."""
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per non-null `key`, for operators that reference rows by id.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one whose JSON
    representation sorts last is kept. Only rows that pass a Bloom filter of the duplicate ids are shuffled, so a few
    duplicates do not trigger a shuffle of the whole corpus.
    """
    non_null_df = df.where(col(key).isNotNull())
    duplicate_ids = non_null_df.groupBy(key).count().where("count > 1").select(key)
    if not duplicate_ids.count():
        return non_null_df
    keyed_df = non_null_df.select(key, struct("*").alias("row"))
    duplicate_ids = checkpoint(duplicate_ids)
    deduped_df = (
        bloom_semi_join(keyed_df, duplicate_ids)
        .groupBy(key)
        .agg(max_by("row", to_json("row")).alias("row"))
    )
    return bloom_anti_join(keyed_df, duplicate_ids).union(deduped_df).select("row.*")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python to about `TEXT_BYTES_PER_BATCH` for jobs run inside this context.

    Spark's default limit is 64 MB, and each task holds several copies of a batch outside the executor heap.
    """
    previous_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    spark.conf.set(MAX_BATCH_BYTES_KEY, TEXT_BYTES_PER_BATCH)
    try:
        yield
    finally:
        spark.conf.set(MAX_BATCH_BYTES_KEY, previous_limit)


def apply_text_udf(
    spark: SparkSession,
    func_factory: Callable[[], Callable[[str], Any]],
    result_type: str,
) -> Column:
    """Apply a function to each row's full `text`, treating null as empty.

    Each task calls `func_factory` once to create the function.
    """
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(process_batches, result_type)(coalesce_to_empty())


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `TEXT_BYTES_PER_CHUNK` of `text`, which must be non-null."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // TEXT_BYTES_PER_CHUNK,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def apply_chunk_udf(
    spark: SparkSession, func: Callable[[list[bytes]], list], result_type: str
) -> Column:
    """Apply `func` to chunks of full UTF-8 `text` values, treating null as empty. It must return one value per row."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(func(chunk["text"].to_pylist()), arrow_type)

    return arrow_udf(process_batches, result_type)(coalesce_to_empty().cast("binary"))
