"""Versioned output directories committed by Spark, so that an interrupted job never exposes a partial result.

A full write goes to a new `run=<n>` directory, and readers use the latest one with a `_SUCCESS` marker. Upserts go to
`updates-<n>/upsert=<m>` and are merged on read, keeping the latest row per key. Nothing is overwritten or deleted, so
cleanup of old runs is left to the storage's retention policy. Each output supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number
from pyspark.sql.types import BinaryType, StructType

from cardiomill.runtime import checkpoint, fits_broadcast, resolve_output_dir
from cardiomill.sources import files

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# An empty partitioned table has no data files to infer the schema from.
SCHEMA_FILE = "_schema.json"
NUM_BUCKETS_CONF = "spark.cardiomill.store.buckets"
DEFAULT_BUCKETS = 8
# Readers decode up to a full row group at once, so tables of images or very wide vectors use small row groups.
IMAGES_PER_ROW_GROUP = 128
MAX_NARROW_WIDTH = 4096
# Images and wide vectors rarely repeat exactly, so dictionary encoding only makes compression less effective.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": False}
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 8


@contextmanager
def _concurrent_file_writers(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task write to `count` partitions concurrently, avoiding a sort that would spill image data to disk."""
    if spark.conf.get(MAX_FILE_WRITERS_CONF, None) is not None:
        yield
        return
    spark.conf.set(MAX_FILE_WRITERS_CONF, str(count))
    try:
        yield
    finally:
        spark.conf.unset(MAX_FILE_WRITERS_CONF)


def _numbers(
    spark: SparkSession, base_dir: str, prefix: str, complete: bool
) -> list[int]:
    """Return the sorted versions of the `<prefix>=<version>` subdirectories, only committed ones if `complete`."""
    paths = files.glob_paths(
        spark, base_dir, f"{prefix}=*/{SUCCESS_MARKER}" if complete else f"{prefix}=*"
    )
    return sorted(
        int(path.removesuffix(f"/{SUCCESS_MARKER}").rpartition("=")[2])
        for path in paths
    )


def _next_numbered_dir(spark: SparkSession, base_dir: str, prefix: str) -> str:
    return f"{base_dir}/{prefix}={max(_numbers(spark, base_dir, prefix, complete=False), default=0) + 1}"


def next_run_dir(spark: SparkSession, base_dir: str) -> str:
    """Return the directory for the next run, which supersedes the latest one once committed."""
    return _next_numbered_dir(spark, base_dir, "run")


def latest_run_dir(spark: SparkSession, base_dir: str) -> str:
    if not (runs := _numbers(spark, base_dir, "run", complete=True)):
        raise FileNotFoundError(f"no complete result in {base_dir}")
    return f"{base_dir}/run={runs[-1]}"


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table stored in `folder`, with `keys` as the primary key for upserts.

    `bucket_by` takes SQL expressions over the key columns. The table is partitioned by their hash, so lookups scan only
    the matching buckets. The bucket count is read from `spark.cardiomill.store.buckets` when the table is replaced.
    After many upserts, compact the table into a single directory with `table.replace(table.read())`.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()

    def exists(self) -> bool:
        return bool(_numbers(self.spark, self.folder, "run", complete=True))

    def read(self) -> DataFrame:
        return self._newest_rows(*self._scans())

    def read_with_superseded(self) -> DataFrame:
        """Return both current and superseded rows, without a shuffle."""
        base_df, updates_df = self._scans()
        return (
            base_df if updates_df is None else base_df.union(updates_df.drop("upsert"))
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns must derive from the key and determine the bucket."""
        distinct_keys = checkpoint(keys_df.distinct())
        filter_df = (
            broadcast(distinct_keys) if fits_broadcast(distinct_keys) else distinct_keys
        )
        scans = (
            (
                None
                if scan is None
                else scan.join(filter_df, distinct_keys.columns, "left_semi")
            )
            for scan in self._scans(distinct_keys)
        )
        return self._newest_rows(*scans)

    def replace(self, df: DataFrame) -> None:
        path = next_run_dir(self.spark, self.folder)
        schema = StructType([*df.schema])
        if self.bucket_by:
            num_buckets = int(
                self.spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_BUCKETS))
            )
            schema.add("bucket", "integer", metadata={"count": num_buckets})
        files.write_bytes(self.spark, f"{path}/{SCHEMA_FILE}", schema.json().encode())
        self._write(df, path, schema)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same key. Keys must be unique within `df`."""
        if self.exists():
            _, updates_dir, schema = self._current()
            self._write(
                df, _next_numbered_dir(self.spark, updates_dir, "upsert"), schema
            )
        else:
            self.replace(df)

    def _current(self) -> tuple[str, str, StructType]:
        """Return the latest run's directory, its updates directory and their schema."""
        run_dir = latest_run_dir(self.spark, self.folder)
        schema = StructType.fromJson(
            json.loads(files.read_bytes(self.spark, f"{run_dir}/{SCHEMA_FILE}"))
        )
        return run_dir, "updates-".join(run_dir.rsplit("run=", 1)), schema

    def _bucket(self, schema: StructType) -> Column:
        return expr(
            f"int(pmod(xxhash64({', '.join(self.bucket_by)}), {schema['bucket'].metadata['count']}))"
        )

    def _write(self, df: DataFrame, path: str, schema: StructType) -> None:
        partition_by = list(self.partition_by)
        if self.bucket_by:
            df = df.withColumn("bucket", self._bucket(schema)).hint(
                "rebalance", "bucket"
            )
            partition_by.append("bucket")
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS)
        if any(
            field.dataType == BinaryType()
            or field.metadata.get("width", 0) > MAX_NARROW_WIDTH
            for field in schema
        ):
            writer = writer.option(
                "parquet.block.row.count.limit", IMAGES_PER_ROW_GROUP
            ).options(**COMPRESSION_OPTIONS)
        with (
            _concurrent_file_writers(self.spark, MAX_FILE_WRITERS)
            if self.partition_by
            else nullcontext()
        ):
            writer.parquet(path, "append", partition_by)

    def _scans(
        self, keys_df: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Scan the latest run and any updates with their `upsert` version, pruned to the buckets of `keys_df` if given."""
        run_dir, updates_dir, schema = self._current()
        columns = [field.name for field in schema if "count" not in field.metadata]
        bucket_filter = lit(True)
        if keys_df is not None and self.bucket_by:
            bucket_filter = col("bucket").isin(
                [
                    row[0]
                    for row in keys_df.select(self._bucket(schema)).distinct().collect()
                ]
            )
        base_df = (
            self.spark.read.schema(schema)
            .parquet(run_dir)
            .filter(bucket_filter)
            .select(columns)
        )
        if not (
            upsert_dirs := [
                f"{updates_dir}/upsert={n}"
                for n in _numbers(self.spark, updates_dir, "upsert", complete=True)
            ]
        ):
            return base_df, None
        reader = self.spark.read.schema(schema.add("upsert", "long")).option(
            "basePath", updates_dir
        )
        return base_df, reader.parquet(*upsert_dirs).filter(bucket_filter).select(
            *columns, "upsert"
        )

    def _newest_rows(
        self, base_df: DataFrame, updates_df: DataFrame | None
    ) -> DataFrame:
        if updates_df is None:
            return base_df
        if not self.keys:
            raise ValueError(
                f"{self.folder} holds upserts, so reading it needs its keys"
            )
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("upsert"))
        )
        latest_df = (
            updates_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(base_df.columns)
        )
        return latest_df.unionByName(
            base_df.join(updates_df.select(*self.keys), list(self.keys), "left_anti")
        )


def overwrite_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the contents of table `name` in the output directory with `df`, and return the stored table."""
    spark = df.sparkSession
    table = ParquetTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/{name}",
        partition_by=partition_by,
    )
    table.replace(df)
    return table.read()
