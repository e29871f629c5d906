"""DataFrame and NumPy interop. Spark handles partitioning and shuffles; tasks process Arrow batches as arrays."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiomill.runtime import prepare_session, prepare_worker, get_parallelism

# A row function can expand a few kilobytes into several images, so workers emit its results in small batches.
ROWS_PER_RESULT_BATCH = 128
# Tree reduction limits: partial results merged per task, and partial results collected to the driver.
MERGE_FAN_IN = 32
MAX_FETCHED_PARTS = 8


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a 1-D array, or 2-D for equal-length lists or binary values. Null becomes NaN."""
    if isinstance(column, pa.ChunkedArray):
        can_skip_copy = column.num_chunks == 1 and pa.types.is_list(column.type)
        column = column.chunk(0) if can_skip_copy else column.combine_chunks()
    if pa.types.is_list(column.type):
        return (
            column.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(column), len(column[0]))
        )
    if _is_binary(column.type):
        fixed_width = column.cast(pa.binary(len(column[0].as_buffer())))
        return np.ndarray(
            (len(column), fixed_width.type.byte_width),
            np.uint8,
            fixed_width.buffers()[1],
        )
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a 1-D array to an Arrow column, or a 2-D array to a list or binary column. NaN becomes null."""
    if values.dtype == np.uint8:
        return _to_arrow_array(values, pa.binary())
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat
    )


def _is_binary(kind: pa.DataType) -> bool:
    return pa.types.is_binary(kind) or pa.types.is_large_binary(kind)


def _to_row_values(column: pa.Array) -> list:
    if pa.types.is_list(column.type):
        return [
            item.values.to_numpy(zero_copy_only=False) if item.is_valid else None
            for item in column
        ]
    if _is_binary(column.type):
        return [
            np.frombuffer(item.as_buffer(), np.uint8) if item.is_valid else None
            for item in column
        ]
    return column.to_pylist()


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if _is_binary(kind):
        values = [None if image is None else image.tobytes() for image in values]
    return pa.array(values, kind, from_pandas=True)


def map_rows(
    df: DataFrame,
    func: Callable[..., Sequence | None],
    input_cols: Sequence[str],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply `func` to each row's `input_cols` and return `keep_cols` followed by the columns in `output_ddl`.

    List and binary values are passed as NumPy arrays and may be returned as such. The outputs are null when a row's
    first input is null or `func` returns None.
    """
    return map_row_batches(df, partial(map, func), input_cols, output_ddl, keep_cols)


def map_row_batches(
    df: DataFrame,
    func: Callable[..., Iterable],
    input_cols: Sequence[str],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like `map_rows`, but `func` takes one non-empty sequence per input column and returns one result per row."""
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    output_types = to_arrow_schema(output_schema).types
    names = [*keep_cols, *output_schema.names]
    null_row = [None] * len(output_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_RESULT_BATCH):
                chunk = batch.slice(start, ROWS_PER_RESULT_BATCH)
                input_rows = [
                    *zip(*(_to_row_values(chunk[name]) for name in input_cols))
                ]
                valid_rows = [values for values in input_rows if values[0] is not None]
                valid_results = iter(func(*zip(*valid_rows)) if valid_rows else ())
                results = [
                    None if values[0] is None else next(valid_results)
                    for values in input_rows
                ]
                columns = zip(
                    *(null_row if result is None else result for result in results)
                )
                yield pa.record_batch(
                    [
                        *(chunk[name] for name in keep_cols),
                        *map(_to_arrow_array, columns, output_types),
                    ],
                    names,
                )

    input_df = df.select(*dict.fromkeys([*keep_cols, *input_cols]))
    return input_df.mapInArrow(
        process_batches,
        StructType([*(input_df.schema[name] for name in keep_cols), *output_schema]),
    )


def apply_matrix_udf(
    func: Callable[..., np.ndarray], return_type: str, *input_cols: str
) -> Column:
    """Apply `func` as a vectorised Arrow UDF that receives each batch of `input_cols` as 1-D or 2-D arrays."""
    prepare_session(SparkSession.active())

    def on_batch(*arrays: pa.Array) -> pa.Array:
        prepare_worker()
        return to_arrow(func(*map(to_numpy, arrays)))

    return arrow_udf(on_batch, return_type)(*input_cols)


def rebatch(
    batches: Iterable[Sequence[np.ndarray]], batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield batches of `batch_size` rows, regardless of Arrow batch boundaries. The last two are split evenly."""
    buffered = None
    for columns in batches:
        buffered = (
            list(columns)
            if buffered is None
            else [*map(np.concatenate, zip(buffered, columns))]
        )
        while len(buffered[0]) > 2 * batch_size:
            yield [column[:batch_size] for column in buffered]
            buffered = [column[batch_size:] for column in buffered]
    if buffered is not None:
        yield from map(
            list,
            zip(
                *(
                    np.array_split(column, math.ceil(len(column) / batch_size))
                    for column in buffered
                )
            ),
        )


def add(left: Any, right: Any) -> Any:
    """Add two numbers or arrays, recursing into tuples or lists that have the same structure."""
    if isinstance(left, (tuple, list)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def _serialize_result(value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([pickle.dumps(value, pickle.HIGHEST_PROTOCOL)])], ["result"]
    )


def _deserialize_results(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(item.as_buffer()) for batch in batches for item in batch["result"]
    )


def _merge_results(
    results: Iterator[Any], merge_func: Callable[[Any, Any], Any]
) -> Iterator[pa.RecordBatch]:
    for first in results:
        yield _serialize_result(reduce(merge_func, results, first))


def reduce_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[list[np.ndarray]]], Iterator[Any]],
    merge_func: Callable[[Any, Any], Any] = add,
) -> Any:
    """Aggregate a DataFrame in one pass into a small value on the driver, or return None if it is empty.

    `partition_func` reads a partition's batches and yields partial results. These are merged within each task and
    then by tree reduction, so the amount collected does not grow with the input. They are merged in partition order,
    so floating-point rounding does not depend on which task finishes first.
    """
    prepare_session(df.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        return _merge_results(
            partition_func(
                [*map(to_numpy, batch.columns)] for batch in batches if batch.num_rows
            ),
            merge_func,
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_results(_deserialize_results(batches), merge_func)

    partials_df = df.toDF(*(f"_{i}" for i in range(len(df.columns)))).mapInArrow(
        aggregate_partition, "result binary"
    )
    num_partitions = partials_df.rdd.getNumPartitions()
    while num_partitions > MAX_FETCHED_PARTS:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        indexed_df = partials_df.withColumn("part", spark_partition_id())
        sorted_df = indexed_df.repartitionById(
            num_partitions, expr(f"int(part div {MERGE_FAN_IN})")
        ).sortWithinPartitions("part")
        partials_df = sorted_df.mapInArrow(merge_partials, "result binary")
    results = _deserialize_results(partials_df.toArrow().to_batches())
    return reduce(merge_func, results, next(results, None))


def reduce_batches(
    df: DataFrame,
    batch_func: Callable[..., Any],
    merge_func: Callable[[Any, Any], Any] = add,
) -> Any:
    """Like `reduce_partitions`, but `batch_func` takes one batch's columns, e.g. to sum matrix products."""
    return reduce_partitions(
        df, lambda batches: (batch_func(*columns) for columns in batches), merge_func
    )


def fit_per_task(
    df: DataFrame, num_tasks: int, fit_func: Callable[..., Any]
) -> dict[int, Any]:
    """Group by `task`, call `fit_func(task, *other_columns)` on the groups in parallel and collect the small results.

    The caller must bound the size of each group, since all of its rows are loaded into memory at once.
    """
    prepare_session(df.sparkSession)

    def fit_group(group: pa.Table) -> pa.Table:
        prepare_worker()
        task_id = group["task"][0].as_py()
        result = fit_func(task_id, *map(to_numpy, group.drop_columns("task").columns))
        return pa.Table.from_batches([_serialize_result((task_id, result))])

    partitioned_df = df.repartitionById(
        min(num_tasks, get_parallelism(df.sparkSession)), "task"
    )
    results_df = partitioned_df.groupBy("task").applyInArrow(fit_group, "result binary")
    return dict(_deserialize_results(results_df.toArrow().to_batches()))


def create_local_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from small local data, such as fitted weights, without a Python worker. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    records = pa.array(
        map(tuple, rows), pa.struct(to_arrow_schema(spark_schema)), from_pandas=True
    )
    return spark.createDataFrame(
        pa.Table.from_arrays(records.flatten(), spark_schema.names), spark_schema
    )
