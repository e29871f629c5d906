"""Spark session utilities: shared storage, checkpointing, parallelism and shipping this package to executors."""

from __future__ import annotations

import ctypes
import gc
import io
import logging
import socket
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache
from pathlib import Path

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardiomill.sources import files

logger = logging.getLogger(__name__)

OUTPUT_DIR_CONF = "spark.cardiomill.output.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
MAX_BROADCAST_ROWS = 500_000
MAX_CONCURRENT_FITS = 10

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under `spark.checkpoint.dir`, which all executors can read and none takes down with it.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="cardiomill-")
            )
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise generate a unique output path and log it.

    The generated path is under `spark.cardiomill.output.dir`, or under the shared directory if that is unset.
    """
    if output_dir:
        return output_dir
    default_dir = f"{spark.conf.get(OUTPUT_DIR_CONF, None) or get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    logger.warning("no output folder was given; writing to %s", default_dir)
    return default_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that later passes survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, checkpointed DataFrame, such as join keys, has few enough rows to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def get_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless the source already has enough partitions."""
    parallelism = get_parallelism(df.sparkSession)
    num_partitions = (df if source_df is None else source_df).rdd.getNumPartitions()
    return df if num_partitions > parallelism else df.repartition(parallelism)


@contextmanager
def _single_threaded_blas() -> Iterator[None]:
    """Limit NumPy's OpenBLAS to one thread. Its pool busy-waits, so concurrent small solves would saturate all cores.

    NumPy has no public API for this. On builds without these symbols, fits are slower but give the same results.
    """
    try:
        library = ctypes.CDLL(np.linalg._umath_linalg.__file__)
        num_threads, set_threads = (
            library.scipy_openblas_get_num_threads64_(),
            library.scipy_openblas_set_num_threads64_,
        )
    except (AttributeError, OSError):
        num_threads, set_threads = 1, lambda count: None
    set_threads(1)
    try:
        yield
    finally:
        set_threads(num_threads)


def run_concurrently[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `work` to each item in a thread pool so their Spark jobs run concurrently. Results keep input order."""
    with _single_threaded_blas(), ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@cache
def _init_worker() -> list[socket.socket]:
    """Initialize a Python worker once and return its open sockets, including the connection to its executor."""
    connections = [obj for obj in gc.get_objects() if type(obj) is socket.socket]
    # After a large block is freed, glibc retains freed memory, which avoids repeated page faults.
    np.empty(31 << 20, np.uint8)
    # Spark runs garbage collection after every task; freezing stops it from traversing all imported modules.
    gc.freeze()
    return connections


def prepare_worker() -> None:
    """Tune the Python worker at task start to avoid latency that would dominate short tasks.

    An executor does not send the end of a task's input until the start is acknowledged, and Linux delays that ACK by 40 ms.
    """
    for connection in _init_worker():
        with suppress(AttributeError, OSError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured.

    Each worker holds several copies of a batch, and chained row functions use one worker per step and core.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was already loaded from an archive passed to --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)
