"""Spark runtime utilities for jobs: shared scratch space, checkpointing and parallelism."""

import atexit
import gc
import hashlib
import io
import shutil
import sys
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from importlib import resources

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources import files

_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_shared_dir(sc))
    return configured_dir or sc.getCheckpointDir()


def _get_local_shared_dir(sc: SparkContext) -> str:
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="riskframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count of a scan or checkpoint without generating code for its columns."""
    return df.select().rdd.getNumPartitions()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if 2 * get_num_partitions(df) <= parallelism else df
    )


def coalesce_for_training(
    df: DataFrame, n_rows: int, rows_per_partition: int = 8_000
) -> DataFrame:
    """Coalesce small partitions so that task scheduling overhead does not dominate training time."""
    return df.coalesce(max(2, n_rows // rows_per_partition))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple | dict], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that the optimiser knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parallel_map(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply ``func`` to every item, submitting Spark jobs from up to ``max_workers`` driver threads."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps, len(steps))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, once per Spark application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = make_scratch_path(spark, __package__) + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def freeze_worker_gc() -> None:
    """Exempt the modules that this Python worker has loaded from garbage collection.

    A reused worker runs GC after every task, and traversing those modules takes longer than a short task does.
    """
    _freeze_once(len(sys.modules))


@lru_cache(1)
def _freeze_once(n_modules: int) -> None:
    gc.collect()
    gc.freeze()


def compute_source_checksum() -> str:
    """Return a checksum of this package's source code, used to detect stale saved results."""
    sources = (
        source
        for _, source in _iter_source_files(resources.files(__package__), __package__)
    )
    return hashlib.sha256(b"".join(sources)).hexdigest()


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
