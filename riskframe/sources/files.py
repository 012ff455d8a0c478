"""File utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, without URI encoding."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing {what}: nothing exists at {path}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete only that folder on exit."""
    folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a new folder at {folder}.")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """List the relative paths of all files under ``folder``, including empty and hidden files.

    If ``folder`` is a single file, the list contains just its name.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    prefix = f"{absolute(spark, folder)}/"
    file_iterator = fs.listFiles(hadoop_path, True)
    relative_paths = []
    while file_iterator.hasNext():
        path = file_iterator.next().getPath().toString()
        relative_paths.append(
            path.removeprefix(prefix)
            if path.startswith(prefix)
            else hadoop_path.getName()
        )
    return relative_paths


def read_parquet(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from ``paths`` without glob expansion. ``paths`` may be empty if a schema is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails rather than overwriting an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2, default=str).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    return json.loads(read_bytes(spark, path))
