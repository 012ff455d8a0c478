"""Helpers shared by the tests."""

import math
import os
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def load(folder: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(f"{folder}/{table_name}.parquet")


def append_rows(folder: Path, table_name: str, rows: pa.Table | Iterable[dict]) -> None:
    """Append rows to a table under ``folder`` as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )


def connect_duckdb(folder: str | Path):
    """Return a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [math.inf if math.isnan(value) else value for value in floats]


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, allowing only for floating-point summation error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: str | Path, sql: str) -> None:
    cursor = connect_duckdb(folder).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df, cursor.fetchall())


def write_deliveries(source: str, folder: Path, file_slice: slice = slice(None)) -> str:
    """Reconstruct the original CSV files for some or all of the archived deliveries."""
    lines_by_file: dict[str, dict[int, str]] = {}
    for line in load(source, "application_lines").to_pylist():
        lines_by_file.setdefault(line["file_name"], {})[line["line_no"]] = (
            line["line_text"] or ""
        )
    folder.mkdir(exist_ok=True)
    for name in sorted(lines_by_file)[file_slice]:
        lines = (
            lines_by_file[name].get(line_no, "")
            for line_no in range(1, max(lines_by_file[name]) + 1)
        )
        (folder / name).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def roc_auc(rows: list) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives, negatives = (
        np.array([row.probability for row in rows if row.target == label])
        for label in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)


def request(
    capture_id: int, body: str | None, path: str = "/score", version: int = 7
) -> dict:
    """Build a synthetic ``score_requests`` row."""
    return {
        "capture_id": capture_id,
        "received_at": datetime(2025, 3, 3, 12),
        "url_path": path,
        "model_version": version,
        "cache_up": True,
        "body": body,
    }


def with_executor_loss(spark, func: Callable) -> Callable:
    """Wrap ``func`` to simulate executor loss by dropping all cached blocks and shuffle output after it runs."""

    def wrapper(*args, **kwargs):
        result = func(*args, **kwargs)
        spark_env = spark._jsc.sc().env()
        block_manager = spark_env.blockManager()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(
            block_manager.blockManagerId().executorId()
        )
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager.master().removeRdd(rdd_id, True)
        return result

    return wrapper
