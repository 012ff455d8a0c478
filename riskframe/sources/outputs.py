"""Atomic commits for job output.

Each run or micro-batch writes to a new numbered folder and writes a commit marker last. Readers
only see committed folders, so a crash exposes no partial output, a rerun supersedes the previous
run, and nothing under a caller's path is ever deleted or renamed.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from riskframe.runtime import parallel_map, make_scratch_path
from riskframe.sources import files

COMMIT_MARKER = "_COMMITTED"
COMPACT_EVERY = 16

Schema = StructType | str
MergeFn = Callable[[DataFrame], DataFrame]


def parse_commit_number(folder: str) -> int:
    return int(folder.rsplit("-", 2)[1])


class Output:
    """A folder of numbered commits, each holding the tables and files of one run.

    Concurrent writers are not supported. The folder listing is cached, so an instance sees only the
    commits that were complete when it was first listed, plus its own later commits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or make_scratch_path(spark, "output")).rstrip("/")

    @cached_property
    def commits(self) -> dict[int, str]:
        """The folders of completed commits, keyed by commit number in ascending order."""
        markers = files.glob_paths(self.spark, self.root, f"commit-*/{COMMIT_MARKER}")
        folders = [marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers]
        return {parse_commit_number(folder): folder for folder in folders}

    def latest(self) -> str:
        if not self.commits:
            raise FileNotFoundError(f"No complete output at {self.root}.")
        return self.commits[max(self.commits)]

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[str]:
        """Yield a new commit folder, which becomes visible to readers if the block exits without error."""
        if commit_number is None:
            commit_number = max(self.commits, default=0) + 1
        folder = f"{self.root}/commit-{commit_number:012d}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.write_bytes(self.spark, f"{folder}/{COMMIT_MARKER}", b"")
        self.commits[commit_number] = folder

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write Parquet tables in a single commit and return them read back from storage."""
        with self.commit() as folder:
            return write_tables(folder, **tables)

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table from the latest commit."""
        return files.read_parquet(self.spark, [f"{self.latest()}/{name}"], schema)

    def read_appended(self, name: str, schema: Schema) -> DataFrame:
        """Read an append-only table across all commits."""
        paths = [f"{folder}/{name}" for folder in self.commits.values()]
        return files.read_parquet(self.spark, paths, schema)


def get_or_create_baseline(store: Output, current: dict, replace: bool = False) -> dict:
    """Return the stored baseline, first saving ``current`` if none exists or ``replace`` is set."""
    if replace or not store.commits:
        with store.commit() as folder:
            files.write_json(store.spark, f"{folder}/baseline.json", current)
    return files.read_json(store.spark, f"{store.latest()}/baseline.json")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict | None = None,
) -> DataFrame:
    """Write a DataFrame as Parquet and return it read back from ``path``."""
    df.write.options(**(options or {})).parquet(path, partitionBy=list(partition_by))
    return files.read_parquet(df.sparkSession, [path], df.schema)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Call ``write_table`` for several tables in parallel, writing each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = parallel_map(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


class MergedTable:
    """A keyed merge-on-read table whose upserts are appended as deltas.

    ``merge`` reduces rows to one per key and must accept its own result as input. A commit writes
    only its delta, except that every ``COMPACT_EVERY``-th commit writes a compacted snapshot, from
    which later reads start. Pass ``folders`` to restrict the table to a subset of the commits.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        schema: Schema,
        merge: MergeFn,
        folders: list[str] | None = None,
    ):
        self.output = output
        self.name = name
        self.schema = schema
        self.merge = merge
        self.folders = folders

    def _parts(self) -> list[str]:
        delta_paths = []
        for folder in reversed(
            self.output.commits.values() if self.folders is None else self.folders
        ):
            if files.exists(self.output.spark, f"{folder}/{self.name}"):
                return [*delta_paths, f"{folder}/{self.name}"]
            delta_paths.append(f"{folder}/{self.name}-changes")
        return delta_paths

    def _rows(self, paths: list[str]) -> DataFrame:
        return files.read_parquet(self.output.spark, paths, self.schema)

    def unmerged(self) -> DataFrame:
        """Return the stored rows, including superseded ones. Filters on any column can be pushed down."""
        return self._rows(self._parts())

    def read(self) -> DataFrame:
        paths = self._parts()
        return self.merge(self._rows(paths)) if len(paths) > 1 else self._rows(paths)

    def upsert(self, folder: str, changes_df: DataFrame) -> None:
        """Write ``changes_df``, which must have at most one row per key, to the open commit at ``folder``."""
        paths = self._parts()
        if len(paths) < COMPACT_EVERY:
            changes_df.write.parquet(f"{folder}/{self.name}-changes")
        else:
            compacted_df = self.merge(self._rows(paths).unionByName(changes_df))
            compacted_df.write.parquet(f"{folder}/{self.name}")


class TimeIndexedLog:
    """An append-only table indexed by the time column ``at``. Range reads skip non-overlapping commits."""

    def __init__(self, output: Output, name: str, schema: Schema):
        self.output = output
        self.name = name
        self.schema = schema
        self._span = cache(
            lambda folder: files.read_json(output.spark, f"{folder}/{name}.json")
        )

    def append(self, folder: str, rows: DataFrame) -> tuple[DataFrame, int, int]:
        """Append rows to the open commit at ``folder`` and return them with their min and max ``at``."""
        spark = self.output.spark
        path = f"{folder}/{self.name}"
        rows.write.parquet(path)
        written_df = files.read_parquet(spark, [path], self.schema)
        min_time, max_time = written_df.selectExpr(
            "coalesce(min(at), 0)", "coalesce(max(at), 0)"
        ).first()
        files.write_json(spark, f"{path}.json", [min_time, max_time])
        return written_df, min_time, max_time

    def newest(self) -> int:
        """Return the maximum ``at`` across all commits. Requires at least one commit."""
        return max(self._span(folder)[1] for folder in self.output.commits.values())

    def between(self, start: int, end: int = 2**63 - 1) -> DataFrame:
        """Return the committed rows with ``at`` between ``start`` and ``end``, inclusive."""
        time_ranges = {
            folder: self._span(folder) for folder in self.output.commits.values()
        }
        folders = [
            folder
            for folder, (min_time, max_time) in time_ranges.items()
            if min_time <= end and max_time >= start
        ]
        df = files.read_parquet(
            self.output.spark,
            [f"{folder}/{self.name}" for folder in folders],
            self.schema,
        )
        return df.filter(col("at").between(start, end))


def keep_latest_by_key(*keys: str, by: str = "batch_no") -> MergeFn:
    """Return a merge function that keeps the entire row with the highest ``by`` value for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(*(name for name in rows.columns if name not in keys))
        latest_df = rows.groupBy(*keys).agg(max_by(values, by).alias("newest"))
        return latest_df.select(*keys, "newest.*").select(*rows.columns)

    return merge
