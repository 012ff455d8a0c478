"""Running totals, ranks and running maxima over groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
slices at sampled boundary keys. Each slice is processed independently, preceded by a carry row
that aggregates all earlier slices of its group. Groups that contain no boundary, typically the
small ones, need no carry row.

``order_by`` is always ascending (negate a number to descend) and should be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, struct, xxhash64

from riskframe.functions.values import quoted, text_sql
from riskframe.runtime import materialize, get_num_partitions

# The target slice size is ROWS_PER_SLICE times the input partition count, capped at SLICE_ROWS.
# Slices grow larger if needed to stay within CUTS_PER_TASK boundaries per shuffle partition.
SLICE_ROWS = 16_384
ROWS_PER_SLICE = 1_024
CUTS_PER_TASK = 16
MAX_CUTS = 65_535

_GROUP_COLUMN = "_group"
_SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


class _SlicedFrame:
    """A DataFrame tagged with slice IDs, with window specs within and across slices."""

    def __init__(
        self,
        df: DataFrame,
        group_columns: Sequence[str],
        order_by: SortOrder,
        stage: bool,
    ):
        sort_keys = {_GROUP_COLUMN: xxhash64(lit(0), *group_columns)}
        for index, key in enumerate(order_by):
            sort_keys[f"_order_{index}"] = col(key) if isinstance(key, str) else key
        keyed_df = df.withColumns(sort_keys)
        keyed_df = materialize(keyed_df) if stage else keyed_df
        self.groups = [_GROUP_COLUMN, *group_columns]
        self.columns = df.columns
        self.cuts = _sample_range_bounds(keyed_df, struct(*sort_keys))
        self.rows = _add_slice_id(
            keyed_df, struct(*sort_keys), [bound.text for bound in self.cuts]
        )
        self.across = Window.partitionBy(*self.groups).orderBy(_SLICE_COLUMN)
        self.within = Window.partitionBy(*self.groups, _SLICE_COLUMN).orderBy(
            "_real", *list(sort_keys)[1:]
        )

    def summaries(self, *aggregates: Column) -> DataFrame:
        """Aggregate each slice of the groups that contain a boundary (at most two rows per boundary)."""
        group_hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({bound.group for bound in self.cuts})
        )
        split_groups_df = self.rows.filter(f"{_GROUP_COLUMN} in ({group_hashes})")
        return split_groups_df.groupBy(*self.groups, _SLICE_COLUMN).agg(*aggregates)

    def scan(
        self, carry_df: DataFrame | None, window_exprs: dict[str, Column]
    ) -> DataFrame:
        """Evaluate ``window_exprs`` with each carry row sorted first in its slice."""
        df = self.rows.withColumn("_real", lit(True))
        if carry_df is not None:
            df = df.unionByName(carry_df, allowMissingColumns=True)
        return (
            df.withColumns(window_exprs)
            .filter("_real")
            .selectExpr(*map(quoted, [*self.columns, *window_exprs]))
        )


def _sample_range_bounds(keyed_df: DataFrame, key: Column) -> list[Row]:
    """Sample boundary keys by hash and return them sorted, as ``group`` hash and JSON ``text``."""
    shuffle_partitions = int(
        keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_interval = min(
        SLICE_ROWS, ROWS_PER_SLICE * max(1, get_num_partitions(keyed_df))
    )
    key_hash = xxhash64("key")
    sample_df = keyed_df.select(key.alias("key")).filter(
        pmod(key_hash, lit(sample_interval)) == 0
    )
    bounds_df = (
        sample_df.orderBy(key_hash)
        .limit(min(MAX_CUTS, CUTS_PER_TASK * shuffle_partitions))
        .orderBy("key")
    )
    return bounds_df.selectExpr(
        f"key.{_GROUP_COLUMN} as group", "to_json(key) as text"
    ).collect()


def _add_slice_id(keyed_df: DataFrame, key: Column, cuts: list[str]) -> DataFrame:
    """Add the slice ID: the number of boundaries at or below the key, found by binary search.

    Each step is a projection over its own constant array of pivots, so it runs as generated code.
    """
    key_type = keyed_df.select(key).dtypes[0][1]
    sliced_df = keyed_df.withColumns(
        {"_key": key.cast(key_type), _SLICE_COLUMN: lit(0)}
    )
    for level in reversed(range(len(cuts).bit_length())):
        step = 2**level
        pivots_json = text_sql(f"[{','.join(cuts[step - 1 :: 2 * step])}]")
        pivot = f"get(from_json({pivots_json}, 'array<{key_type}>'), {_SLICE_COLUMN})"
        sliced_df = sliced_df.withColumn(
            _SLICE_COLUMN, expr(f"2 * {_SLICE_COLUMN} + if({pivot} <= _key, 1, 0)")
        )
    return sliced_df.drop("_key")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_sums(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
    stage: bool = True,
) -> DataFrame:
    """Add the inclusive running sum ``cum_<c>`` and the group total ``total_<c>`` for each column.

    The input is read three times, so it is checkpointed first; pass ``stage=False`` when it is a
    plain scan.
    """
    slices = _SlicedFrame(df, group_columns, order_by, stage)
    carry_exprs, window_exprs = {}, {}
    for name in columns:
        total = F.sum(name).over(_unbounded_frame(slices.within))
        if slices.cuts:
            carry_exprs[name] = F.sum(name).over(_preceding_frame(slices.across))
            carry_exprs[f"total_{name}"] = F.sum(name).over(
                _unbounded_frame(slices.across)
            )
            total = coalesce(
                F.max(f"total_{name}").over(_unbounded_frame(slices.within)), total
            )
        window_exprs[f"cum_{name}"] = F.sum(name).over(_cumulative_frame(slices.within))
        window_exprs[f"total_{name}"] = total
    sums = [F.sum(name).alias(name) for name in columns]
    carry_df = slices.summaries(*sums).withColumns(carry_exprs) if slices.cuts else None
    return slices.scan(carry_df, window_exprs)


def add_row_number(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: SortOrder,
    output_column: str,
    size: str | None = None,
    stage: bool = True,
) -> DataFrame:
    """Add a 1-based row number per group and, if ``size`` names a column, the group's row count."""
    numbered_df = add_running_sums(
        df.withColumn("_one", lit(1)), group_columns, order_by, ["_one"], stage
    )
    if size:
        numbered_df = numbered_df.withColumnRenamed("total__one", size)
    return numbered_df.withColumnRenamed("cum__one", output_column).drop(
        "_one", "total__one"
    )


def add_preceding_max(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: SortOrder,
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the maximum of ``column`` over the group's preceding rows, or null if there are none."""
    slices = _SlicedFrame(df, group_columns, order_by, stage=True)
    carry_df = None
    if slices.cuts:
        slice_max_df = slices.summaries(F.max(column).alias(column))
        carry_df = slice_max_df.withColumn(
            column, F.max(column).over(_preceding_frame(slices.across))
        )
    return slices.scan(
        carry_df, {output_column: F.max(column).over(_preceding_frame(slices.within))}
    )
