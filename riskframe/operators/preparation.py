"""Statistics for imputing, standardising and one-hot encoding features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from riskframe.operators.chunks import summarise_numeric_chunks
from riskframe.operators.ordered import add_row_number
from riskframe.operators.profile import (
    cells,
    replace_slot_with_column_name,
    value_counts,
)
from riskframe.operators.quantiles import (
    MEDIAN,
    quantile,
    weighted_cumulative_distribution,
)
from riskframe.runtime import run_concurrently, materialize
from riskframe.sources.contract import FeatureGroups

INDICATOR_PREFIX = "missing_"


class ScalingParams(NamedTuple):
    """Imputation and standardisation parameters for one numeric feature."""

    feature: str
    n_missing: int
    fill: float | None
    center: float
    spread: float


def _compute_chunk_moments(slot: int, values: np.ndarray) -> tuple:
    """Return the count, mean, variance and the 0%, 49% and 50% order statistics from each end."""
    ranks = [(len(values) - 1) * percent // 100 for percent in (0, 49, 50)]
    return (
        len(values),
        values.mean(),
        values.var(),
        *values[ranks],
        *values[::-1][ranks],
    )


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Return the moments and median bounds of each column that has at least one value.

    The global median lies between the lowest and highest chunk medians. With a one percent margin,
    this still holds after excluding the smallest chunks, whose medians are the noisiest.
    """
    bounds_schema = ", ".join(
        f"{side}_{percent} double"
        for side in ("low", "high")
        for percent in (0, 49, 50)
    )
    chunk_stats_df = summarise_numeric_chunks(
        df,
        columns,
        _compute_chunk_moments,
        f"n long, own double, variance double, {bounds_schema}",
    )
    window_exprs = {
        "mean": expr(
            "sum(n * own) over (partition by slot) / sum(n) over (partition by slot)"
        ),
        "sizeable": expr("100 * n >= avg(n) over (partition by slot)"),
    }
    return (
        chunk_stats_df.withColumns(window_exprs)
        .groupBy("slot")
        .agg(
            expr("sum(n) as n"),
            expr("min(mean) as mean"),
            expr("sum(n * (variance + pow(own - mean, 2))) / sum(n) as variance"),
            expr("min(low_0) = max(high_0) as constant"),
            expr("greatest(min(low_50), min(if(sizeable, low_49, null))) as low"),
            expr("least(max(high_50), max(if(sizeable, high_49, null))) as high"),
        )
        .collect()
    )


def _compute_medians(
    df: DataFrame, median_bounds: dict[str, tuple[float, float]]
) -> dict[str, float]:
    """Compute exact medians, clipping values to ``median_bounds`` to reduce the shuffle size."""
    medians = {name: low for name, (low, high) in median_bounds.items() if low == high}
    remaining_columns = [name for name in median_bounds if name not in medians]
    if not remaining_columns:
        return medians

    def count_clipped_values(slot: int, values: np.ndarray) -> tuple:
        return np.unique(
            np.clip(values, *median_bounds[remaining_columns[slot]]), return_counts=True
        )

    counts_df = summarise_numeric_chunks(
        df, remaining_columns, count_clipped_values, "value double, n long"
    )
    medians_df = (
        weighted_cumulative_distribution(counts_df, ["slot"])
        .groupBy("slot")
        .agg(quantile(MEDIAN))
    )
    return medians | {
        remaining_columns[slot]: median for slot, median in medians_df.collect()
    }


def fit_scaling_params(
    df: DataFrame, columns: Sequence[str], indicator_columns: Sequence[str] = ()
) -> list[ScalingParams]:
    """Fit scaling parameters for each column with at least one value, and for its missing indicator.

    ``fill`` is the exact median; ``center`` and ``spread`` are the mean and population standard
    deviation after imputation. Only ``indicator_columns`` that contain nulls get a missing
    indicator, which has no fill value.
    """
    n_rows, moments = run_concurrently(
        df.sparkSession, df.count, lambda: _compute_moments(df, columns)
    )
    medians = _compute_medians(
        df, {columns[stats.slot]: (stats.low, stats.high) for stats in moments}
    )
    params = []
    for stats in moments:
        name = columns[stats.slot]
        missing_rate = 1 - stats.n / n_rows
        shift = medians[name] - stats.mean
        center = medians[name] if stats.constant else stats.mean + missing_rate * shift
        stddev = (
            0
            if stats.constant
            else math.sqrt(
                (1 - missing_rate) * (stats.variance + missing_rate * shift * shift)
            )
        )
        params.append(
            ScalingParams(name, n_rows - stats.n, medians[name], center, stddev or 1.0)
        )
        if name in indicator_columns and stats.n < n_rows:
            params.append(
                ScalingParams(
                    INDICATOR_PREFIX + name,
                    0,
                    None,
                    missing_rate,
                    math.sqrt(missing_rate * (1 - missing_rate)),
                )
            )
    return params


def vocabulary(df: DataFrame, feature_groups: FeatureGroups) -> DataFrame:
    """Return ``feature, category, n, is_fill, slot_no`` for each categorical or binary value.

    ``is_fill`` marks the mode, with ties broken by the smallest value. ``slot_no`` is the category's
    index in its one-hot block and is null for binary features, which are not encoded.
    """
    categorical_counts_df = replace_slot_with_column_name(
        value_counts(cells(df, feature_groups.categorical, "string")),
        feature_groups.categorical,
    )
    binary_counts_df = replace_slot_with_column_name(
        value_counts(cells(df, feature_groups.binary, "double")), feature_groups.binary
    )
    counts_df = materialize(
        categorical_counts_df.selectExpr(
            "column_name", "value as category", "n", "double(null) as flag"
        )
        .unionByName(
            binary_counts_df.selectExpr(
                "column_name",
                "if(value = try_cast(value as bigint), string(bigint(value)), string(value)) category",
                "n",
                "value as flag",
            )
        )
        .withColumnRenamed("column_name", "feature")
    )
    # One row per feature, so it is safe to broadcast.
    modes_df = counts_df.groupBy("feature").agg(
        expr("min(struct(-n, flag, category)).category as fill")
    )
    return (
        add_row_number(counts_df, ["feature"], ["category"], "place", stage=False)
        .join(broadcast(modes_df), "feature")
        .selectExpr(
            "feature",
            "category",
            "n",
            "category = fill as is_fill",
            "if(flag is null, int(place - 1), null) as slot_no",
        )
    )
