"""Exact quantiles and quantile bins, computed without collecting a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from riskframe.operators.ordered import add_running_sums

MEDIAN = Fraction(1, 2)


def cumulative_distribution(
    df: DataFrame, group_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with ``n``, ``cum_n`` and ``total_n``.

    Group the result by ``group_columns`` and aggregate with ``quantile`` or ``order_statistic``.
    Rows with a null value are included in the extra ``aggregates`` but not in ``n``.
    """
    counts_df = df.groupBy(*group_columns, "value").agg(
        count("value").alias("n"), *aggregates
    )
    return add_running_sums(counts_df, group_columns, ["value"], ["n"])


def weighted_cumulative_distribution(
    df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute ``cumulative_distribution`` for pre-aggregated rows weighted by their count ``n``."""
    counts_df = df.groupBy(*group_columns, "value").agg(F.sum("n").alias("n"))
    return add_running_sums(counts_df, group_columns, ["value"], ["n"])


def _kth_smallest_sql(rank: str) -> str:
    return f"min(if(cum_n >= {rank}, value, null))"


def order_statistic(percent: int) -> Column:
    """Return the k-th smallest value, where k = max(1, floor(percent * n / 100))."""
    return expr(_kth_smallest_sql(f"greatest(1, {percent} * total_n div 100)"))


def quantile(q: Fraction) -> Column:
    """Return the linearly interpolated value at zero-based position q * (n - 1)."""
    scaled_position = f"({q.numerator} * (total_n - 1))"
    low = _kth_smallest_sql(f"{scaled_position} div {q.denominator} + 1")
    high = _kth_smallest_sql(
        f"least({scaled_position} div {q.denominator} + 2, total_n)"
    )
    weight = f"(max({scaled_position} % {q.denominator}) / {q.denominator})"
    return expr(f"if({weight} = 0, {low}, {low} + ({high} - {low}) * {weight})")


def quantile_bins(
    df: DataFrame, group_columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Bin each group's ``value`` at its exact quantiles and average ``target`` per bin.

    Duplicate edges are merged. Bins are right-inclusive, and the first also includes its lower
    edge. A group with a single distinct value has no bins.

    A value's rank determines which two edges it lies between, so the values are first aggregated
    into at most ``n_bins + 1`` segments per group. The edges are derived from the segment bounds.
    """
    non_null_df = df.filter(col("value").isNotNull())
    n_edges_below = f"({n_bins} * (cum_n - n) + total_n - 2) div (total_n - 1)"
    segment_sql = """struct(max(cum_n) as cum_n, min(value) as low, max(value) as high, sum(n) as n,
                      sum(n * value) as value_sum, sum(positives) as positives) as piece"""
    segments_df = (
        cumulative_distribution(
            non_null_df, group_columns, F.sum("target").alias("positives")
        )
        .filter("n < total_n")
        .groupBy(*group_columns, expr(n_edges_below))
        .agg(expr(segment_sql))
        .groupBy(*group_columns)
        .agg(
            expr("sort_array(collect_list(piece)) as pieces"),
            expr("sum(piece.n) - 1 as top"),
        )
    )
    # Edge k is interpolated by ``weight`` between the value at ``rank`` and the next value. The two
    # differ only if that rank is the last in its segment.
    rank = f"(k * top div {n_bins})"
    weight = f"(k * top % {n_bins} / {n_bins})"
    remaining_segments = f"filter(pieces, its -> its.cum_n > {rank})"
    offset = f"({remaining_segments}[1].low - {remaining_segments}[0].high) * {weight}"
    edge = f"{remaining_segments}[0].high + if({weight} > 0 and {remaining_segments}[0].cum_n = {rank} + 1, {offset}, 0)"
    return (
        segments_df.withColumn(
            "edges",
            expr(f"array_distinct(transform(sequence(0, {n_bins}), k -> {edge}))"),
        )
        .select(*group_columns, "edges", inline("pieces"))
        .withColumn(
            "bin_no", expr("greatest(1, size(filter(edges, edge -> edge < high)))")
        )
        .groupBy(*group_columns, "bin_no")
        .agg(
            expr("min(edges[bin_no - 1]) as low_edge"),
            expr("min(edges[bin_no]) as high_edge"),
            expr("sum(n) as n"),
            expr("sum(value_sum) / sum(n) as mean_value"),
            expr("sum(positives) / sum(n) as target_rate"),
        )
    )
