"""Pairwise comparison within arbitrarily large groups, in bounded-size tiles without materializing pairs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.frames import materialize_for_join, materialize

# Probe rows are replicated to every part of their group and weigh about 1 / PROBES_PER_PART of a part.
PROBES_PER_PART = 32

# Takes a tile's rows and returns a predicate that compares one row with several candidate rows.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def count_parts(members: DataFrame) -> DataFrame:
    """Count the active and passive parts, each of ``weight`` 1, per ``group`` with an ``active`` member."""

    def count_parts_where(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0.0)))

    is_active = col("active")
    part_counts = members.groupBy("group").agg(
        count_parts_where(is_active).alias("actives"),
        count_parts_where(~is_active).alias("passives"),
    )
    return materialize_for_join(part_counts.filter("actives > 0"))


def replicate_to_tiles(members: DataFrame, part_counts: DataFrame) -> DataFrame:
    """Replicate members to tiles so that each pair in a group is covered exactly once if either is active.

    Tile ``(low, high)`` holds the members whose ``part`` is ``low`` or ``high``. It covers the pairs
    across these two parts, or the pairs within the part if ``low == high``.
    """
    is_active = col("active")
    n_active_parts = col("actives")
    n_passive_parts = col("passives")
    id_hash = xxhash64("id", lit("tile"))
    part = when(is_active, pmod(id_hash, n_active_parts)).otherwise(
        n_active_parts + pmod(id_hash, n_passive_parts)
    )
    partner_parts = sequence(
        lit(0), n_active_parts + when(is_active, n_passive_parts).otherwise(0) - 1
    )
    assigned = members.join(part_counts, "group").withColumn("part", part)
    replicated = assigned.withColumn("partner", explode(partner_parts))
    tile_keys = least("part", "partner").alias("low"), greatest(
        "part", "partner"
    ).alias("high")
    return replicated.select(*members.columns, "part", *tile_keys)


def _flood_fill(
    tile: pa.Table, matcher: Matcher, part_ids: np.ndarray | None = None
) -> np.ndarray:
    """Label each row with the first row of its component; rows sharing a ``root`` are already connected.

    Each row is compared only with unvisited rows, so a clique costs one comparison per row.
    """
    matches = matcher(tile)
    roots = tile["root"].to_numpy()
    labels = np.arange(len(tile))
    unvisited = np.ones(len(tile), bool)
    frontier = []

    def visit(mask: np.ndarray, seed: int) -> None:
        labels[mask], unvisited[mask] = seed, False
        frontier.extend(np.flatnonzero(mask).tolist())

    for seed in range(len(tile)):
        if unvisited[seed]:
            visit(roots == roots[seed], seed)
        while frontier:
            row = frontier.pop()
            candidates = np.flatnonzero(
                unvisited
                if part_ids is None
                else unvisited & (part_ids != part_ids[row])
            )
            if len(candidates) and len(
                neighbors := candidates[matches(row, candidates)]
            ):
                visit(np.isin(roots, roots[neighbors]), seed)
    return labels


def find_spanning_edges(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Return a few edges per member with the same connected components as all matching pairs within groups.

    ``members`` has ``group`` (the group's smallest id), ``id``, ``weight`` (the fraction of a part that
    the row occupies) and any columns that ``matcher`` reads. Each part of a group is first linked
    independently, along with a few replicated probe rows that connect the parts. This resolves a large
    cluster of near-duplicates in linear time. Only members outside a group's largest component are then
    compared across parts.
    """
    group_sizes = members.groupBy("group").agg(ceil(F.sum("weight")).alias("parts"))
    group_sizes = materialize_for_join(group_sizes.filter("parts > 1"))
    roots = materialize(
        _link_within_parts(members.join(group_sizes, "group", "left"), matcher)
    )
    edges = roots.filter("id != root").select("id", "root")
    if group_sizes.isEmpty():
        return edges
    roots = (
        roots.join(group_sizes, "group", "left_semi")
        .groupBy("group", "id")
        .agg(F.min("root").alias("root"))
    )
    largest_components = (
        roots.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "root")))
    )
    flagged_roots = roots.join(
        largest_components.toDF("group", "main"), "group"
    ).withColumn("active", expr("root != main.root"))
    large_group_members = members.join(
        materialize_for_join(flagged_roots.drop("main")), ["group", "id"]
    )
    return edges.union(
        materialize(
            _link_across_parts(
                replicate_to_tiles(
                    large_group_members, count_parts(large_group_members)
                ),
                matcher,
            )
        )
    )


def _link_within_parts(members: DataFrame, matcher: Matcher) -> DataFrame:
    def assign_roots(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("scout", "descending"), ("id", "ascending")])
        return tile.select(["group", "id"]).append_column(
            "root", tile["id"].take(_flood_fill(tile, matcher))
        )

    n_parts = coalesce("parts", lit(1))
    id_hash = xxhash64("id")
    is_probe = (col("id") == col("group")) | (
        pmod(id_hash, n_parts * PROBES_PER_PART) == 0
    )
    target_parts = when(is_probe, sequence(lit(0), n_parts - 1)).otherwise(
        array(pmod(id_hash, n_parts))
    )
    replicated = members.withColumns(
        {"scout": is_probe, "root": col("id"), "part": explode(target_parts)}
    )
    return replicated.groupBy("group", "part").applyInArrow(
        assign_roots, "group long, id long, root long"
    )


def _link_across_parts(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    def link_roots(tile: pa.Table) -> pa.Table:
        part_ids = (
            None if tile["low"][0] == tile["high"][0] else tile["part"].to_numpy()
        )
        roots = tile["root"].to_numpy()
        edges = np.unique(
            np.column_stack([roots, roots[_flood_fill(tile, matcher, part_ids)]]),
            axis=0,
        )
        return pa.table(list(edges[edges[:, 0] != edges[:, 1]].T), ["id", "root"])

    return tiles.groupBy("group", "low", "high").applyInArrow(
        link_roots, "id long, root long"
    )
