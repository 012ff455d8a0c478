"""Connected components over an edge list DataFrame."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from riskframe.llm.frames import materialize
from riskframe.runtime import ship_package

EDGES_PER_TASK = 1_000_000
MAX_BATCHES_PER_MERGE = 100


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place; ``roots`` maps every index to the smallest index in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the components found within a task into stars rooted at their smallest nodes."""
    for batch_group in batched(batches, MAX_BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.split(node_indices, 2))
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
        )


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count the nodes that have multiple parents, or both a parent and a child."""
    endpoints = edges.unionByName(edges.select(col("parent").alias("node"), "parent"))
    return (
        endpoints.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("open"))
        .filter("open")
        .count()
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping.

    Each node skips from its smallest parent to that parent's smallest parent, if any. Its other
    edges are reattached to its smallest parent.
    """
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined = edges.join(min_parents, "node").join(
        min_parents.toDF("parent", "above"), "parent", "left"
    )
    source = when(col("parent") == col("lowest"), col("node")).otherwise(col("lowest"))
    return joined.select(
        source.alias("left"), coalesce("above", "parent").alias("right")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-root node, where ``component`` is the smallest reachable node.

    ``edges`` must have two bigint columns. High-degree nodes only pass through partial aggregates or
    joins that Spark can split for skew. The number of iterations is logarithmic in the length of the
    longest path.
    """
    ship_package(edges.sparkSession)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, edges.count() // EDGES_PER_TASK)
    while True:
        contracted = materialize(
            edges.coalesce(n_partitions).mapInArrow(_contract, "node long, parent long")
        )
        if not _count_unconverged_nodes(contracted):
            return contracted.distinct().toDF("node", "component")
        edges = _hook_and_jump(contracted)
