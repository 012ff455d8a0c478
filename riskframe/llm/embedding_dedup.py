"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A random rotation spreads that
distance evenly over the coordinates, which are then split into blocks. A similar pair must be within
its proportional share of the distance in at least one block, so no pair is missed. Each block is
range-joined on a grid, and candidate pairs are verified on the full vectors. Tasks return link counts
and spanning edges, never the full set of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.batches import iter_block_slices
from riskframe.llm.frames import materialize
from riskframe.llm.graph import connected_components, union_pairs
from riskframe.llm.tiles import count_parts, replicate_to_tiles
from riskframe.runtime import ship_package, spread

# The grid is refined until a cell holds about CELL_ROWS vectors. Oversized cells are split into parts.
CELL_ROWS = 8_192
PART_VALUES = 2**20
PAIRS_PER_BATCH = 2**19
# Rotated coordinates are quantized to integer multiples of 1 / UNIT. This makes distances exact in
# single precision, so all tasks agree on which block is the first to produce a candidate pair.
UNIT = 1_024


@lru_cache(maxsize=4)
def _random_rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so its squared norm cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _pairwise_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Return the dot products of the given index pairs, using a full matrix product if there are many."""
    if len(rows) * left.shape[1] > len(left) * len(right):
        return (left @ right.T)[rows, cols]
    return np.einsum("ij,ij->i", left[rows], right[cols])


@dataclass(frozen=True)
class _SubspaceMatcher:
    threshold: float
    block_dims: int
    grid_bits: int
    seed: int

    def split(self, matrix: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return each block's rotated coordinates and squared search radius, padded for quantization error."""
        dims = matrix.shape[1]
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        rotated = np.rint(
            UNIT * (normalized @ _random_rotation(dims, self.seed))
        ).astype(np.float32)
        sq_radius_per_axis = (
            UNIT * math.sqrt((2 - 2 * self.threshold) / dims) + 1
        ) ** 2
        blocks = np.array_split(rotated, math.ceil(dims / self.block_dims), axis=1)
        return [
            (
                np.ascontiguousarray(block),
                math.ceil(sq_radius_per_axis * block.shape[1]),
            )
            for block in blocks
        ]

    def cells(
        self, points: np.ndarray, sq_radius: int, dims: int
    ) -> tuple[np.ndarray, ...]:
        """Assign each point to its home cell and to every higher-numbered cell within the search radius.

        Returns the point index, cell id and home-cell flag of each assignment.
        """
        rows = np.arange(len(points))
        cell = np.zeros_like(rows)
        home_cell = np.zeros_like(rows)
        partial_sq_dist = np.zeros(len(rows))
        n_axes = points.shape[1]
        distribution = NormalDist(0, UNIT / math.sqrt(dims))
        for axis in range(min(n_axes, self.grid_bits)):
            n_bins = 2 ** min(8, len(range(axis, self.grid_bits, n_axes)))
            bin_edges = np.array(
                [
                    -np.inf,
                    *(distribution.inv_cdf(k / n_bins) for k in range(1, n_bins)),
                    np.inf,
                ]
            )
            home_cell = (
                home_cell * n_bins
                + np.searchsorted(bin_edges, points[:, axis], side="right")
                - 1
            )
            values = points[rows, axis, None]
            sq_dist = (
                partial_sq_dist[:, None]
                + (values - np.clip(values, bin_edges[:-1], bin_edges[1:])) ** 2
            )
            in_range, bin_idx = np.nonzero(sq_dist <= sq_radius)
            rows = rows[in_range]
            cell = cell[in_range] * n_bins + bin_idx
            partial_sq_dist = sq_dist[in_range, bin_idx]
        keep_mask = cell >= home_cell[rows]
        return rows[keep_mask], cell[keep_mask], (cell == home_cell[rows])[keep_mask]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each vector to its assigned grid cells in every block."""
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for dims in np.unique(lengths).tolist():
                same_length_batch = batch.filter(lengths == dims)
                for chunk in iter_block_slices(len(same_length_batch), 1_024):
                    yield from self._copies(same_length_batch[chunk], dims)

    def _copies(self, batch: pa.RecordBatch, dims: int) -> Iterator[pa.RecordBatch]:
        for block_idx, (points, sq_radius) in enumerate(
            self.split(_to_scaled_matrix(batch["vector"]))
        ):
            rows, cell, is_home_cell = self.cells(points, sq_radius, dims)
            fields = np.full_like(cell, dims), np.full_like(cell, block_idx), cell
            group = pa.StructArray.from_arrays(fields, ["dims", "block", "cell"])
            yield batch.take(rows).append_column("group", group).append_column(
                "active", pa.array(is_home_cell)
            )

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Return the link count and union-find root, both local to the tile, of each linked vector."""
        tile = tile.sort_by("part")
        n_low = int(
            np.searchsorted(
                tile["part"].to_numpy(), tile["low"][0].as_py(), side="right"
            )
        )
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        n_links = np.zeros_like(copies)
        block = tile["group"][0]["block"].as_py()
        is_diagonal = tile["low"][0] == tile["high"][0]
        for left, right in self._links(
            _to_scaled_matrix(tile["vector"]), block, n_low, is_diagonal
        ):
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_pairs(roots, left, right)
        columns = [tile["digest"], tile["id"], tile["id"].take(roots), n_links]
        return pa.table(columns, ["digest", "id", "root", "n_links"]).filter(
            n_links > 0
        )

    def _links(
        self, matrix: np.ndarray, block: int, n_low: int, is_diagonal: bool
    ) -> Iterator[tuple]:
        subspaces = [
            (points, (points**2).sum(axis=1), sq_radius)
            for points, sq_radius in self.split(matrix)
        ]
        full_sq_norms = np.einsum("ij,ij->i", matrix, matrix)
        points, sq_norms, sq_radius = subspaces[block]
        # Augment the points so that a single matrix product gives all squared distances.
        queries = np.column_stack([-2 * points, sq_norms, np.ones_like(sq_norms)])
        targets = np.column_stack([points, np.ones_like(sq_norms), sq_norms])
        for row_slice in iter_block_slices(
            n_low, max(1, PAIRS_PER_BATCH // len(matrix))
        ):
            col_slice = slice(row_slice.start if is_diagonal else n_low, len(matrix))
            candidates = np.flatnonzero(
                queries[row_slice] @ targets[col_slice].T <= sq_radius
            )
            if not len(candidates):
                continue
            rows, cols = np.divmod(candidates, col_slice.stop - col_slice.start)
            if is_diagonal:
                rows, cols = rows[rows < cols], cols[rows < cols]
            for prev_points, prev_sq_norms, prev_sq_radius in subspaces[:block]:
                products = _pairwise_dot_products(
                    prev_points[row_slice], prev_points[col_slice], rows, cols
                )
                is_new = (
                    prev_sq_norms[row_slice][rows]
                    + prev_sq_norms[col_slice][cols]
                    - 2 * products
                    > prev_sq_radius
                )
                rows, cols = rows[is_new], cols[is_new]
            products = _pairwise_dot_products(
                matrix[row_slice], matrix[col_slice], rows, cols
            )
            rows = rows + row_slice.start
            cols = cols + col_slice.start
            is_match = (
                products / np.sqrt(full_sq_norms[rows] * full_sq_norms[cols])
                >= self.threshold
            )
            yield rows[is_match], cols[is_match]


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, block_dims: int = 16, seed: int = 42
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each input row of ``vec_id, embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. Each
    connected component is identified by its smallest id, which is the one kept. A row has no links if
    its id is null or its vector is null, empty, zero or non-finite. Vectors of different lengths are
    never linked. Exact duplicates are linked to each other, and rows with the same id belong to the
    same component.
    """
    ship_package(embeddings.sparkSession)
    vec_id = col("vec_id").cast("long")
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    digest = struct(xxhash64(vector).alias("a"), xxhash64(lit(1), vector).alias("b"))
    hashed = embeddings.select(
        vec_id, when(is_valid, digest).alias("digest"), vector.alias("vector")
    )
    by_vector = hashed.filter("digest is not null").groupBy("digest", "vector")
    points = materialize(
        by_vector.agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
    )

    grid_bits = max(2, math.ceil(math.log2(1 + points.count() / CELL_ROWS)))
    matcher = _SubspaceMatcher(threshold, block_dims, grid_bits, seed)
    cell_schema = f"{points.schema.toDDL()}, group struct<dims: long, block: long, cell: long>, active boolean"
    replicated = spread(points).mapInArrow(
        lambda batches: matcher.place(batches), cell_schema
    )
    part_counts = count_parts(
        replicated.withColumn("weight", greatest("group.dims", lit(64)) / PART_VALUES)
    )
    link_schema = "digest struct<a: long, b: long>, id long, root long, n_links long"
    tiles = replicate_to_tiles(replicated, part_counts).groupBy("group", "low", "high")
    links = materialize(
        tiles.applyInArrow(lambda tile: matcher.join_tile(tile), link_schema)
    )

    degrees = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    summary = points.drop("vector").join(degrees, "digest", "left")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))
    link_counts = materialize(
        hashed.join(summary, "digest", "left").select(
            "vec_id", "id", n_links.alias("n_links")
        )
    )
    edges = (
        links.select("id", "root")
        .union(link_counts.select("vec_id", "id"))
        .filter("id != root")
    )
    return link_counts.join(
        connected_components(edges).toDF("vec_id", "component"), "vec_id", "left"
    ).select(
        "vec_id",
        "n_links",
        coalesce("component", "vec_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )
