"""Test the subspace similarity join against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from riskframe.llm import embedding_dedup, jobs
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from riskframe.runtime import create_literal_table
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, load

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    labels = reference_connected_components(np.argwhere(adjacency).tolist())
    return [
        (row, int(adjacency[row].sum()) - 1, labels[row], labels[row] == row)
        for row in range(len(normalized))
    ]


def test_embedding_dedup_job_matches_brute_force(spark, tiny):
    vectors = np.array(
        load(tiny, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    assert_same_rows(
        jobs.embedding_dedup(spark, tiny, threshold=0.4),
        brute_force_dedup(vectors, 0.4),
    )


@pytest.mark.parametrize("dims, block_dims", [(64, 16), (10, 3)])
def test_finds_all_pairs_with_small_grid_cells(
    spark, shuffled, monkeypatch, dims, block_dims
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 30)
    monkeypatch.setattr(embedding_dedup, "PART_VALUES", 64 * 120)
    rng = np.random.default_rng(dims)
    centroids = rng.standard_normal((100, dims))[
        np.minimum(rng.integers(150, size=400), 99)
    ]
    # At this noise level, within-cluster cosine similarities fall on both sides of the threshold.
    vectors = (centroids + rng.standard_normal((400, dims)) / 3) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors = np.concatenate([vectors, vectors[:3].repeat(40, axis=0)])
    df = create_literal_table(spark, enumerate(vectors.tolist()), SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(df, block_dims=block_dims),
        brute_force_dedup(vectors, 0.9),
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 2.0]), (7, [1.0, 2.0, 0.0])]
    rows += [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [1e200, 2e200]),
        (12, [1e-200, 2e-200]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(8), None)]
    expected += [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (11, 3, 10, False),
        (12, 3, 10, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_literal_table(spark, rows, SCHEMA))
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_literal_table(spark, [], SCHEMA)).collect()
        == []
    )
