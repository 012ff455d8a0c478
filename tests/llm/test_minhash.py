"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import jobs, minhash
from riskframe.llm.graph import connected_components
from riskframe.llm.minhash import MinHash
from riskframe.runtime import create_literal_table
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    load_document_rows,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows: list, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(1, len(words) - shingle_size + 1))
                if words
            }
        )
    nodes = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    labels = reference_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(nodes, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (
            doc_id,
            len(shingles),
            labels.get(doc_id, doc_id),
            labels.get(doc_id, doc_id) == doc_id,
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def test_minhash_dedup_job_matches_brute_force(spark, tiny):
    assert_same_rows(
        jobs.minhash_dedup(spark, tiny), brute_force_dedup(load_document_rows(tiny), 4)
    )


def test_handles_large_clusters_chains_and_edge_cases_with_small_tiles(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(minhash, "PART_ROWS", 8)
    base = generate_text(200, 1)
    hub = generate_text(200, 2)
    chain = generate_text(200, 3)
    rows = [(doc_id, replace_words(base, [doc_id], doc_id)) for doc_id in range(10, 50)]
    rows += [(doc_id, base) for doc_id in range(50, 150)]
    # A near miss has a smaller id than any cluster member, and the spokes are similar only to their hub.
    rows += [(-3, replace_words(base, range(5, 200, 38))), (299, hub)]
    rows += [(200 + i, replace_words(hub, range(5 + i, 195, 50), i)) for i in range(30)]
    rows += [
        (400 - step, replace_words(chain, range(5, 5 + 18 * step, 6)))
        for step in range(10)
    ]
    rows += [
        (500, "Few\x0bWORDS"),
        (501, " few words\n"),
        (502, "É"),
        (503, "é"),
        (504, "few\xa0words"),
    ]
    rows += [
        (600, "a b c d e f g h i"),
        (601, "a b c d e f g h"),
        (602, "a b c d e f g"),
    ]
    rows += make_edge_case_rows(generate_text(40, 4))
    expected = brute_force_dedup(rows, 5)
    assert {(-3, -3), (229, 200), (400, 391), (601, 600), (602, 602)} < {
        row[::2] for row in expected
    }
    assert_same_rows(minhash.find_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("errors", [0, 2])
def test_hamming_join_finds_all_pairs_within_radius(spark, errors):
    config = MinHash(chunks=4, errors=errors)
    rng = np.random.default_rng(1)
    rows = []
    for pair in range(60):
        signature = rng.integers(256, size=24, dtype=np.uint8)
        rows.append((2 * pair, signature.tobytes()))
        signature[rng.permutation(24)[: config.radius + pair % 2]] ^= 1
        rows.append((2 * pair + 1, signature.tobytes()))
    edges = minhash.find_hamming_edges(
        create_literal_table(spark, rows, "id long, signature binary"), config
    )
    assert_same_rows(edges, [(2 * pair + 1, 2 * pair) for pair in range(0, 60, 2)])


def test_pairs_at_jaccard_threshold_are_within_hamming_radius():
    config = MinHash()
    rng = np.random.default_rng(2)
    distances = []
    for _ in range(2_000):
        shingles = rng.integers(2**64, size=100, dtype=np.uint64)
        distances.append(
            (config.signature(shingles[:90]) != config.signature(shingles[10:])).sum()
        )
    assert (np.mean(distances), np.std(distances)) == pytest.approx(
        (28.7, 4.8), abs=0.4
    )
    assert np.mean(np.array(distances) <= config.radius) > 0.999


def test_connected_components_on_long_path_and_star_graph(spark):
    rng = random.Random(3)
    path = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_300)),
        (7_000, 7_000),
    ]
    rng.shuffle(edges)
    expected = [
        (node, label)
        for node, label in reference_connected_components(edges).items()
        if node != label
    ]
    assert_same_rows(
        connected_components(create_literal_table(spark, edges, "a long, b long")),
        expected,
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    deduplicated_df = minhash.drop_near_duplicates(empty_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (empty_df.columns, 0)
