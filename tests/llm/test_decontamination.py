"""Test spaced-seed matching against a brute-force search over every alignment of every benchmark item."""

import random

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from riskframe.llm import decontamination, jobs
from riskframe.llm.decontamination import DEFAULT_SPACED_SEEDS, SpacedSeeds
from riskframe.runtime import create_literal_table
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load


def benchmark(spark, items: list):
    return with_conflicting_columns(
        create_literal_table(spark, items, "item_id long, text string")
    )


def words(text: str | None) -> np.ndarray:
    return np.array(
        [
            hash(word)
            for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        ],
        int,
    )


def contains_benchmark_item(doc: np.ndarray, item: np.ndarray) -> bool:
    window_size = min(len(item), DEFAULT_SPACED_SEEDS.window)
    if window_size < DEFAULT_SPACED_SEEDS.min_words:
        return False
    matches = sliding_window_view(np.pad(doc, len(item)), len(item)) == item
    matches = matches[
        matches.sum(axis=1) >= window_size - DEFAULT_SPACED_SEEDS.substitutions
    ]
    max_matches = (
        sliding_window_view(matches, window_size, axis=1).sum(axis=2).max(initial=0)
    )
    return bool(
        max_matches
        and max_matches >= window_size - DEFAULT_SPACED_SEEDS.tolerance(window_size)
    )


def brute_force_contamination(rows: list, item_texts: list) -> list[tuple]:
    items = [words(text) for text in set(item_texts)]
    docs = [(doc_id, words(text)) for doc_id, text in rows]
    counts = [
        (doc_id, sum(contains_benchmark_item(doc, item) for item in items))
        for doc_id, doc in docs
    ]
    return [(doc_id, count > 0, count) for doc_id, count in counts]


def test_contamination_job_matches_brute_force(spark, tiny):
    expected = brute_force_contamination(
        load_document_rows(tiny), load(tiny, "benchmark")["text"].to_pylist()
    )
    assert any(row[1] for row in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, tiny).drop("n_matched", "overlaps"),
        expected,
    )


def test_detects_all_matches_within_substitution_tolerance(spark, shuffled):
    rng, rows = random.Random(1), []
    item_texts = [
        generate_text(n_words, n_words) for n_words in (5, 8, 9, 12, 15, 16, 17, 60)
    ]
    for doc_id in range(400):
        n_words = len((text := rng.choice(item_texts)).split())
        mutated_words = replace_words(
            text, rng.sample(range(n_words), rng.randint(0, n_words // 3))
        ).split()
        passage = " ".join(mutated_words[rng.choice([0, 0, 2]) :]).upper()
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id % 3, doc_id)}, {passage}! {generate_text(doc_id % 2, -doc_id)}",
            )
        )
    rows += make_edge_case_rows(item_texts[-1])
    item_texts += [None, "", item_texts[-1]]
    actual = decontamination.detect_contamination(
        documents(spark, rows), benchmark(spark, list(enumerate(item_texts)))
    )
    expected = brute_force_contamination(rows, item_texts)
    assert 100 < sum(row[1] for row in expected) < 300
    assert_same_rows(actual.drop("n_matched", "overlaps"), expected)


def test_locates_overlaps_and_drops_contaminated_documents(spark):
    item = generate_text(30, 1)
    docs = documents(
        spark,
        [
            (1, f"one two {replace_words(item, [9, 20])}"),
            (2, generate_text(50, 2)),
            (3, None),
        ],
    )
    items = benchmark(spark, [(None, item)])
    overlaps = decontamination.find_benchmark_overlaps(docs, items)
    assert_no_python_udfs(overlaps)
    assert_same_rows(overlaps.drop("doc"), [(None, 2, 32, 28)])
    assert_same_rows(
        decontamination.drop_contaminated(docs, items),
        docs.filter("doc_id > 1").collect(),
    )


def test_handles_empty_inputs(spark):
    actual = decontamination.detect_contamination(
        documents(spark, [(1, generate_text(20, 1))]), benchmark(spark, [])
    )
    assert_same_rows(actual, [(1, False, 0, 0, [])])
    assert decontamination.detect_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(9, 1))])
    ).isEmpty()


def test_rejects_lossy_seed_masks():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("111111",))
