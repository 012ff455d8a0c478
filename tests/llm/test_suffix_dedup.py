"""Test induced sorting against a naive suffix sort, and substring deduplication against a lookup of all windows."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import induced_sort, jobs, spill, suffix_dedup
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows: list, min_length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, results = {}, []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + min_length]] < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(max_examples=60, deadline=None, database=None)
@given(
    symbols=st.integers(1, 9).flatmap(
        lambda max_symbol: st.lists(st.integers(1, max_symbol), min_size=1, max_size=60)
    ),
    repeats=st.integers(1, 4),
    block=st.sampled_from([2, 7, 1_000]),
    depth=st.sampled_from([1, 4, 50]),
)
def test_builds_suffix_array_with_minimal_memory(symbols, repeats, block, depth):
    text = symbols * repeats + [0]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(induced_sort, "BLOCK", block)
        patch.setattr(spill, "QUEUE_BYTES", 64)
        patch.setattr(spill, "ARRAY_BYTES", 8)
        suffixes, lcps = induced_sort.build_suffix_array(
            np.array(text, np.uint16), 10, depth
        )
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcps = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(expected_order, expected_order[1:])
    ]
    assert (suffixes.tolist(), lcps.tolist()) == (
        expected_order,
        [0, *(min(depth, lcp) for lcp in expected_lcps)],
    )


def test_marks_duplicates_when_suffix_runs_span_multiple_blocks(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SCAN_BYTES", 1)
    doc_ids = np.random.default_rng(1).permutation(40)
    text = np.append(np.tile([4, 3, 2, 1], 40), 0)
    doc_id_by_position = np.append(np.repeat(doc_ids, 4), 0)
    assert (
        suffix_dedup._mark_duplicate_windows(text, doc_id_by_position, 3)[
            :-1:4
        ].tolist()
        == (doc_ids > 0).tolist()
    )


def test_suffix_array_dedup_job_matches_brute_force(spark, tiny):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_dedup(
            load_document_rows(tiny), 50
        )
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, tiny), expected)


def test_handles_duplicate_span_boundaries_and_edge_cases(spark):
    ascii_text = generate_text(60, 1, "ghijklm")
    long_text = generate_text(9_000, 2)
    rows = [
        (-5, ascii_text),
        (1, f"1{ascii_text[:49]}1"),
        (2, f"2{ascii_text[:50]}2"),
        (3, ascii_text[100:150] + ascii_text[:50]),
        (4, "x" * 30),
        (5, "x" * 30),
        (6, "x" * 3_000),
        (7, "x" * 51 + "ab" * 900),
        (8, "ba" * 25),
        (9, long_text),
        (10, replace_words(long_text, [4_000])),
        *make_edge_case_rows(generate_text(40, 3)),
    ]
    assert_same_rows(
        suffix_dedup.remove_duplicate_substrings(documents(spark, rows)),
        brute_force_dedup(rows, 50),
    )


def test_repartitions_oversized_cells(spark, shuffled, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CELL_BYTES", 60)
    base = generate_text(30, 4)
    rows = [(100 - i, replace_words(base, [i % 30], i % 45)) for i in range(100)]
    assert_same_rows(
        suffix_dedup.remove_duplicate_substrings(documents(spark, rows), 20),
        brute_force_dedup(rows, 20),
    )


def test_handles_empty_input(spark):
    assert (
        suffix_dedup.remove_duplicate_substrings(documents(spark, [])).collect() == []
    )
