"""Test the trigram-indexed scan against running every regex on every text. All credentials are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import jobs, secret_scan
from riskframe.llm.secret_scan import FORMAT_RULES, RULES, SecretRule
from riskframe.llm.trigram_query import build_trigram_query
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
    *((rule.kind, rule.pattern, 0, 1) for rule in FORMAT_RULES),
]
FRAGMENTS = [
    *(
        "PassWord",
        "api_key",
        "APIKEY",
        "token",
        "to\u212aen",
        "\u017fecret",
        "AKIA",
        "akia",
        "ghp_",
        "xoxb-",
    ),
    *(
        "=",
        "=",
        " : ",
        "'",
        " ",
        "\n",
        "😀",
        "İ",
        "\ufeff",
        "deadbeef",
        "0123456789ab",
        "MADEUPKEY000001",
    ),
]


def find_secret_spans(text: str | None) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def reference_redact(text: str | None) -> str | None:
    masked_chars = list(text or "")
    for start, _, end, _ in find_secret_spans(text):
        masked_chars[start:end] = "\0" * (end - start)
    return text and re.sub("\0+", "[REDACTED]", "".join(masked_chars))


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(1)
    random_rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 40)))
        for doc_id in range(600)
    ]
    pem = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    special_cases = [
        pem,
        "token=a=token = long_but_overlapping",
        "😀 0123456789abcdef " * 3_000,
    ]
    special_cases += [
        "-" * (secret_scan.SEGMENT_BYTES - offset) + "AKIAMADEUPKEY000001"
        for offset in range(5)
    ]
    return [
        *random_rows,
        *enumerate(special_cases, 600),
        *make_edge_case_rows("secret: 'made-up-value'"),
    ]


def test_spans_and_redaction_match_reference(spark, rows, shuffled):
    docs = documents(spark, rows)
    actual = secret_scan.find_secrets(docs)
    assert_no_python_udfs(actual)
    expected = [(doc_id, tuple(find_secret_spans(text))) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, tuple(map(tuple, row.secrets))) for row in actual.collect()],
        expected,
    )
    expected_redacted = documents(
        spark, [(doc_id, reference_redact(text)) for doc_id, text in rows]
    )
    assert_same_rows(secret_scan.redact_secrets(docs), expected_redacted.collect())


def test_secret_spans_job_matches_reference(spark, small):
    expected = []
    for doc_id, text in load_document_rows(small):
        spans = find_secret_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(jobs.secret_spans(spark, small), expected)


def test_full_index_supports_new_rules(spark):
    docs = documents(
        spark, [(1, "pin-1234"), (2, "in- pin"), (3, "pi"), (4, "spin 1234")]
    )
    index = secret_scan.build_trigram_index(docs)
    rules = [SecretRule("pin", r"pin-\d+")]
    assert_no_python_udfs(index)
    assert_same_rows(
        secret_scan.find_candidate_docs(index, rules).select("doc.doc_id"), [(1,), (2,)]
    )
    indexed_matches = secret_scan.find_secrets(docs, rules, index).filter(
        "size(secrets) > 0"
    )
    assert_same_rows(indexed_matches, [(1, [(0, 0, 8, "pin")])])
    unindexed_matches = secret_scan.find_secrets(
        docs, [SecretRule("digits", r"\d{4}")]
    ).filter("size(secrets) > 0")
    assert_same_rows(unindexed_matches.select("doc_id"), [(1,), (4,)])


def test_builds_trigram_queries_from_patterns():
    assert build_trigram_query("AKIA[A-Z]+") == [{frozenset({"aki", "kia"})}]
    assert build_trigram_query("(one|two).*six") == [
        {frozenset({"one"}), frozenset({"two"})},
        {frozenset({"six"})},
    ]
    assert (
        build_trigram_query("key|id")
        == build_trigram_query("(key)?x")
        == build_trigram_query("[^k]ey")
        == []
    )
    assert [rule.kind for rule in RULES if not rule.query] == ["hex"]


@settings(max_examples=200, deadline=None, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(data):
    patterns = [rule.pattern for rule in RULES[:-1]] + [
        "a(bc)+d",
        "x(abc)*y{2,}z",
        "(ab.c|def+)gh",
        "a{5}bc",
    ]
    pattern = data.draw(st.sampled_from(patterns))
    text = data.draw(
        st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True)
    ).lower()
    for clause in build_trigram_query(pattern):
        assert any(
            all(trigram in text for trigram in alternative) for alternative in clause
        )


def test_handles_empty_input(spark):
    assert secret_scan.redact_secrets(documents(spark, [])).collect() == []
