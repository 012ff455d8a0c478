"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import base64
import hashlib
import os
import random
import sys
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from riskframe.llm import bpe, jobs, pre_tokens
from riskframe.llm.rank_queue import RankQueue
from riskframe.runtime import create_literal_table
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_document_rows,
)
from tests.support import assert_same_rows


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    encoding = build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return jobs.load_vocabulary(spark)


def test_round_trip_job_matches_tiktoken(spark, tiny, expected_ids):
    expected = []
    for doc_id, text in load_document_rows(tiny):
        ids = np.array(expected_ids(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert_same_rows(jobs.bpe_round_trip(spark, tiny), expected)


def test_edge_case_texts_round_trip(spark, vocabulary, expected_ids):
    rows = make_edge_case_rows(
        "It's <|endoftext|>  we'LL\r\n\n 12345 漢字 e\u0301 \x00\x1c\x85\xa0\u2028 end  "
    )
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.decoded, row.token_ids)
            for row in decoded
            if row.n_tokens == len(row.token_ids)
        ],
        [(doc_id, (text or "").encode(), expected_ids(text)) for doc_id, text in rows],
    )


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    """Each probe byte merges with any following byte in the same pre-token, so the ids reveal every boundary."""
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = [
        *byte_tokens,
        *(probe + byte for probe in (b"a", b"1", b"!") for byte in byte_tokens),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    chars = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in batch)
        for batch in batched(chars, 2**14)
    ]
    vocab = bpe.Vocabulary(ranks)
    reference = build_tiktoken_encoding(ranks)
    encoded = (vocab.encode(pa.array([text], pa.binary())).values for text in texts)
    assert all(
        np.array_equal(ids, reference.encode_ordinary(text))
        for ids, text in zip(encoded, texts)
    )


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(pre_tokens, "LONG_TEXT", 100)
    texts = [
        "a" * 20_001,
        " " * 5_000 + "x",
        "=-" * 4_000,
        generate_text(4_000, 1).replace(" ", ""),
    ]
    assert vocabulary.encode(pa.array(texts, pa.binary())).to_pylist() == list(
        map(expected_ids, texts)
    )
    large_input = pa.array([b"ab" * 1_000_000])
    assert vocabulary.decode(vocabulary.encode(large_input)).equals(large_input)


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_when_merge_creates_lower_rank_pair(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(16)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = ["".join(rng.choices("aab", k=size)) for size in range(60)]
    actual = bpe.Vocabulary(ranks).encode(pa.array(texts, pa.binary()))
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4_096, 63, 64])
    queue.push(ranks, np.arange(6))
    popped = [
        (rank, positions.tolist())
        for rank, positions in (queue.pop() for _ in range(5))
    ]
    assert popped == [(0, [2]), (63, [4]), (64, [1, 5]), (4_096, [3]), (299_999, [0])]
    assert not queue


def test_handles_unknown_ids_and_empty_input(spark, vocabulary):
    rows = [(1, None), (2, [64, 10**6]), (3, [-1]), (4, [None]), (5, []), (6, [64])]
    decoded = bpe.decode(
        create_literal_table(spark, rows, "doc_id long, token_ids array<int>"),
        vocabulary,
    )
    assert [row.decoded for row in decoded.orderBy("doc_id").collect()] == [
        None
    ] * 4 + [b"", b"a"]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
