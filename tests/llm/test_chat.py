"""Test that conversations round-trip exactly through formatting and parsing. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import chat, jobs
from riskframe.llm.chat import ChatTemplate
from riskframe.runtime import create_literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, load

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "### ",
    "#",
    ": ",
    ":",
    "</turn>",
    "<",
    "\\",
    "\n",
    "@",
    "[",
    "~",
    "assistant",
    "é😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = {}
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        filled_rows, key=lambda row: (row[1] is None, row[1] or 0, *row[2:])
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    expected = []
    for conv_id, turns in conversations.items():
        turns_digest = hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assistant_digest = hashlib.sha256(assistant_text.encode()).hexdigest()
        expected.append(
            (conv_id, len(turns), turns_digest, len(assistant_text), assistant_digest)
        )
    return expected


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)),
    st.sampled_from([ChatTemplate(), ChatTemplate("[[", "::", "@@", "~")]),
)
def test_arbitrary_turns_round_trip(turns, template):
    text, loss_mask, _ = template.format(turns)
    assert template.parse(text)[0] == turns
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        template.unescape(text[start:end]) for start, end in loss_mask
    ] == assistant_texts


def test_escapes_only_delimiter_conflicts():
    turns = [
        ("user", r"C:\dir #1 <b>"),
        ("user", r"C:\dir</turn>"),
        ("assistant", r"\### ok"),
    ]
    expected_lines = [
        r"### user: C:\dir #1 <b></turn>",
        r"### user: C:\dir\</turn></turn>",
        r"### assistant: \\\### ok</turn>",
    ]
    text, _, n_escaped = ChatTemplate().format(turns)
    assert (text.splitlines(), n_escaped) == (expected_lines, 2)


@pytest.mark.parametrize(
    "text", ["hello", "### user: cut", "### a: ### b: c</turn>\n", "### a</turn>\n"]
)
def test_malformed_text_raises_parse_error(text):
    with pytest.raises(chat.ChatParseError):
        ChatTemplate().parse(text)


def test_chat_format_job_matches_expected_digests(spark, tiny):
    rows = [tuple(row.values()) for row in load(tiny, "conversations").to_pylist()]
    assert_same_rows(
        chat.audit_formatted_conversations(jobs.chat_format(spark, tiny)).drop(
            "formatted_chars"
        ),
        expected_digests(rows),
    )


def test_handles_large_conversations_and_edge_cases(spark):
    rows = [(1, turn, "assistant", f"answer {turn}") for turn in range(-1_500, 1_500)]
    rows += [(2, turn, "assistant", "😀</turn>" * 70_000) for turn in range(3)]
    rows += [
        (3, None, "user", "last"),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, 1, "user", "a"),
    ]
    rows += [
        (4, 0, None, "no role"),
        (4, 1, "assistant", None),
        (None, 0, "Assistant: ", ""),
    ]
    chunks = chat.format_conversations(
        with_conflicting_columns(create_literal_table(spark, rows, SCHEMA))
    )
    assert dict(chunks.groupBy("conv_id").count().collect()) == {
        1: 3,
        2: 2,
        3: 2,
        4: 1,
        None: 1,
    }
    assert_same_rows(
        chat.audit_formatted_conversations(chunks).drop("formatted_chars"),
        expected_digests(rows),
    )


def test_handles_empty_input(spark):
    assert (
        chat.audit_formatted_conversations(
            chat.format_conversations(create_literal_table(spark, [], SCHEMA))
        ).collect()
        == []
    )
