"""Text normalization for loan listings, shared by training and serving."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Patterns for whitespace, the date prefix the platform adds to each listing update, and HTML tags.
WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
PREFIX_PATTERN = rf"(?iU)(?:\b(?:borrower|\d+){WHITESPACE_PATTERN}+)?added on \d{{1,2}}/\d{{1,2}}/\d{{2,4}}{WHITESPACE_PATTERN}*[>.,:-]?"
HTML_TAG_PATTERN = r"</?[A-Za-z][^<>]*>"

_HTML_ENTITY_PATTERN = re.compile(
    r"&(?:#0*([0-9]{1,8})[0-9]*|#[xX]0*([0-9a-fA-F]{1,7})[0-9a-fA-F]*|\w+);?", re.ASCII
)


def _decode_entity_match(found: re.Match) -> str:
    """Decode one HTML entity match.

    Overlong numeric references are truncated, since their leading digits already exceed the Unicode range.
    """
    if not found.lastindex:
        return html.unescape(found[0])
    code_point = int(found[1]) if found[1] else int(found[2], 16)
    # Python drops references to control characters and noncharacters, which browsers keep.
    return html.unescape(f"&#{code_point};") or chr(code_point)


def _decode_entities(texts: pa.Array) -> pa.Array:
    decoded = [
        text and _HTML_ENTITY_PATTERN.sub(_decode_entity_match, text)
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, pa.string())


def normalize_text(raw_text: Column) -> Column:
    """Decode HTML entities, remove date prefixes and tags, collapse whitespace and convert to lowercase.

    Only values containing an ampersand are sent to the Python UDF. The UDF is marked nondeterministic
    so that a downstream filter does not make Spark evaluate the normalization twice.
    """
    decode_udf = arrow_udf(_decode_entities, "string").asNondeterministic()
    text = coalesce(decode_udf(when(raw_text.contains("&"), raw_text)), raw_text)
    for pattern in (PREFIX_PATTERN, HTML_TAG_PATTERN, rf"(?U){WHITESPACE_PATTERN}+"):
        text = regexp_replace(text, pattern, " ")
    return lower(trim(text))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"(?U)\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}+\z",
        "",
    )


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)
