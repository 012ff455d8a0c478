"""Scan documents for credentials using a trigram inverted index. Everything runs as Spark SQL.

Each rule's regex is converted to a Boolean trigram query, and the regex itself runs only on documents
whose postings satisfy that query. A rule with no required trigrams runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskframe.llm.arrays import bind_once, prefix_scan
from riskframe.llm.frames import doc_join_key, materialize_for_join, join_doc_results
from riskframe.llm.trigram_query import (
    TrigramQuery,
    build_trigram_query,
    get_query_trigrams,
)

SEGMENT_BYTES = 8_192


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost non-overlapping matches whose ``group`` has at least ``min_length`` characters.

    The pattern must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def query(self) -> TrigramQuery:
        return build_trigram_query(self.pattern)


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``trigram, doc`` postings from the lowercased bytes, optionally restricted to ``trigrams``.

    A full index can be stored and reused for any rule added later.
    """
    segments = docs.select(doc_join_key(), lower("text").cast("binary").alias("bytes"))
    for size, step in ((SEGMENT_BYTES + 2, SEGMENT_BYTES), (3, 1)):
        starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)), lit(step))
        exploded = segments.withColumn("start", explode(starts))
        segments = exploded.select(
            "doc", substring("bytes", col("start"), size).alias("bytes")
        )
    trigram = col("bytes")
    predicate = (
        length(trigram) == 3
        if trigrams is None
        else trigram.cast("string").isin(sorted(trigrams))
    )
    return segments.filter(predicate).select(trigram.alias("trigram"), "doc").distinct()


def find_candidate_docs(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``doc, rules``: each candidate document and the indices of the rules whose trigram query it satisfies."""

    def contains_all(trigrams: frozenset[str]) -> Column:
        return reduce(
            operator.and_,
            (array_contains("held", trigram) for trigram in sorted(trigrams)),
        )

    def matches_query(query: TrigramQuery) -> Column:
        clauses = (
            reduce(operator.or_, map(contains_all, sorted(clause, key=sorted)))
            for clause in query
        )
        return reduce(operator.and_, clauses, lit(bool(query)))

    trigram = col("trigram").cast("string")
    postings = index.filter(trigram.isin(sorted(_get_rule_trigrams(rules))))
    doc_trigrams = postings.groupBy("doc").agg(collect_set(trigram).alias("held"))
    matched_rules = array(
        *(
            when(matches_query(rule.query), rule_id)
            for rule_id, rule in enumerate(rules)
        )
    )
    return doc_trigrams.select(
        "doc", array_compact(matched_rules).alias("rules")
    ).filter(F.size("rules") > 0)


def _get_rule_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return set().union(*(get_query_trigrams(rule.query) for rule in rules))


def _find_rule_spans(text: Column, rule_id: int, rule: SecretRule) -> Column:
    """Return the spans matched by one rule, with offsets derived from cumulative gap and match lengths."""
    pattern = lit(rule.pattern)
    kind = lit(rule.kind).alias("kind")
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_span(segment: Column, end: Column) -> Column:
        start = (end - length(segment["match"])).alias("start")
        span = struct(start, lit(rule_id).alias("rule"), end.alias("end"), kind)
        return when(length(segment["value"]) >= rule.min_length, span)

    def build_spans(segments: Column) -> Column:
        lengths = transform(
            segments, lambda segment: length(segment["gap"]) + length(segment["match"])
        )
        return array_compact(
            zip_with(segments, prefix_scan(lengths, operator.add), build_span)
        )

    return bind_once(segments, build_spans)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    index = (
        build_trigram_index(docs, _get_rule_trigrams(rules)) if index is None else index
    )
    text, rule_spans = col("row.text"), []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            coalesce(array_contains("rules", rule_id), lit(False))
            if rule.query
            else lit(True)
        )
        has_match = is_candidate & text.rlike(rule.pattern)
        rule_spans.append(
            when(has_match, _find_rule_spans(text, rule_id, rule)).otherwise(array())
        )
    rows = join_doc_results(
        docs, materialize_for_join(find_candidate_docs(index, rules), 96)
    )
    return rows.select("row", sort_array(concat(*rule_spans)).alias("secrets"))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``start, rule, end, kind`` spans, for each input row.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start and then by rule;
    spans from different rules may overlap. A null or empty text has no spans, and each row's result
    depends only on its own text, regardless of its id. ``index`` may be the stored output of
    ``build_trigram_index`` for the same documents.
    """
    return _scan_documents(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``mask``. Overlapping or adjacent secrets are merged into one replacement."""
    text = col("row.text")
    gap_starts = concat(array(lit(0)), prefix_scan(col("secrets.end"), greatest))
    gap_ends = concat(col("secrets.start"), array(length(text)))

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            at_boundary = (start == 0) | (4 * end == length(utf32_text))
            # Prepend a byte-order mark (BOM) so that a leading U+FEFF in the slice is not consumed as one.
            with_bom = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            )
            return when((end > start) | at_boundary, decode(with_bom, "UTF-32"))

        return zip_with(gap_starts, gap_ends, extract_gap)

    # A fixed-width encoding avoids scanning from the start of the text for each substring.
    redacted = array_join(bind_once(encode(text, "UTF-32"), extract_gaps), mask)
    row = col("row").withField(
        "text", when(F.size("secrets") > 0, redacted).otherwise(text)
    )
    return _scan_documents(docs, rules, index).select(row.alias("row")).select("row.*")
