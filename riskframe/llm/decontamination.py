"""Detect benchmark passages in training documents, using spaced seeds to tolerate word substitutions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. A seed shared by
a document and a benchmark item defines a candidate alignment, which is then verified word by word.
Everything runs as Spark SQL.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.llm.arrays import bind_once, prefix_scan
from riskframe.llm.frames import (
    doc_join_key,
    materialize_for_join,
    materialize,
    join_doc_results,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and thresholds for overlap detection.

    An overlap is ``window`` consecutive words of an item, of which up to ``substitutions`` may differ.
    The masks must be lossless: for any placement of the substitutions, at least one seed avoids them
    all. An item shorter than the window must match over its full length, with proportionally fewer
    substitutions. Items under ``min_words`` words are too short to distinguish from ordinary prose
    and never match.
    """

    masks: Sequence[str] = ("111111", "11010111", "11100010011")
    window: int = 16
    substitutions: int = 3
    min_words: int = 8

    def __post_init__(self):
        if not (
            self._lossless(self.window, self.substitutions)
            and self._lossless(self.min_words, 0)
        ):
            raise ValueError("These masks would miss some overlaps.")

    @property
    def offsets(self) -> list[list[int]]:
        return [[i for i, bit in enumerate(mask) if bit == "1"] for mask in self.masks]

    def _lossless(self, length: int, substitutions: int) -> bool:
        seeds = [
            {start + i for i in offsets}
            for offsets in self.offsets
            for start in range(length - offsets[-1])
        ]
        placements = combinations(range(length), substitutions)
        return all(
            any(seed.isdisjoint(substituted) for seed in seeds)
            for substituted in placements
        )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in ``length`` words, where ``length <= window``."""
        candidate_counts = range(1, self.substitutions * length // self.window + 1)
        return sum(
            self._lossless(length, substitutions) for substitutions in candidate_counts
        )


DEFAULT_SPACED_SEEDS = SpacedSeeds()


def _hash_words(text_col: str) -> Column:
    words = regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("words")


def _explode_seeds(df: DataFrame, scheme: SpacedSeeds, position_col: str) -> DataFrame:
    """Explode ``words`` into one ``seed`` per mask and position; ``fits`` flags masks that are in bounds."""
    # posexplode_outer stops Spark from tokenizing every text a second time to filter out empty arrays.
    exploded = df.select("*", posexplode_outer("words").alias(position_col, "word"))
    pos, mask = col(position_col), col("mask")
    exploded = exploded.withColumn("mask", explode(lit(list(range(len(scheme.masks))))))
    *other_seeds, seed = (
        xxhash64(mask, *(get("words", pos + i) for i in offsets))
        for offsets in scheme.offsets
    )
    for mask_idx, other_seed in enumerate(other_seeds):
        seed = when(mask == mask_idx, other_seed).otherwise(seed)
    in_bounds = pos + get(
        lit([offsets[-1] for offsets in scheme.offsets]), mask
    ) < F.size("words")
    return exploded.withColumns({"seed": seed, "fits": in_bounds}).drop(
        "words", "word", "mask"
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = DEFAULT_SPACED_SEEDS
) -> DataFrame:
    """Return one row per verified alignment: ``doc, item_id, first_word, end_word, n_matched``.

    Words are lowercased runs of letters and digits, indexed from 0 within the document. Items with
    identical words are deduplicated, keeping the smallest id. The seed search shuffles no text, and
    only documents with a seed hit are tokenized a second time.
    """
    items = benchmark.select("item_id", _hash_words("text")).filter(
        F.size("words") >= scheme.min_words
    )
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = materialize(
        items.withColumns({"item": xxhash64("words"), "length": F.size("words")})
    )
    item_seeds = materialize_for_join(
        _explode_seeds(
            items.select("item", "length", "words"), scheme, "item_at"
        ).filter("fits")
    )
    texts = docs.select("doc_id", "text")
    hits = _explode_seeds(
        texts.select(doc_join_key(), _hash_words("text")), scheme, "doc_at"
    ).join(item_seeds, "seed")

    # An alignment spans the item's words from ``start`` to ``end``, covering every window that contains a hit.
    shift = (col("doc_at") - col("item_at")).alias("shift")
    alignments = hits.groupBy("doc", "item", "length", shift).agg(
        greatest(F.min("item_at") - scheme.window, lit(0)).alias("start"),
        least(F.max("item_at") + scheme.window, col("length")).alias("end"),
    )
    alignment_list = collect_list(struct("item", "shift", "start", "end")).alias(
        "found"
    )
    candidates = materialize_for_join(
        alignments.groupBy("doc").agg(alignment_list), 64 + 48 * F.size("found")
    )
    tokenized = (
        texts.select(doc_join_key(), "text")
        .join(candidates, "doc")
        .select("doc", "found", _hash_words("text"))
    )
    doc_positions = sequence(col("start") + col("shift"), col("end") + col("shift") - 1)
    excerpts = tokenized.select("doc", "words", inline("found")).withColumns(
        {
            "excerpt": transform(doc_positions, lambda pos: get("words", pos)),
            "n_words": F.size("words"),
        }
    )
    return _verify_alignments(
        excerpts.drop("words").join(items, "item"), scheme
    ).distinct()


def _verify_alignments(alignments: DataFrame, scheme: SpacedSeeds) -> DataFrame:
    width = least("length", lit(scheme.window))
    doc_offset = col("start") + col("shift")
    min_matches = get(
        lit([size - scheme.tolerance(size) for size in range(scheme.window + 1)]), width
    )
    expected = F.slice("words", col("start") + 1, F.size("excerpt"))
    match_flags = zip_with(
        "excerpt",
        expected,
        lambda doc_word, item_word: doc_word.eqNullSafe(item_word).cast("int"),
    )

    def find_overlap(prefix_sums: Column) -> Column:
        def count_matches(start: Column, end: Column) -> Column:
            return get(prefix_sums, end - 1) - coalesce(
                get(prefix_sums, start - 1), lit(0)
            )

        def build_span(window_ends: Column) -> Column:
            start = array_min(window_ends) - width
            end = array_max(window_ends)
            return struct(
                greatest(doc_offset + start, lit(0)).alias("first_word"),
                least(doc_offset + end, col("n_words")).alias("end_word"),
                count_matches(start, end).alias("n_matched"),
            )

        window_ends = sequence(width, F.size(prefix_sums))
        return bind_once(
            F.filter(
                window_ends, lambda end: count_matches(end - width, end) >= min_matches
            ),
            build_span,
        )

    overlap = bind_once(prefix_scan(match_flags, operator.add), find_overlap)
    return alignments.select("doc", "item_id", inline(array(overlap))).filter(
        "n_matched is not null"
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = DEFAULT_SPACED_SEEDS
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, n_matched, overlaps`` for each row of ``docs``.

    ``n_matched`` is the total number of matching words across all overlaps. Null and empty texts never
    match, in either input, and an empty benchmark flags nothing. Each row is evaluated on its own
    text, even if its id is null or duplicated.
    """
    overlap_list = sort_array(collect_list(struct("first_word", "end_word", "item_id")))
    by_doc = find_benchmark_overlaps(docs, benchmark, scheme).groupBy("doc")
    results = by_doc.agg(
        F.sum("n_matched").alias("n_matched"), overlap_list.alias("overlaps")
    )
    overlaps = coalesce("overlaps", array())
    return join_doc_results(
        docs, materialize_for_join(results, 64 + 40 * F.size("overlaps"))
    ).select(
        "doc.doc_id",
        (F.size(overlaps) > 0).alias("contaminated"),
        F.size(array_distinct(overlaps["item_id"])).cast("long").alias("n_items"),
        coalesce("n_matched", lit(0)).alias("n_matched"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeeds = DEFAULT_SPACED_SEEDS
) -> DataFrame:
    """Return the documents that ``detect_contamination`` does not flag."""
    contaminated_keys = materialize_for_join(
        find_benchmark_overlaps(docs, benchmark, scheme).select("doc").distinct()
    )
    return join_doc_results(docs, contaminated_keys, "left_anti").select("row.*")
