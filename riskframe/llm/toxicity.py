"""Toxicity severity scoring using ordinal regression on word and word-stem features."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, expr, lit, log

from riskframe.functions.values import uniform
from riskframe.llm.batches import iter_slices_by_bytes
from riskframe.llm.frames import materialize
from riskframe.llm.ordinal import (
    SparseExamples,
    exceedance_probability,
    fit_ordinal_regression,
)
from riskframe.runtime import ship_package, spread

STEM_LENGTHS = range(3, 8)
# A candidate feature must be at least this many times as frequent in toxic examples as in clean ones.
MIN_LIFT = 3
# A strong L2 penalty spreads the weight, so every predictive feature adds to an example's toxicity score.
GRADING_RIDGE = 10.0
COUNT_BATCH_BYTES = 4 * 2**20

_WORD_PATTERN = re.compile(r"[^\W_]+")


def features(text: bytes | None) -> set[str]:
    """Return a text's distinct lowercase words, suffixed with ``$``, and their stems (proper prefixes)."""
    unique_tokens = b" ".join(set((text or b"").split()))
    words = set(_WORD_PATTERN.findall(unique_tokens.decode(errors="replace").lower()))
    feature_names = {word + "$" for word in words}
    for length in STEM_LENGTHS:
        feature_names.update([word[:length] for word in words if len(word) > length])
    return feature_names


def extract_known_features(
    texts: pa.Array, vocabulary: Collection[str]
) -> Iterator[set[str]]:
    """Yield each text's ``features`` that are in ``vocabulary``, in one pass without generating the rest."""
    known_features = set(vocabulary)
    automaton = ahocorasick.Automaton()
    for term in {name.removesuffix("$") for name in known_features}:
        automaton.add_word(term, term)
    automaton.make_automaton()
    for value in texts:
        text = f" {(value.as_py() or b'').decode(errors='replace').lower()} "
        matches = automaton.iter(text) if known_features else ()
        yield known_features.intersection(
            term if text[end_index + 1].isalnum() else term + "$"
            for end_index, term in matches
            if not text[end_index - len(term)].isalnum()
        )


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with shared feature weights and a threshold between adjacent ascending ``grades``.

    Weights are non-negative, so padding a toxic text with benign words cannot lower its score.
    """

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]

    def predict(self, texts: pa.Array) -> pa.Array:
        feature_sets = extract_known_features(texts, self.weights)
        scores = np.array(
            [math.fsum(map(self.weights.get, names)) for names in feature_sets]
        )
        exceedance_probs = exceedance_probability(
            scores[:, None], np.array([-np.inf, *self.thresholds, np.inf])
        )
        grade_probs = -np.diff(exceedance_probs)
        grades = np.array(self.grades)
        median = grades[(exceedance_probs[:, 1:] > 0.5).sum(axis=1)]
        columns = (
            median,
            (grade_probs * grades).sum(axis=1),
            exceedance_probs[:, (grades <= 0).sum()].copy(),
        )
        return pa.StructArray.from_arrays(
            columns, ["grade", "expected_severity", "toxic_probability"]
        )

    def verdict(self, text_col: str) -> Column:
        return_type = (
            "struct<grade: long, expected_severity: double, toxic_probability: double>"
        )
        return arrow_udf(lambda texts: self.predict(texts), return_type)(
            col(text_col).cast("binary")
        )


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    toxic_grades: int | None = None,
    max_examples: int = 40_000,
    max_features: int = 4_096,
    lasso: float = 0.1,
    ridge: float = 0.05,
) -> SeverityModel:
    """Fit a model to ``labels`` (``doc_id, grade``), where 0 is clean and higher grades are more severe.

    At most ``max_examples`` labelled ids are sampled by hash. Spark counts their features and selects
    the ``max_features`` most significantly associated with toxicity; only these are used in the fit. For
    binary labels, ``toxic_grades`` splits the toxic examples into that many quantile-based grades using
    their scores from an initial fit.

    Null ids, grades and texts are dropped, the highest grade per id is used, and examples are
    deduplicated. With no examples, the model classifies every text as clean.
    """
    ship_package(docs.sparkSession)
    valid_labels = labels.select("doc_id", col("grade").cast("long")).dropna()
    sample_key = uniform("doc_id")
    valid_labels = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", col("text").cast("binary"))
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
    )
    sample = materialize(texts.select("text", "grade").distinct())
    vocabulary = _select_features(sample, max_features)
    examples, targets = _build_examples(sample, vocabulary)
    if toxic_grades and 0 < np.count_nonzero(is_toxic := targets > 0) < len(targets):
        scores = examples.scores(
            fit_ordinal_regression(
                examples, is_toxic.astype(int), lasso, GRADING_RIDGE
            )[0]
        )
        quantiles = np.arange(1, toxic_grades) / toxic_grades
        bin_edges = np.quantile(
            np.repeat(scores[is_toxic], examples.counts[is_toxic]), quantiles
        )
        targets = np.where(is_toxic, 1 + np.searchsorted(bin_edges, scores), 0)
    grades, grade_indices = np.unique(targets, return_inverse=True)
    weights, thresholds = fit_ordinal_regression(examples, grade_indices, lasso, ridge)
    nonzero_weights = {
        name: weight for name, weight in zip(vocabulary, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, thresholds.tolist(), grades.tolist() or [0])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices_by_bytes(batch["text"], COUNT_BATCH_BYTES):
            counters = Counter(), Counter()
            for text, grade in zip(*batch[chunk].to_pydict().values()):
                counters[grade > 0].update(features(text))
            for is_toxic, counter in zip((False, True), counters):
                names = pa.array(counter.keys(), pa.string())
                counts = pa.array(counter.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "feature": names,
                        "toxic": pa.repeat(is_toxic, len(names)),
                        "n": counts,
                    }
                )


def _select_features(sample: DataFrame, limit: int) -> list[str]:
    """Select the features significantly overrepresented in toxic examples, by a likelihood-ratio test."""
    n_toxic, n_clean = sample.selectExpr(
        "count_if(grade > 0)", "count_if(grade <= 0)"
    ).first()
    if not (n_toxic and n_clean):
        return []
    partial_counts = sample.mapInArrow(
        _count_features, "feature string, toxic boolean, n long"
    )
    counts = partial_counts.groupBy("feature").agg(
        expr("sum(if(toxic, n, 0)) as bad"), expr("sum(if(toxic, 0, n)) as good")
    )
    toxic_count = col("bad")
    clean_count = col("good")
    n_total = n_toxic + n_clean
    log_likelihood_ratio = sum(
        coalesce(
            observed
            * log(observed / (toxic_count + clean_count) * n_total / class_size),
            lit(0.0),
        )
        for observed, class_size in ((toxic_count, n_toxic), (clean_count, n_clean))
    )
    # Correct for multiple testing: larger samples have more features that could look significant by chance.
    is_significant = (toxic_count / n_toxic >= MIN_LIFT * clean_count / n_clean) & (
        log_likelihood_ratio >= math.log(50 * n_total)
    )
    top_features = (
        counts.filter(is_significant)
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(limit)
    )
    return [row.feature for row in top_features.collect()]


def _build_examples(
    sample: DataFrame, vocabulary: list[str]
) -> tuple[SparseExamples, np.ndarray]:
    feature_to_index = {name: index for index, name in enumerate(vocabulary)}

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        rows = (
            sorted(map(feature_to_index.get, names))
            for names in extract_known_features(texts, feature_to_index)
        )
        return pa.array(rows, pa.list_(pa.int32()))

    example_counts = (
        sample.select(encode("text").alias("held"), "grade")
        .groupBy("held", "grade")
        .count()
    )
    feature_indices, grades, counts = (
        example_counts.orderBy("held", "grade").toArrow().columns
    )
    lengths = pc.list_value_length(feature_indices).to_numpy()
    columns = pc.list_flatten(feature_indices).to_numpy()
    return (
        SparseExamples(lengths, columns, counts.to_numpy(), len(vocabulary)),
        grades.to_numpy(),
    )


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id, grade, expected_severity, toxic_probability, toxic`` for each row of ``docs``.

    ``grade`` is the median of the predicted grade distribution, and a document is toxic if it is above 0.
    The full text is scored, and null text is treated as empty. Ids do not affect the score.
    """
    ship_package(docs.sparkSession)
    scored = spread(docs.select("doc_id", "text")).select(
        "doc_id", model.verdict("text").alias("verdict")
    )
    return scored.select(
        "doc_id", "verdict.*", (col("verdict.grade") > 0).alias("toxic")
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the documents that ``severity`` classifies as toxic."""
    ship_package(docs.sparkSession)
    return docs.filter(model.verdict("text")["grade"] <= 0)
