"""Test the ordinal regression toxicity model on held-out rows. The insults are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import jobs, ordinal, toxicity
from riskframe.runtime import create_literal_table
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

STEMS = ["", "fawx", "wazzb", "dyxaf"]


@pytest.mark.parametrize("share", [0, 0.05, 1])
def test_known_features_match_filtered_full_extraction(share):
    rng = random.Random(3)
    alphabet = [
        *(char.encode() for char in "aaaabbB1 _$\n\0'\u03a3\u0130\u0301\xa0\U00010400"),
        b"\xff",
    ]
    texts = [None, *(b"".join(rng.choices(alphabet, k=size)) for size in range(300))]
    feature_sets = [toxicity.features(text) for text in texts]
    known_features = {
        name for name in sorted(set().union(*feature_sets)) if rng.random() < share
    }
    actual = toxicity.extract_known_features(
        pa.array(texts, pa.binary()), known_features
    )
    assert list(actual) == [names & known_features for names in feature_sets]


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0, 1, 2.5])
    thresholds = np.array([0.5, 1.5, 3])
    features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = ordinal.SparseExamples(
        features.sum(axis=1), np.nonzero(features)[1], np.ones(len(features)), 3
    )
    fitted_params = np.concatenate(
        ordinal.fit_ordinal_regression(examples, grades, 0.2)
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.1)


def test_predicts_grades_for_unseen_inflections_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(30, n)} “{STEMS[n % 4]}{generate_text(1, -n)}”".upper())
        for n in range(800)
    ]
    labels = [(n, n % 4 if rng.random() > 0.03 else 0) for n in range(600)] + [
        (600, None),
        (None, 3),
    ]
    docs = documents(spark, rows + make_edge_case_rows("a dyxafish remark"))
    model = toxicity.train_severity_model(
        docs, create_literal_table(spark, labels * 2, "doc_id long, grade int")
    )
    assert model.grades == [0, 1, 2, 3] and model.thresholds == sorted(model.thresholds)
    scored = toxicity.severity(docs, model).collect()
    held_out = [row for row in scored if 600 <= (row.doc_id or 0) < 800]
    assert all(
        row.grade == round(row.expected_severity) == row.doc_id % 4 for row in held_out
    )
    assert all(row.toxic == (row.toxic_probability > 0.5) for row in scored)
    edge_case_grades = [
        (row.doc_id, row.grade)
        for row in scored
        if row.doc_id is None or row.doc_id > 9_000
    ]
    assert_same_rows(
        edge_case_grades,
        [
            (doc_id, 3 * ("dyxaf" in (text or "")))
            for doc_id, text in make_edge_case_rows("dyxaf")
        ],
    )
    clean_docs = docs.filter(
        f"not coalesce(lower(text) rlike '{'|'.join(STEMS[1:])}', false)"
    )
    assert_same_rows(toxicity.drop_toxic(docs, model), clean_docs.collect())


def test_held_out_accuracy_with_binary_labels(spark, small):
    docs = jobs.read_table(spark, small, "documents")
    labels = jobs.read_table(spark, small, "labels").selectExpr(
        "doc_id", "toxic as grade"
    )
    model = toxicity.train_severity_model(
        docs, labels.filter("doc_id % 5 > 0"), toxic_grades=3
    )
    assert model.grades == [0, 1, 2, 3]
    held_out = labels.filter("doc_id % 5 = 0").toDF("doc_id", "label")
    rows = toxicity.severity(docs, model).join(held_out, "doc_id").collect()
    assert {row.label for row in rows if row.toxic} == {1}
    assert np.mean([row.toxic == row.label for row in rows]) > 0.9


@pytest.mark.parametrize("graded", [[], [(1, 0)], [(1, 0), (2, 0), (3, 1)]])
def test_drops_no_documents_with_too_few_labels(spark, graded):
    docs = documents(spark, [(n, generate_text(5, n)) for n in range(5)])
    model = toxicity.train_severity_model(
        docs, create_literal_table(spark, graded, "doc_id long, grade int"), 3
    )
    assert toxicity.drop_toxic(docs, model).count() == 5
    assert toxicity.severity(documents(spark, []), model).collect() == []
