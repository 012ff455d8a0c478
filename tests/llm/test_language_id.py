"""Test the byte-level CNN's gradients against finite differences, and its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from riskframe.llm import byte_cnn, jobs
from riskframe.llm.language_id import identify_languages, train_language_id_model
from riskframe.runtime import create_literal_table
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, load

GREEK_LETTERS = "αβγδεζηθ"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = byte_cnn.ByteCNN(3, seed=1)
    vars(network).update(
        {name: values.astype(float) for name, values in vars(network).items()}
    )
    windows = rng.integers(257, size=(6, 20))
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(network.predict(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        loss_before = compute_loss()
        param += 1e-7 * gradient
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_held_out_accuracy_without_label_leakage(spark, small, tmp_path):
    true_labels = dict(
        zip(*load(small, "documents").select(["doc_id", "lang"]).to_pydict().values())
    )
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "leaked").otherwise(
        col("lang")
    )
    docs = jobs.read_table(spark, small, "documents").withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.language_id(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert all(0 <= row.score <= 1 and row.lang_pred != "leaked" for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.95
    )


def test_predicts_from_full_text_and_handles_edge_cases(spark):
    examples = [("lat", generate_text(30, n)) for n in range(60)] + [
        ("gre", generate_text(30, n, GREEK_LETTERS)) for n in range(9)
    ]
    examples += [(None, "unlabelled"), ("none", None), ("digits", "123")]
    model = train_language_id_model(
        create_literal_table(spark, examples, "lang string, text string"), steps=60
    )
    assert model.languages == ["gre", "lat"]
    rows = [
        (1, generate_text(100, 1) + generate_text(2_000, 1, GREEK_LETTERS)),
        (2, "12 € 😀"),
        *make_edge_case_rows(generate_text(8, 2, GREEK_LETTERS)),
    ]
    expected_langs = [
        "gre",
        "und",
        "und",
        "und",
        "und",
        "lat",
        "gre",
        "gre",
        "gre",
        "lat",
        "gre",
        "und",
    ]
    actual = identify_languages(documents(spark, rows), model).withColumn(
        "score", col("score") > 0.5
    )
    assert_same_rows(
        actual,
        [
            (doc_id, lang, lang != "und")
            for (doc_id, _), lang in zip(rows, expected_langs)
        ],
    )


@pytest.mark.parametrize(
    "examples, answer",
    [([], ("und", 0.0)), ([("a", "1")], ("und", 0.0)), ([("a", "text")], ("a", 1.0))],
)
def test_handles_too_few_languages_and_empty_input(spark, examples, answer):
    model = train_language_id_model(
        create_literal_table(spark, examples, "lang string, text string")
    )
    assert_same_rows(
        identify_languages(documents(spark, [(1, "word")]), model), [(1, *answer)]
    )
    assert identify_languages(documents(spark, []), model).collect() == []
