"""Tests for text curation against a plain Python reference. The malformed texts are synthetic."""

import csv
import gzip
import hashlib
import html
import math
import operator
import re
from collections import Counter, defaultdict
from functools import reduce

import pytest

from riskframe.plans.descriptions import curation, purpose_model
from riskframe.runtime import create_literal_table
from riskframe.sources.outputs import Output
from tests.support import append_rows, assert_same_rows, load

CASES = {
    "Borrower added on 1/2/13 &gt; One<br/>  55 ADDED ON 01/02/2013: Two": "one two",
    "co-borrower added on 1/2/13, x; myborrower added on 1/2/20134": "co- x; myborrower 4",
    "<1 year, a<b <i>c</I> &lt;p&gt;": "<1 year, a<b c",
    "&amp;amp; R&D &eacute &#150; &#x27;": "&amp; r&d é – '",
    "\x1cİ\u00a0ΟΔΟΣ\u2003É\x85\r\n\u200b": "i̇ οδος é \u200b",
    "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "a \ufffd",
    "x " * 50_000 + "END": "x " * 50_000 + "end",
    "a&#x1f;b&#11;c&#1;d &amp;#11; &notit;": "a b c\x01d &#11; ¬it;",
    "added on 12/31/99- paid; added on 1/2 stays": "paid; added on 1/2 stays",
    "Borrower added on 1/2/13 > <br>": None,
}


def group_loans_by_text(folder: str) -> dict[str, dict[int, str]]:
    """Map each cleaned text to the labels of its loans, keyed by loan id."""
    prefix_pattern = (
        r"(?i)(?:\b(?:borrower|\d+)\s+)?added on \d{1,2}/\d{1,2}/\d{2,4}\s*[>.,:-]?"
    )
    loans_by_text = defaultdict(dict)
    for loan in load(folder, "loan_descriptions").to_pylist():
        text = html.unescape(loan["description"] or "")
        for pattern in (prefix_pattern, r"</?[A-Za-z][^<>]*>"):
            text = re.sub(pattern, " ", text)
        if text.split() and loan["purpose"] is not None:
            loans_by_text[" ".join(text.lower().split())][loan["loan_id"]] = loan[
                "purpose"
            ].strip()
    return loans_by_text


def test_cleaning_handles_edge_cases(spark, tmp_path):
    loans = [
        {"loan_id": loan_id, "description": raw, "purpose": "\tCar\u00a0"}
        for loan_id, raw in enumerate(CASES)
    ]
    append_rows(tmp_path, "loan_descriptions", loans * 2)
    expected = [
        (loan_id, text, "Car") for loan_id, text in enumerate(CASES.values()) if text
    ]
    assert_same_rows(curation.clean_descriptions(spark, str(tmp_path)), expected)


def test_cleaning_and_label_conflicts_match_reference(spark, rough):
    texts = group_loans_by_text(rough)
    cleaned = [
        (loan_id, text, label)
        for text, loans in texts.items()
        for loan_id, label in loans.items()
    ]
    assert_same_rows(curation.clean_descriptions(spark, rough), cleaned)
    labels_by_text = {
        text: sorted(set(loans.values())) for text, loans in texts.items()
    }
    conflicts = [
        (text, len(texts[text]), len(labels), labels)
        for text, labels in labels_by_text.items()
        if len(labels) > 1
    ]
    assert conflicts
    assert_same_rows(curation.description_label_conflicts(spark, rough), conflicts)


def test_curation_and_audits_match_reference(spark, rough, output, at_scale):
    texts = {
        text: loans
        for text, loans in group_loans_by_text(rough).items()
        if len(set(loans.values())) == 1
    }
    raw_labels = {text: min(loans.values()) for text, loans in texts.items()}
    class_sizes = Counter(raw_labels.values())
    final_labels = {
        text: label if class_sizes[label] >= 40 else "other"
        for text, label in raw_labels.items()
    }

    first_run, second_run = (
        sorted(
            curation.curate_descriptions(
                spark, rough, min_class_size=40, output=output
            ).collect()
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row[:2] for row in first_run] == sorted(final_labels.items())
    n_holdout = math.ceil(3 * len(final_labels) / 10)
    split_sizes = {
        "train": len(final_labels) - n_holdout,
        "test": math.ceil(n_holdout / 2),
        "val": n_holdout // 2,
    }
    assert dict(Output(spark, output).read("split_sizes").collect()) == split_sizes

    expected_classes = []
    for label, size in Counter(final_labels.values()).items():
        class_texts = [text for text in final_labels if final_labels[text] == label]
        n_loans = sum(len(texts[text]) for text in class_texts)
        n_merged = sum(raw_labels[text] != label for text in class_texts)
        n_prefixes = sum(
            bool(re.search(r"added on \d\d?/\d\d?/\d\d", text)) for text in class_texts
        )
        n_markup = sum("<br" in text for text in class_texts)
        passed = n_prefixes + n_markup == 0
        expected_classes.append(
            (
                label,
                size,
                size / len(final_labels),
                n_loans,
                n_merged,
                n_prefixes,
                n_markup,
                passed,
            )
        )
    assert_same_rows(
        curation.description_curation_audit(spark, rough, min_class_size=40),
        expected_classes,
    )

    expected_splits = []
    for split, size in split_sizes.items():
        split_rows = [row for row in first_run if row.split == split]
        hashes = (
            int(hashlib.md5(row.clean_text.encode()).hexdigest()[:15], 16)
            for row in split_rows
        )
        expected_splits.append(
            (
                split,
                size,
                len({row.label for row in split_rows}),
                0,
                reduce(operator.xor, hashes),
            )
        )
    assert_same_rows(
        curation.description_split_audit(spark, rough, min_class_size=40),
        expected_splits,
    )


def test_split_audit_detects_leakage_between_splits(spark, tiny, output):
    rows = [
        ("a", "x", "train"),
        ("b", "x", "train"),
        ("a", "y", "test"),
        ("c", "x", "val"),
    ]
    with Output(spark, output).commit() as folder:
        texts_df = create_literal_table(
            spark, rows, "clean_text string, label string, split string"
        )
        texts_df.write.parquet(f"{folder}/texts", partitionBy="split")
    audit_df = curation.description_split_audit(spark, tiny, curated=output).select(
        "split", "n_shared"
    )
    assert dict(audit_df.collect()) == {"train": 1, "test": 1, "val": 0}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reduce_descriptions_preserves_text_and_reuses_output(
    spark, tmp_path, output, line_end
):
    valid_rows = [
        ('a "b", \\"c\\', "x"),
        ("one\r\ntwo\rthree\n", None),
        (" ", " y "),
        ("#é🙂", "z"),
        ('"', "z"),
    ]
    csv_path = tmp_path / "listing.csv.gz"
    with gzip.open(csv_path, "wt", encoding="utf-8", newline="") as stream:
        rows = [("desc", "purpose"), *valid_rows, ("", "x"), (None, "x")]
        csv.writer(stream, lineterminator=line_end).writerows(
            (index, *row) for index, row in enumerate(rows)
        )
    reduced_df = curation.reduce_descriptions(
        spark, str(csv_path), text_column="desc", output=output
    )
    assert_same_rows(reduced_df, valid_rows)
    assert_same_rows(
        curation.reduce_descriptions(spark, str(tmp_path / "gone"), output=output),
        valid_rows,
    )


def test_purpose_classifier_beats_majority_baseline_on_test_split(spark, small, output):
    rows = purpose_model.purpose_classifier(
        spark, small, min_class_size=60, output=output
    ).collect()
    test_rows = [row for row in rows if row.split == "test"]
    baseline_accuracy = Counter(row.label for row in test_rows).most_common(1)[0][
        1
    ] / len(test_rows)
    assert (
        sum(row.label == row.predicted_label for row in test_rows) / len(test_rows)
        > baseline_accuracy + 0.2
    )
    assert {row.predicted_label for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert sum(
        row.n for row in Output(spark, output).read("test_report").collect()
    ) == len(test_rows)
