"""Test the pipeline end to end with one injected case per stage. Insults and credentials are synthetic."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

import corpus_pipeline
from riskframe.cli import build_parser
from riskframe.llm import bpe, jobs
from riskframe.runtime import create_literal_table
from tests.llm.support import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, with_executor_loss


def write_corpus(spark, folder, rows: list, labels: list, benchmark_items: list) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_literal_table(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_literal_table(
            spark, benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_applies_every_stage_despite_executor_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(spark, DataFrameWriter.parquet)
    )
    benchmark_text = generate_text(30, 1_000)
    clean_rows = [(n, generate_text(80, n)) for n in range(100)] + make_edge_case_rows(
        generate_text(20, 1_001)
    )
    toxic_rows = [(n, f"{generate_text(40, n)} wazzbag") for n in range(100, 130)]
    injected_rows = [
        (200, replace_words(clean_rows[7][1], [40])),
        (201, f"{generate_text(50, 201)} {replace_words(benchmark_text, [5, 15, 25])}"),
        (202, "use token=made-up-value-1 here"),
    ]
    labels = [(n, int(n >= 100)) for n in range(125)]
    folder = write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + injected_rows,
        labels,
        [(1, benchmark_text)],
    )
    decoded = bpe.decode(
        corpus_pipeline.run(spark, folder), jobs.load_vocabulary(spark)
    )
    expected = [
        (doc_id, (text or "").encode()) for doc_id, text in clean_rows if doc_id != 9006
    ]
    assert_same_rows(
        decoded.select("doc_id", "decoded"), [*expected, (202, b"use [REDACTED] here")]
    )

    docs = jobs.read_table(spark, folder, "documents")
    redacted = corpus_pipeline.redact(spark, docs, folder)
    assert (redacted.dtypes, redacted.filter("doc_id = 202").first().n_chars) == (
        docs.dtypes,
        19,
    )


def test_handles_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_cli_exposes_jobs():
    args = build_parser(jobs.JOBS).parse_args(
        ["hash_shards", "/data", "--max-bytes", "9"]
    )
    assert (args.function, args.max_bytes) == (jobs.hash_shards, 9)
