"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and
``benchmark`` tables. Extra columns pass through every stage except the last, identical rows are kept
or dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from riskframe.llm import bpe
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.frames import materialize
from riskframe.llm.jobs import load_vocabulary, read_table, train_toxicity_model
from riskframe.llm.minhash import MinHash, drop_near_duplicates
from riskframe.llm.secret_scan import redact_secrets
from riskframe.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is treated as empty."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs, MinHash(words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. Rows with null text are unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``n_tokens`` and ``token_ids`` for each document. Null or empty text produces no tokens."""
    return bpe.encode(docs, load_vocabulary(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
