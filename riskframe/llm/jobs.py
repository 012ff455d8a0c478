"""Jobs that run the corpus operators on the tables in a directory. Each job takes ``(spark, data_dir)``."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
)

from riskframe.llm import bpe, chat, secret_scan
from riskframe.llm.decontamination import detect_contamination
from riskframe.llm.embedding_dedup import find_near_duplicate_vectors
from riskframe.llm.language_id import identify_languages, train_language_id_model
from riskframe.llm.minhash import MinHash, find_near_duplicates
from riskframe.llm.sharding import write_shards
from riskframe.llm.suffix_dedup import remove_duplicate_substrings
from riskframe.llm.toxicity import SeverityModel, severity, train_severity_model
from riskframe.sources import files

RANK_FILE = "byte_bpe_50k.tiktoken"

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a CLI job, exposing its keyword arguments as options."""
    JOBS[function.__name__] = function
    return function


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return files.read_parquet(spark, [f"{data_dir}/{table_name}.parquet"])


def load_vocabulary(spark: SparkSession, ranks: str | None = None) -> bpe.Vocabulary:
    """Load a vocabulary from a rank file, defaulting to ``RANK_FILE`` in the local ``$TOKENIZER_DIR``."""
    ranks = ranks or f"file://{Path(os.environ['TOKENIZER_DIR'], RANK_FILE).absolute()}"
    return bpe.Vocabulary.load(spark, ranks)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model (clean, mild, strong, severe) from the binary ``labels.toxic`` column."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return train_severity_model(
        read_table(spark, data_dir, "documents"), labels, toxic_grades=3
    )


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing for some word substitutions."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


@job
def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model trained on the labelled documents."""
    return severity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )


@job
def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark, ranks)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


@job
def minhash_dedup(spark: SparkSession, data_dir: str, words: int = 4) -> DataFrame:
    """Cluster documents whose shingles of ``words`` words have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(words=words)
    )


@job
def hash_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write the documents to shards of at most ``max_bytes`` of text and return their shard assignments."""
    sharded_docs = write_shards(
        read_table(spark, data_dir, "documents"), output, max_bytes
    )
    depth = F.length(substring_index("shard", "-", 1)) - 1
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_docs.select(
        "doc_id", "shard", depth.alias("depth"), n_bytes.alias("n_bytes")
    )


@job
def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Summarize, per document, the removal of substrings of ``length`` or more bytes seen in earlier documents."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


@job
def embedding_dedup(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least ``threshold``."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


@job
def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_id_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


@job
def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text with a loss mask over the assistant's messages."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))
