"""Test hash sharding against a reference that recursively splits buckets one hash bit at a time."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, octet_length, xxhash64

from riskframe.llm import jobs, sharding
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def split(rows: list[tuple], max_bytes: int, prefix: str = "") -> list[tuple]:
    if sum(size for *_, size in rows) <= max_bytes:
        return [(doc_id, f"h{prefix}", len(prefix), size) for doc_id, _, size in rows]
    child_prefixes = [prefix + bit for bit in "01"]
    return [
        row
        for child in child_prefixes
        for row in split([r for r in rows if r[1].startswith(child)], max_bytes, child)
    ]


def test_splits_only_oversized_buckets(spark, tiny, output):
    hash_bits = lpad(F.bin(xxhash64(lit(42), "doc_id", "text")), 64, "0")
    rows = (
        jobs.read_table(spark, tiny, "documents")
        .select("doc_id", hash_bits, octet_length("text"))
        .collect()
    )
    expected = split(rows, 20_000)
    assert len({row[2] for row in expected}) > 2
    assert_same_rows(
        jobs.hash_shards(spark, tiny, output=output, max_bytes=20_000), expected
    )
    assert len(list(Path(output).rglob("*.parquet"))) == len(
        {row[1] for row in expected}
    )


def test_duplicate_rows_and_oversized_texts_use_overflow_shards(
    spark, shuffled, output
):
    rows = (
        [(1, "x" * 100)] * 95
        + [(doc_id, "same text") for doc_id in range(300)]
        + make_edge_case_rows(generate_text(9, 1))
    )
    docs = documents(spark, rows)
    sharded_df = sharding.write_shards(docs.withColumn("shard", lit(0)), output, 1_000)
    assert_same_rows(sharded_df.drop("shard"), docs.collect())
    shard_bytes, row_counts = Counter(), Counter()
    for row in sharded_df.collect():
        shard_bytes[row.shard] += len((row.text or "").encode())
        row_counts[row.shard] += 1
    assert [
        row_counts[shard] for shard, size in shard_bytes.items() if size > 1_000
    ] == [1]
    assert sum("-" in shard for shard in shard_bytes) == 11


def test_handles_empty_input(spark, output):
    assert sharding.write_shards(documents(spark, []), output, 1_000).collect() == []
