"""Partition documents into size-bounded shards using extendible hashing.

A shard contains the documents whose hash starts with the bit prefix in its name. Only buckets over the
size limit are split on the next bit, so as a corpus grows, all other shards keep their names and documents.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskframe.llm.frames import materialize_for_join, materialize
from riskframe.operators.ordered import add_row_number
from riskframe.sources.outputs import Output, write_table

# Hashes and their prefixes are stored as integers with a leading sentinel 1 bit, which encodes their length.
HASH_BITS = 62
# A directory level has about 2 ** EXTRA_DEPTH_BITS slots per shard, so one level is almost always enough.
EXTRA_DEPTH_BITS = 3


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _build_directory_level(
    pending: DataFrame, prev_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``slot`` of ``depth`` bits to its shortest prefix that fits or cannot be split."""
    aggregates = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    hash_ranges = pending.withColumns({"low": col("hash"), "high": col("hash")})
    slots = materialize(
        hash_ranges.groupBy(_hash_prefix(depth).alias("slot")).agg(*aggregates)
    )
    prefixes = array(
        *(shiftright("slot", bits) for bits in range(depth - prev_depth + 1))
    )
    slot_prefixes = slots.withColumn("bucket", explode(prefixes))
    buckets = (
        slot_prefixes.groupBy("bucket")
        .agg(*aggregates)
        .withColumn("overflows", col("n_bytes") > max_bytes)
    )
    candidates = slot_prefixes.select("slot", "bucket").join(
        buckets.filter("not overflows or low = high"), "bucket"
    )
    return candidates.groupBy("slot").agg(
        F.min(struct("bucket", "overflows")).alias("entry")
    )


def build_shard_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory for ``hash, n_bytes`` rows: one ``slot`` to ``entry`` lookup table per depth.

    A slot that is still too large has no entry and is resolved at the next, deeper level. A single huge
    document therefore adds a few rows instead of doubling the whole directory.
    """
    levels = {}
    pending = materialize(sizes)
    prev_depth = 0
    while (
        total_bytes := pending.agg(F.sum("n_bytes")).first()[0]
    ) is not None or not levels:
        depth = min(
            HASH_BITS,
            prev_depth
            + math.ceil(math.log2(1 + (total_bytes or 0) / max_bytes))
            + EXTRA_DEPTH_BITS,
        )
        levels[depth] = materialize_for_join(
            _build_directory_level(pending, prev_depth, depth, max_bytes)
        )
        pending = pending.withColumn("slot", _hash_prefix(depth)).join(
            levels[depth], "slot", "left_anti"
        )
        prev_depth = depth
    return levels


def _compute_shard_assignments(docs: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS)
    rows = docs.select(
        struct("*").alias("row"),
        (doc_hash + 2**HASH_BITS).alias("hash"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )
    levels = build_shard_directory(rows.drop("row"), max_bytes)
    for depth, level in levels.items():
        rows = rows.withColumn("slot", _hash_prefix(depth)).join(
            level.toDF("slot", f"at_{depth}"), "slot", "left"
        )
    entry = coalesce(*(f"at_{depth}" for depth in levels))
    shard_name = overlay(F.bin(entry["bucket"]), lit("h"), 1)
    rows = rows.select(
        "row",
        "n_bytes",
        shard_name.alias("shard"),
        entry["overflows"].alias("overflows"),
    )
    if (
        reduce(lambda left, right: left.union(right), levels.values())
        .filter("entry.overflows")
        .isEmpty()
    ):
        return rows
    numbered = add_row_number(
        rows.filter("overflows"), ["shard"], [monotonically_increasing_id()], "copy"
    )
    overflow_index = expr(f"(copy - 1) div greatest(1, {max_bytes} div n_bytes)")
    overflow_rows = numbered.withColumn(
        "shard", concat_ws("-", "shard", overflow_index)
    ).drop("copy")
    return rows.filter("not overflows").unionByName(overflow_rows)


def assign_shards(docs: DataFrame, max_bytes: int, seed: int = 42) -> DataFrame:
    """Set the ``shard`` column so that each shard holds at most ``max_bytes`` bytes of text.

    A shard name is ``h`` followed by the prefix bits. The hash covers both id and text, so neither a large
    source nor duplicate texts skew a bucket. Rows with the same id and text cannot be split by hash; if
    they exceed the limit, they go to overflow shards ``<name>-0``, ``<name>-1`` and so on. A single text
    over the limit gets its own overflow shard. Null ids are hashed like any other, and null texts count
    as zero bytes.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    rows = _compute_shard_assignments(docs, max_bytes, seed)
    return rows.select(col("row").withField("shard", col("shard")).alias("row")).select(
        "row.*"
    )


def write_shards(
    docs: DataFrame, output: str | None, max_bytes: int, seed: int = 42
) -> DataFrame:
    """Write and commit the ``shards`` table with one Parquet file per shard, and return the written table."""
    sharded = assign_shards(docs, max_bytes, seed).repartition("shard")
    with Output(docs.sparkSession, output).commit() as commit_dir:
        return write_table(
            sharded.sortWithinPartitions("shard", "doc_id"),
            f"{commit_dir}/shards",
            ["shard"],
        )
