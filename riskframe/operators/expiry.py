"""Simulate a time-to-live (TTL) cache over a log of cache lookups.

A lookup is a miss, and creates an entry, unless an entry for its ``cache_key`` was created less than
one TTL earlier. Each miss therefore depends on the previous one. Keys with a bounded number of distinct
timestamps are scanned sequentially. Hot keys are resolved by pointer doubling, with a number of joins
logarithmic in their miss count, so no task ever holds all rows of a hot key.

Lookups have the columns ``cache_key``, ``at`` (a time in microseconds), ``capture_id`` and ``item_no``.
"""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct

from riskframe.functions.times import MICROS_PER_SECOND
from riskframe.operators.asof import asof_join
from riskframe.operators.lookup import lookup_join
from riskframe.runtime import materialize, ship_package

TTL_SECONDS = 300
WALK_LIMIT = 100_000
ITEM_KEY_COLUMNS = ["capture_id", "item_no"]


def find_cache_misses(lookups: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Return the lookups that miss the cache, breaking timestamp ties by the lowest item key."""
    if ttl_seconds <= 0:
        raise ValueError(f"The time to live must be positive, not {ttl_seconds}.")
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    deduplicated_df = materialize(
        lookups.groupBy("cache_key", "at").agg(
            F.min(struct(*ITEM_KEY_COLUMNS)).alias("item")
        )
    )
    hot_keys_df = (
        deduplicated_df.groupBy("cache_key").count().filter(col("count") > WALK_LIMIT)
    )
    if hot_keys_df.isEmpty():
        misses_df = _find_misses_sequentially(deduplicated_df, ttl_micros)
    else:
        flagged_df = lookup_join(
            deduplicated_df, hot_keys_df, ["cache_key"], ["at"], "left"
        )
        cold_df, hot_df = (
            flagged_df.filter(f"count is {null_check}").drop("count")
            for null_check in ("null", "not null")
        )
        misses_df = _find_misses_sequentially(cold_df, ttl_micros).unionByName(
            _find_misses_by_doubling(materialize(hot_df), ttl_micros)
        )
    return misses_df.select("cache_key", "at", "item.*")


def _find_miss_indices(timestamps: list[int], ttl_micros: int) -> list[int]:
    indices = [0]
    while (
        next_index := bisect_left(
            timestamps, timestamps[indices[-1]] + ttl_micros, indices[-1]
        )
    ) < len(timestamps):
        indices.append(next_index)
    return indices


def _find_misses_sequentially(lookups: DataFrame, ttl_micros: int) -> DataFrame:
    @arrow_udf("array<int>")
    def find_miss_indices_udf(timestamp_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _find_miss_indices(timestamps.as_py(), ttl_micros)
                for timestamps in timestamp_lists
            ],
            pa.list_(pa.int32()),
        )

    ship_package(lookups.sparkSession)
    return (
        lookups.groupBy("cache_key")
        .agg(expr("sort_array(collect_list(struct(at, item))) as moments"))
        .withColumn("places", find_miss_indices_udf("moments.at"))
        .selectExpr("cache_key", "inline(transform(places, place -> moments[place]))")
    )


def _find_misses_by_doubling(lookups: DataFrame, ttl_micros: int) -> DataFrame:
    """Find cache misses by pointer doubling.

    After k iterations, ``misses_df`` holds each key's first 2^k misses and each pointer in
    ``pointers_df`` advances by 2^k misses.
    """
    key_columns = ["cache_key", "at"]
    expiries_df = lookups.selectExpr(
        "cache_key", "at as origin", f"at + {ttl_micros} as at"
    )
    pointers_df = materialize(
        asof_join(
            expiries_df,
            lookups.select(*key_columns),
            ["cache_key"],
            col("at"),
            lit(0),
            True,
        )
        .filter("match is not null")
        .selectExpr("cache_key", "origin as at", "match.at as landing")
    )
    misses_df = lookups.groupBy("cache_key").agg(F.min("at").alias("at"))
    while not pointers_df.isEmpty():
        new_misses_df = pointers_df.join(
            misses_df, key_columns, "left_semi"
        ).selectExpr("cache_key", "landing as at")
        misses_df = materialize(misses_df.unionByName(new_misses_df))
        next_pointers_df = pointers_df.selectExpr(
            "cache_key", "at as landing", "landing as beyond"
        )
        doubled_df = lookup_join(
            pointers_df, next_pointers_df, ["cache_key", "landing"], ["at"]
        )
        pointers_df = materialize(
            doubled_df.selectExpr(*key_columns, "beyond as landing")
        )
    return lookups.join(misses_df, key_columns, "left_semi")


def add_cache_entry(lookups: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Add ``opener``: the ``at``, ``capture_id`` and ``item_no`` of the miss that created each lookup's entry.

    An entry spans at most two TTL-sized time buckets, and a bucket overlaps at most two entries per
    key, so this can be an equi-join. ``lookups`` is read more than once.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    bucket_sql = f"(at - pmod(at, {ttl_micros}))"
    entries_df = find_cache_misses(lookups, ttl_seconds).selectExpr(
        "cache_key",
        f"explode(array({bucket_sql}, {bucket_sql} + {ttl_micros})) as period",
        "struct(at, capture_id, item_no) as opener",
    )
    bucketed_df = lookups.withColumn("period", expr(bucket_sql))
    joined_df = lookup_join(
        bucketed_df, entries_df, ["cache_key", "period"], ITEM_KEY_COLUMNS
    )
    return joined_df.filter(f"at >= opener.at and at < opener.at + {ttl_micros}").drop(
        "period"
    )
