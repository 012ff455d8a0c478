"""Score caching for identical applications: cache keys, hits and misses, and the score store."""

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, to_date, xxhash64

from riskframe.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from riskframe.models.catalogue import ModelCatalogue, ModelRouter
from riskframe.operators import expiry, validation
from riskframe.operators.expiry import ITEM_KEY_COLUMNS, TTL_SECONDS
from riskframe.operators.lookup import lookup_join
from riskframe.plans import job, stateful_job
from riskframe.plans.serving.requests import validated_requests
from riskframe.runtime import collect_bounded, materialize, make_scratch_path
from riskframe.sources import event_log, files
from riskframe.sources.outputs import (
    MergedTable,
    Output,
    parse_commit_number,
    write_table,
)
from riskframe.sources.tables import read_table

MAX_DAYS = 100_000

_CACHE_ENTRY_SCHEMA = """
    model_version bigint, cache_key string, at bigint, capture_id bigint, item_no int,
    probability double, decision boolean, threshold double, n_writes bigint"""


@job
def payload_cache_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items per cache key.

    Equivalent applications share one key per model version, regardless of payload formatting.
    """
    validated_df, inputs = validated_requests(spark, data_dir)
    return (
        validation.with_cache_key(validation.accepted_items(validated_df), inputs)
        .groupBy(
            "cache_key",
            "model_version",
            validation.given_fields(inputs).alias("n_fields"),
        )
        .agg(
            F.min(struct("at", *ITEM_KEY_COLUMNS)).alias("earliest"),
            count("*").alias("n_items"),
        )
        .selectExpr(
            "earliest.capture_id as first_capture_id",
            "earliest.item_no as first_item_no",
            "model_version",
            "n_items",
            "n_fields",
            "cache_key",
        )
    )


class _ServingContext:
    """The request log, together with the input contract and model router used to score it."""

    def __init__(self, catalogue: ModelCatalogue):
        requests_df = read_table(catalogue.spark, catalogue.data_dir, "score_requests")
        self.router = ModelRouter(
            catalogue, catalogue.folded(), catalogue.trained(requests_df)
        )
        self.requests = self.router.with_served(requests_df)
        self.inputs = catalogue.inputs

    def items(self, requests_df: DataFrame) -> DataFrame:
        """Return the items of valid, servable requests with their cache keys."""
        validated_df = validation.validate_once(
            requests_df.filter("served").drop("served"), self.inputs
        )
        return validation.with_cache_key(
            validation.accepted_items(validated_df), self.inputs
        )


@job
def score_cache_reuse(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: int = TTL_SECONDS,
    registry: str | None = None,
    contract: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score requests through a cache, labelling each item 'HIT', 'MISS' or 'BYPASS'.

    Only misses and bypasses are scored; a hit reuses the score of the miss that created its cache entry.
    ``registry`` adds the model versions saved by training, and ``contract`` selects an adopted input contract.
    """
    context = _ServingContext(ModelCatalogue(spark, data_dir, registry, contract))
    items_df = materialize(context.items(context.requests))
    cacheable_df = items_df.filter("cache_up").select(
        "cache_key", "at", "received_at", *ITEM_KEY_COLUMNS
    )
    cache_lookups_df = expiry.add_cache_entry(cacheable_df, ttl_seconds).selectExpr(
        *ITEM_KEY_COLUMNS,
        "received_at",
        "if(opener = struct(at, capture_id, item_no), 'MISS', 'HIT') as cache_status",
        "opener.capture_id as source_capture_id",
        "opener.item_no as source_item_no",
    )
    bypassed_df = items_df.filter("not cache_up").selectExpr(
        *ITEM_KEY_COLUMNS, "received_at", "'BYPASS'", *ITEM_KEY_COLUMNS
    )
    cache_status_df = materialize(cache_lookups_df.union(bypassed_df))

    source_keys = ["source_capture_id", "source_item_no"]
    uncached_df = items_df.join(
        cache_status_df.filter("cache_status != 'HIT'"), ITEM_KEY_COLUMNS, "left_semi"
    )
    scores_df = context.router.score(uncached_df, ITEM_KEY_COLUMNS)
    served_df = lookup_join(
        cache_status_df,
        scores_df.withColumnsRenamed(dict(zip(ITEM_KEY_COLUMNS, source_keys))),
        source_keys,
        ITEM_KEY_COLUMNS,
    )
    with Output(spark, output).commit() as commit_dir:
        served_df = write_table(served_df, f"{commit_dir}/scores")
        event_log.write_predictions(served_df, f"{commit_dir}/events")
    return served_df.select(
        *ITEM_KEY_COLUMNS, "cache_status", "source_capture_id", "probability"
    )


def _get_latest_entries(rows: DataFrame) -> DataFrame:
    entry = struct("at", *ITEM_KEY_COLUMNS, "probability", "decision", "threshold")
    latest_df = rows.groupBy("model_version", "cache_key").agg(
        F.max(entry).alias("entry"), F.sum("n_writes").alias("n_writes")
    )
    return latest_df.select("*", "entry.*").select(*rows.columns)


def _compute_daily_upserts(
    context: _ServingContext,
    items_df: DataFrame,
    unexpired_df: DataFrame,
    ttl_seconds: int,
) -> DataFrame:
    """Return the cache entries to upsert for one day's items, given the entries unexpired at its start."""
    arrival_cols = ["cache_key", "at", *ITEM_KEY_COLUMNS]
    existing_df = unexpired_df.select(*arrival_cols)
    misses_df = expiry.find_cache_misses(
        items_df.select(*arrival_cols).unionByName(existing_df), ttl_seconds
    )
    latest_misses_df = (
        misses_df.join(existing_df, ["cache_key", "at"], "left_anti")
        .groupBy("cache_key")
        .agg(
            max_by(struct(*ITEM_KEY_COLUMNS), "at").alias("item"),
            count("*").alias("n_writes"),
        )
        .select("item.*", "n_writes")
    )
    return context.router.score(
        items_df.join(latest_misses_df, ITEM_KEY_COLUMNS), [*arrival_cols, "n_writes"]
    )


def _list_daily_commits(commit_store: Output) -> list[tuple[str, list]]:
    """Return the directory and daily state of each commit in the store's current lineage, oldest first."""
    history = []
    commit_number = max(commit_store.commits, default=None)
    while commit_number is not None:
        commit_dir = commit_store.commits[commit_number]
        metadata = files.read_json(commit_store.spark, f"{commit_dir}/day.json")
        history.append((commit_dir, metadata["state"]))
        commit_number = metadata["builds_on"]
    return history[::-1]


@stateful_job
def score_store_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: int = TTL_SECONDS,
    until: date = date.max,
    registry: str | None = None,
    contract: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert scored requests into the score store one day at a time, and return the store.

    Each day is one commit, which records a count and a checksum of that day's requests. A rerun
    resumes from the first new or changed day, so requests and the model versions they reference may
    arrive arbitrarily late. ``until`` is the last day to merge. ``registry`` adds the model versions
    saved by training, and ``contract`` selects an adopted input contract.
    """
    context = _ServingContext(ModelCatalogue(spark, data_dir, registry, contract))
    commit_store = Output(spark, output)
    received_date = to_date("received_at")
    checksum = F.sum(xxhash64("capture_id", "served").cast("decimal(38)")).cast(
        "string"
    )
    last_arrival = F.max(to_micros("received_at"))
    daily_summary_df = context.requests.groupBy(received_date).agg(
        last_arrival, count("*"), checksum
    )
    summaries = sorted(collect_bounded(daily_summary_df, MAX_DAYS, "days of requests"))
    daily_states = {
        day: [day.isoformat(), *fingerprint, ttl_seconds]
        for day, _, *fingerprint in summaries
    }

    commit_state_pairs = zip(_list_daily_commits(commit_store), daily_states.values())
    valid_commits = [
        commit_dir
        for (commit_dir, _), _ in takewhile(
            lambda pair: pair[0][1] == pair[1], commit_state_pairs
        )
    ]
    score_store = MergedTable(
        commit_store, "store", _CACHE_ENTRY_SCHEMA, _get_latest_entries, valid_commits
    )
    pending_days = [
        day for day in list(daily_states)[len(valid_commits) :] if day <= until
    ]
    if pending_days:
        # Parse the log once and partition it by day, so that each iteration scans only its own partition.
        pending_df = context.requests.filter(
            col("cache_up") & received_date.between(pending_days[0], pending_days[-1])
        )
        items_df = context.items(pending_df).withColumn("day", received_date)
        items_df = write_table(items_df, make_scratch_path(spark, "items"), ["day"])
        for day in pending_days:
            day_start_micros = (day - date(1970, 1, 1)).days * 24 * MICROS_PER_HOUR
            # An entry is only replaced after it expires, so changes within the TTL are the unexpired entries.
            unexpired_df = score_store.unmerged().filter(
                col("at") > day_start_micros - ttl_seconds * MICROS_PER_SECOND
            )
            upserts_df = _compute_daily_upserts(
                context, items_df.filter(col("day") == day), unexpired_df, ttl_seconds
            )
            metadata = {
                "state": daily_states[day],
                "builds_on": (
                    parse_commit_number(valid_commits[-1]) if valid_commits else None
                ),
            }
            with commit_store.commit() as commit_dir:
                score_store.upsert(commit_dir, upserts_df)
                files.write_json(spark, f"{commit_dir}/day.json", metadata)
            valid_commits.append(commit_dir)

    age_micros = max((summary[1] for summary in summaries), default=0) - col("at")
    return score_store.read().select(
        *ITEM_KEY_COLUMNS,
        "model_version",
        from_micros(col("at")).alias("stored_at"),
        "probability",
        "decision",
        "threshold",
        "n_writes",
        (age_micros < ttl_seconds * MICROS_PER_SECOND).alias("is_live"),
    )
