"""Streaming jobs that score and deduplicate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from riskframe.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from riskframe.models.catalogue import ModelCatalogue
from riskframe.operators import expiry, validation
from riskframe.operators.expiry import ITEM_KEY_COLUMNS, TTL_SECONDS
from riskframe.operators.lookup import lookup_join
from riskframe.plans import stateful_job
from riskframe.plans.serving.requests import INVALID, SCORED, answer
from riskframe.runtime import materialize
from riskframe.sources.contract import read_contract
from riskframe.sources.outputs import (
    MergedTable,
    Output,
    TimeIndexedLog,
    keep_latest_by_key,
)
from riskframe.sources.tables import stream_table
from riskframe.streaming import runner

_ARRIVAL_SCHEMA = (
    "cache_key string, at bigint, capture_id bigint, item_no int, model_version bigint"
)
_ADMISSION_SCHEMA = f"{_ARRIVAL_SCHEMA}, n_suppressed bigint, batch_no bigint"


def _run_request_stream(
    data_dir: str,
    store: Output,
    handler: runner.BatchHandler,
    late_limit: str | None,
    every: str | None,
) -> None:
    requests_df = stream_table(store.spark, data_dir, "score_requests")
    deduplicator = runner.Deduplicator(
        "capture_id", to_micros("received_at"), late_limit
    )
    runner.run(requests_df, store, deduplicator.before(handler, store), every)


@stateful_job
def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    contract: str | None = None,
    threshold: float | None = None,
    output: str | None = None,
    late_limit: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score requests as they arrive and return a per-request summary of the output.

    Each batch appends to ``scores``, ``quarantine`` and ``events`` in one commit. Model bundles are
    reloaded and validated for each batch, so a new version is served without a restart. The
    options are the same as for ``score_requests_batch``.
    """
    catalogue = ModelCatalogue(spark, data_dir, registry, contract, threshold)
    store = Output(spark, output)

    def score_batch(batch_df: DataFrame, batch_no: int, folder: str) -> None:
        answer(validation.validate(batch_df, catalogue.inputs), catalogue, folder)

    _run_request_stream(data_dir, store, score_batch, late_limit, every)
    scores_df = store.read_appended(
        "scores", "capture_id long, probability double, decision boolean"
    )
    quarantine_df = store.read_appended(
        "quarantine", "capture_id long, status_code int"
    )
    return (
        scores_df.withColumn("status_code", lit(SCORED))
        .unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy("capture_id", "status_code")
        .agg(
            expr("int(count(probability)) as n_scored"),
            expr("int(count_if(decision)) as n_flagged"),
            expr("max(probability) as max_probability"),
            expr(f"int(count_if(status_code = {INVALID})) as n_errors"),
        )
    )


def _compute_admissions(arrivals_df: DataFrame, ttl_seconds: int) -> DataFrame:
    return (
        expiry.add_cache_entry(arrivals_df, ttl_seconds)
        .groupBy(
            "cache_key",
            "opener.at",
            "opener.capture_id",
            "opener.item_no",
            "model_version",
        )
        .agg((count("*") - 1).alias("n_suppressed"))
    )


def _compute_admission_changes(
    new_df: DataFrame, history_df: DataFrame, admitted_df: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Return the admissions changed by the arrivals in ``new_df``. A null ``n_suppressed`` is a tombstone.

    For each cache key, history before the admission active at its earliest new arrival is
    unaffected, so only arrivals from that admission onwards are replayed.
    """
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    earliest_arrivals_df = new_df.groupBy("cache_key").agg(F.min("at").alias("start"))
    affected_df = lookup_join(admitted_df, earliest_arrivals_df, ["cache_key"], ["at"])
    affected_df = materialize(
        affected_df.filter(f"at > start - {ttl_micros}").select(*new_df.columns)
    )
    replay_starts_df = (
        new_df.unionByName(affected_df)
        .groupBy("cache_key")
        .agg(F.min("at").alias("start"))
    )
    replay_df = lookup_join(
        history_df, replay_starts_df, ["cache_key"], ITEM_KEY_COLUMNS
    ).filter("at >= start")
    recomputed_df = materialize(
        _compute_admissions(new_df.unionByName(replay_df.drop("start")), ttl_seconds)
    )
    return recomputed_df.unionByName(
        affected_df.join(recomputed_df, ITEM_KEY_COLUMNS, "left_anti"),
        allowMissingColumns=True,
    )


@stateful_job
def stream_score_once_per_ttl(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_seconds: int = TTL_SECONDS,
    output: str | None = None,
    late_limit: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Admit each application for scoring at most once per TTL and model version.

    Items are ordered by ``received_at``, so a late-arriving item can replace an existing admission.
    """
    inputs = read_contract(spark, data_dir).inputs
    store = Output(spark, output)
    arrival_log = TimeIndexedLog(store, "arrivals", _ARRIVAL_SCHEMA)
    admissions_table = MergedTable(
        store,
        "admitted",
        _ADMISSION_SCHEMA,
        keep_latest_by_key("at", *ITEM_KEY_COLUMNS),
    )

    def read_admissions() -> DataFrame:
        return admissions_table.read().filter("n_suppressed is not null")

    def upsert_admissions(batch_df: DataFrame, batch_no: int, folder: str) -> None:
        items_df = validation.accepted_items(validation.validate(batch_df, inputs))
        keyed_df = validation.with_cache_key(items_df, inputs).select(
            "cache_key", "at", *ITEM_KEY_COLUMNS, "model_version"
        )
        new_df, min_time, _ = arrival_log.append(folder, keyed_df)
        if store.commits and not new_df.isEmpty():
            lookback_start = min_time - ttl_seconds * MICROS_PER_SECOND
            changes_df = _compute_admission_changes(
                new_df,
                arrival_log.between(lookback_start),
                read_admissions().filter(col("at") >= lookback_start),
                ttl_seconds,
            )
        else:
            changes_df = _compute_admissions(new_df, ttl_seconds)
        admissions_table.upsert(
            folder, changes_df.withColumn("batch_no", lit(batch_no).cast("long"))
        )

    _run_request_stream(data_dir, store, upsert_admissions, late_limit, every)
    received_at = from_micros(col("at")).alias("received_at")
    return read_admissions().select(
        *ITEM_KEY_COLUMNS, "model_version", received_at, "n_suppressed"
    )
