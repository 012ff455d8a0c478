"""Streaming monitors over the service's event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    try_divide,
    window,
    xxhash64,
)

from riskframe.functions.times import to_micros
from riskframe.functions.values import finite_or_null
from riskframe.operators.events import (
    REQUEST_JOIN_KEYS,
    REQUEST_MATCH_TOLERANCE_MICROS,
    select_events_by_name,
    failed,
    join_matching_request,
)
from riskframe.operators.lookup import lookup_join
from riskframe.plans import stateful_job
from riskframe.sources.outputs import (
    MergedTable,
    Output,
    TimeIndexedLog,
    keep_latest_by_key,
)
from riskframe.sources.tables import stream_table
from riskframe.streaming import runner

# The KLL sketch is exact up to this many durations; beyond that its rank error is about 0.15%.
SKETCH_SIZE = 2_000

_TRACE_SCHEMA = """
    event_id bigint, request_id string, probability double, request_event_id bigint,
    url_path string, status_code bigint, duration_ms double, batch_no bigint"""


def _stream_events(
    spark: SparkSession, data_dir: str, condition: str, *columns: str
) -> DataFrame:
    events_df = stream_table(spark, data_dir, "service_events").filter(condition)
    return events_df.select("event_id", "event_time", *columns)


def _create_event_deduplicator(late_limit: str | None) -> runner.Deduplicator:
    return runner.Deduplicator("event_id", to_micros("event_time"), late_limit)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_request_windows(requests: DataFrame) -> DataFrame:
    window_start = window("event_time", "5 minutes")["start"]
    return requests.groupBy(window_start.alias("window_start"), "url_path").agg(
        count("*").alias("n_requests"),
        count_if(failed()).alias("n_failed"),
        kll_sketch_agg_double(finite_or_null("duration_ms"), SKETCH_SIZE).alias(
            "durations"
        ),
    )


def _merge_request_windows(parts: DataFrame) -> DataFrame:
    duration_sketch = kll_merge_agg_double("durations", SKETCH_SIZE).alias("durations")
    return parts.groupBy("window_start", "url_path").agg(
        *_sum_columns("n_requests", "n_failed"), duration_sketch
    )


def _aggregate_hourly_predictions(predictions: DataFrame) -> DataFrame:
    is_inconsistent = col("decision") != (
        finite_or_null("probability") >= finite_or_null("threshold")
    )
    return predictions.groupBy(
        window("event_time", "1 hour")["start"].alias("hour_start")
    ).agg(
        count("*").alias("n_predictions"),
        count_if("decision").alias("n_flagged"),
        count_if(col("cache_status") == "HIT").alias("n_hits"),
        count_if(is_inconsistent).alias("n_inconsistent"),
        count(finite_or_null("probability")).alias("n_finite"),
        F.sum(finite_or_null("probability")).alias("total_probability"),
    )


def _merge_hourly_predictions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour_start").agg(
        *_sum_columns(*parts.drop("hour_start").columns)
    )


@stateful_job
def stream_request_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    late_limit: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate request counts, failures and p95 latency per endpoint and five-minute window."""
    request_filter = "event_name = 'request' and url_path is not null"
    requests_df = _stream_events(
        spark, data_dir, request_filter, "url_path", "status_code", "duration_ms"
    )
    windows_df = runner.run_incremental_aggregation(
        requests_df,
        _create_event_deduplicator(late_limit),
        _aggregate_request_windows,
        _merge_request_windows,
        Output(spark, output),
        "windows",
        every,
    )
    p95_sql = "if(kll_sketch_get_n_double(durations) > 0, kll_sketch_get_quantile_double(durations, 0.95d), null)"
    return windows_df.selectExpr(
        "* except (durations)",
        "n_failed / n_requests as fail_ratio",
        f"{p95_sql} p95_ms",
    )


@stateful_job
def stream_decision_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    late_limit: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate hourly prediction metrics.

    Reports the mean probability and counts of predictions, flagged predictions, cache hits and
    decisions that are inconsistent with their threshold.
    """
    columns = ["probability", "decision", "threshold", "cache_status"]
    predictions_df = _stream_events(
        spark, data_dir, "event_name = 'prediction'", *columns
    )
    hourly_df = runner.run_incremental_aggregation(
        predictions_df,
        _create_event_deduplicator(late_limit),
        _aggregate_hourly_predictions,
        _merge_hourly_predictions,
        Output(spark, output),
        "hours",
        every,
    )
    mean_probability = try_divide("total_probability", "n_finite").alias(
        "mean_probability"
    )
    return hourly_df.select(
        "hour_start",
        "n_predictions",
        "n_flagged",
        "n_hits",
        mean_probability,
        "n_inconsistent",
    )


@stateful_job
def stream_prediction_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each prediction to its originating request, updating matches as late requests arrive.

    A stream-stream join would produce every pairing for a frequently reused request ID and could
    not retract a match. Instead, each batch is appended to an event log, and matches are recomputed
    for the join keys in that batch within its event-time range.
    """
    request_columns = ["url_path", "status_code", "duration_ms"]
    events_df = (
        stream_table(spark, data_dir, "service_events")
        .filter("event_name in ('request', 'prediction')")
        .select(
            "event_id",
            "event_name",
            "event_time",
            *REQUEST_JOIN_KEYS,
            "probability",
            *request_columns,
        )
        .withColumns(
            {"at": to_micros("event_time"), "call": xxhash64(*REQUEST_JOIN_KEYS)}
        )
    )
    store = Output(spark, output)
    event_log = TimeIndexedLog(store, "events", events_df.schema)
    trace_table = MergedTable(
        store, "trace", _TRACE_SCHEMA, keep_latest_by_key("event_id")
    )

    def upsert_matches(batch_df: DataFrame, batch_no: int, folder: str) -> None:
        candidates_df, min_time, max_time = event_log.append(folder, batch_df)
        to_match_df = candidates_df
        if store.commits:
            history_df = event_log.between(
                min_time - REQUEST_MATCH_TOLERANCE_MICROS,
                max_time + REQUEST_MATCH_TOLERANCE_MICROS,
            )
            affected_keys_df = candidates_df.select("call").distinct()
            candidates_df = candidates_df.unionByName(
                lookup_join(history_df, affected_keys_df, ["call"], ["event_id"])
            )
            # Skip predictions after this batch's time range: they cannot match a new request, and
            # their own request may fall outside the range read from the log.
            to_match_df = candidates_df.filter(col("at") <= max_time)
        joined_df = join_matching_request(
            select_events_by_name(
                to_match_df, "prediction", *REQUEST_JOIN_KEYS, "probability"
            ),
            select_events_by_name(
                candidates_df, "request", *REQUEST_JOIN_KEYS, *request_columns
            ),
        )
        changes_df = joined_df.selectExpr(
            "event_id",
            "request_id",
            "probability",
            "request.event_id as request_event_id",
            *(f"request.{name}" for name in request_columns),
            f"{batch_no}L as batch_no",
        )
        trace_table.upsert(folder, changes_df)

    runner.run(events_df, store, upsert_matches, every)
    return trace_table.read().drop("batch_no")
