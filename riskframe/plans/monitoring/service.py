"""Latency, load and model usage reports for the scoring service, computed on deduplicated events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
    try_divide,
    when,
)

from riskframe.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_to_interval,
    from_micros,
    to_micros,
)
from riskframe.functions.values import finite_or_null
from riskframe.operators.asof import asof_join
from riskframe.operators.events import (
    REQUEST_JOIN_KEYS,
    LoadLimits,
    select_events_by_name,
    failed,
    join_matching_request,
)
from riskframe.operators.quantiles import (
    MEDIAN,
    cumulative_distribution,
    order_statistic,
    quantile,
)
from riskframe.plans import job
from riskframe.sources import event_log
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

UNKNOWN_VERSION = -1


def _read_events(
    spark: SparkSession, data_dir: str, event_name: str, *columns: str
) -> DataFrame:
    return select_events_by_name(
        read_table(spark, data_dir, "service_events"), event_name, *columns
    )


@job
def event_log_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the events as JSON Lines, then read them back and return them."""
    events_df = read_table(spark, data_dir, "service_events").drop(
        "collected_at", "instance_name"
    )
    with Output(spark, output).commit() as commit_dir:
        event_log.write_events(events_df.distinct(), f"{commit_dir}/events")
    return event_log.read_events(spark, f"{commit_dir}/events")


@job
def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th-percentile latency of each endpoint."""
    latencies_df = (
        _read_events(spark, data_dir, "request", "url_path", "duration_ms")
        .withColumn("value", finite_or_null("duration_ms"))
        .filter("url_path is not null and value is not null")
    )
    event_micros = to_micros("event_time")
    return (
        cumulative_distribution(
            latencies_df,
            ["url_path"],
            F.min(event_micros).alias("earliest"),
            F.max(event_micros).alias("latest"),
        )
        .groupBy("url_path")
        .agg(
            F.sum("n").alias("n"),
            quantile(MEDIAN).alias("p50_ms"),
            order_statistic(95).alias("p95_ms"),
            ((F.max("latest") - F.min("earliest")) / MICROS_PER_SECOND).alias(
                "elapsed_seconds"
            ),
        )
    )


@job
def request_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request counts and exact latency percentiles by endpoint and status code."""
    group_cols = ["event_day", "http_method", "url_path", "status_code"]
    requests_df = _read_events(
        spark, data_dir, "request", *group_cols[1:], "duration_ms"
    ).withColumns(
        {"event_day": to_date("event_time"), "value": finite_or_null("duration_ms")}
    )
    return (
        cumulative_distribution(requests_df, group_cols, count("*").alias("requests"))
        .groupBy(*group_cols)
        .agg(
            F.sum("requests").alias("n_requests"),
            quantile(MEDIAN).alias("p50_ms"),
            order_statistic(95).alias("p95_ms"),
        )
    )


@job
def load_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    min_requests: float = LoadLimits.min_requests,
    max_fail_ratio: float = LoadLimits.max_fail_ratio,
    max_p95_ms: float = LoadLimits.max_p95_ms,
) -> DataFrame:
    """Check hourly request metrics against the load limits and list any breaches.

    A request without a status code counts as an exception and is excluded from all other metrics.
    """
    limits = LoadLimits(min_requests, max_fail_ratio, max_p95_ms)
    has_response = col("status_code").isNotNull()
    requests_df = _read_events(
        spark, data_dir, "request", "status_code", "duration_ms"
    ).select(
        from_micros(floor_to_interval(to_micros("event_time"), MICROS_PER_HOUR)).alias(
            "hour_start"
        ),
        when(has_response, finite_or_null("duration_ms")).alias("value"),
        "status_code",
    )
    count_aggs = [
        count_if(has_response).alias("answered"),
        count_if(~has_response).alias("unanswered"),
        count_if(failed()).alias("failed"),
    ]
    return (
        cumulative_distribution(requests_df, ["hour_start"], *count_aggs)
        .groupBy("hour_start")
        .agg(
            F.sum("answered").alias("n_requests"),
            F.sum("unanswered").alias("n_exceptions"),
            try_divide(F.sum("failed"), F.sum("answered")).alias("fail_ratio"),
            order_statistic(95).alias("p95_ms"),
        )
        .fillna(0.0, ["fail_ratio", "p95_ms"])
        .withColumn("breaches", limits.breaches())
        .withColumn("passed", col("breaches") == "")
    )


@job
def latency_by_cache_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each endpoint's median request latency by the cache status of the request's predictions."""
    requests_df = _read_events(
        spark, data_dir, "request", *REQUEST_JOIN_KEYS, "url_path", "duration_ms"
    )
    predictions_df = _read_events(
        spark, data_dir, "prediction", *REQUEST_JOIN_KEYS, "cache_status"
    )
    prediction_stats_df = (
        join_matching_request(
            predictions_df, requests_df.drop("url_path", "duration_ms")
        )
        .filter("request is not null")
        .groupBy("request.event_id")
        .agg(
            count("*").alias("carried"),
            expr(
                "if(min(cache_status) < max(cache_status), 'MIXED', min(cache_status)) cache_mix"
            ),
        )
    )
    enriched_requests_df = (
        requests_df.filter("url_path is not null")
        .join(prediction_stats_df, "event_id", "left")
        .fillna({"cache_mix": "NONE", "carried": 0})
        .withColumn("value", finite_or_null("duration_ms"))
    )
    group_cols = ["url_path", "cache_mix"]
    return (
        cumulative_distribution(
            enriched_requests_df,
            group_cols,
            count("*").alias("requests"),
            F.sum("carried").alias("carried"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("requests").alias("n_requests"),
            F.sum("carried").alias("n_predictions"),
            quantile(MEDIAN).alias("median_ms"),
        )
    )


@job
def predictions_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions by day and by the model version their instance had loaded at the time."""
    predictions_df = _read_events(
        spark, data_dir, "prediction", "instance_name", "probability", "decision"
    )
    model_loads_df = _read_events(
        spark, data_dir, "model_loaded", "instance_name", "registry_version"
    )
    version = coalesce("match.registry_version", lit(UNKNOWN_VERSION))
    return (
        asof_join(
            predictions_df,
            model_loads_df,
            ["instance_name"],
            to_micros("event_time"),
            col("event_id"),
        )
        .groupBy(
            to_date("event_time").alias("event_day"), version.alias("model_version")
        )
        .agg(
            count("*").alias("n_predictions"),
            count_distinct("instance_name").alias("n_instances"),
            count_if("decision").alias("n_flagged"),
            avg(finite_or_null("probability")).alias("mean_probability"),
        )
    )
