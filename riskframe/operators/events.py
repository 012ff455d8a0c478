"""Helpers for service event reports, shared by the batch and streaming jobs."""

import math
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from riskframe.functions.times import MICROS_PER_SECOND, to_micros
from riskframe.operators.asof import asof_join

# A request is logged on completion, at most this long after its prediction events.
REQUEST_MATCH_TOLERANCE_MICROS = 60 * MICROS_PER_SECOND
REQUEST_JOIN_KEYS = ["instance_name", "request_id"]
MIN_ERROR_STATUS = 400


def select_events_by_name(
    events: DataFrame, event_name: str, *columns: str
) -> DataFrame:
    """Select ``event_id``, ``event_time`` and ``columns`` for one event type, dropping duplicates."""
    filtered_df = events.filter(col("event_name") == event_name)
    return filtered_df.select("event_id", "event_time", *columns).distinct()


def failed() -> Column:
    return col("status_code") >= MIN_ERROR_STATUS


def join_matching_request(predictions: DataFrame, requests: DataFrame) -> DataFrame:
    """Add a ``request`` struct: the first request with the same join keys within the next minute, or null.

    Request ids are client-supplied and can be reused any number of times, so the id alone is not a unique key.
    """
    requests_with_id = requests.filter("request_id is not null")
    event_micros = to_micros("event_time")
    matched_df = asof_join(
        predictions,
        requests_with_id,
        REQUEST_JOIN_KEYS,
        event_micros,
        col("event_id"),
        forward=True,
    )
    within_tolerance = (
        to_micros("match.event_time") - event_micros <= REQUEST_MATCH_TOLERANCE_MICROS
    )
    return matched_df.withColumn("request", when(within_tolerance, col("match"))).drop(
        "match"
    )


@dataclass(frozen=True)
class LoadLimits:
    """Service-level thresholds for a time window; a value equal to its threshold passes."""

    min_requests: float = 100
    max_fail_ratio: float = 0.01
    max_p95_ms: float = 5000

    def __post_init__(self) -> None:
        for field in fields(self):
            raw_value = getattr(self, field.name)
            try:
                limit = float(raw_value)
            except (TypeError, ValueError):
                limit = math.nan
            if not 0 <= limit < math.inf:
                raise ValueError(
                    f"{field.name} must be a finite number from 0 up, not {raw_value!r}."
                )
            object.__setattr__(self, field.name, limit)
        if self.max_fail_ratio > 1:
            raise ValueError(
                f"max_fail_ratio cannot exceed 1, but is {self.max_fail_ratio}."
            )

    def breaches(self) -> Column:
        """Return the names of the breached limits as a comma-separated string column."""
        return concat_ws(
            ",",
            when(col("n_requests") < self.min_requests, "requests"),
            when(col("fail_ratio") > self.max_fail_ratio, "fail_ratio"),
            when(col("p95_ms") > self.max_p95_ms, "p95"),
            when(col("n_exceptions") > 0, "exceptions"),
        )
