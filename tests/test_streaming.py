"""Streaming tests with out-of-order input batches, a restart after each batch and two injected crashes."""

import math
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from riskframe.sources import files, outputs
from riskframe.sqlfiles import load_sql
from riskframe.streaming import monitors, scoring, upserts
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    load,
    write_deliveries,
)
from tests.test_descriptions import group_loans_by_text

NUM_PARTS = 3


def make_failing_writer(after_commit: bool) -> Callable:
    """Return a ``write_bytes`` stub that fails just before or just after writing the commit marker."""
    write_bytes = files.write_bytes

    def failing_write(spark, path: str, content: bytes) -> None:
        is_marker = path.endswith(outputs.COMMIT_MARKER)
        if after_commit or not is_marker:
            write_bytes(spark, path, content)
        if is_marker:
            raise OSError("made-up crash")

    return failing_write


def run_incrementally(
    write_part: Callable[[int], None], run_query: Callable[[], DataFrame]
) -> DataFrame:
    for part in range(NUM_PARTS):
        write_part(part)
        if part:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="crash"
            ):
                patch.setattr(
                    files, "write_bytes", make_failing_writer(after_commit=part == 1)
                )
                run_query()
        result_df = run_query()
    return result_df


@pytest.fixture
def streamed(spark, rough, tmp_path, output):
    def run_stream(query: Callable, table_name: str) -> DataFrame:
        folder = tmp_path / "tables"
        table = load(rough, table_name)
        for static_table in ("column_specs", "model_bundles"):
            append_rows(folder, static_table, load(rough, static_table))
        part_size = math.ceil(len(table) / NUM_PARTS)
        return run_incrementally(
            lambda part: append_rows(
                folder, table_name, table.slice(part * part_size, part_size)
            ),
            partial(query, spark, str(folder), output=output),
        )

    return run_stream


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (scoring.score_requests_stream, "score_requests"),
        (scoring.stream_score_once_per_ttl, "score_requests"),
        (monitors.stream_decision_monitor, "service_events"),
        (monitors.stream_prediction_trace, "service_events"),
    ],
)
def test_streaming_result_matches_batch_sql(streamed, rough, query, table):
    assert_matches_sql(streamed(query, table), rough, load_sql(query.__name__))


@pytest.mark.parametrize(
    ("query", "name", "time"),
    [
        (scoring.stream_score_once_per_ttl, "score_requests", "received_at"),
        (monitors.stream_prediction_trace, "service_events", "event_time"),
    ],
)
def test_late_data_updates_adjacent_time_ranges(
    spark, rough, tmp_path, output, query, name, time
):
    append_rows(tmp_path, "column_specs", load(rough, "column_specs"))
    table = load(rough, name).sort_by(time)
    # The hot key covers the last third of the rows, so these offsets split its closely spaced requests.
    offsets = [len(table) * percent // 100 for percent in (0, 78, 84, 90, 100)]
    for part in (0, 2, 3, 1):
        append_rows(tmp_path, name, table[offsets[part] : offsets[part + 1]])
        result_df = query(spark, str(tmp_path), output=output)
    assert_matches_sql(result_df, rough, load_sql(query.__name__))


def test_request_windows(streamed, rough):
    sql = f"""SELECT time_bucket(INTERVAL 5 MINUTE, event_time), url_path, status_code, took
              FROM ({load_sql("logged_requests")}) WHERE url_path IS NOT NULL"""
    windows = defaultdict(list)
    for window_start, path, *request_fields in (
        connect_duckdb(rough).execute(sql).fetchall()
    ):
        windows[window_start, path].append(request_fields)
    rows = streamed(monitors.stream_request_windows, "service_events").collect()
    assert sorted(row[:2] for row in rows) == sorted(windows)
    for row in rows:
        requests = windows[row[:2]]
        n_failed = sum((status or 0) >= 400 for status, _ in requests)
        assert row[2:5] == (len(requests), n_failed, n_failed / len(requests))
        latencies = sorted(latency for _, latency in requests if latency is not None)
        allowed_p95 = latencies[
            max(1, math.floor(0.94 * len(latencies)))
            - 1 : math.ceil(0.96 * len(latencies))
        ]
        assert row.p95_ms in (allowed_p95 or [None])


def test_descriptions_with_conflicting_labels_stay_excluded(streamed, rough, at_scale):
    expected = [
        (text, min(loans.values()), len(loans), min(loans))
        for text, loans in group_loans_by_text(rough).items()
        if len(set(loans.values())) == 1
    ]
    assert_same_rows(
        streamed(upserts.stream_description_upsert, "loan_descriptions"), expected
    )


def test_application_upsert_handles_out_of_order_files(
    spark, rough, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(outputs, "COMPACT_EVERY", 2)
    folder = tmp_path / "deliveries"
    result_df = run_incrementally(
        lambda part: write_deliveries(
            rough, folder, slice(NUM_PARTS - 1 - part, None, NUM_PARTS)
        ),
        partial(
            upserts.stream_application_upsert,
            spark,
            rough,
            folder=str(folder),
            output=output,
        ),
    )
    assert_matches_sql(result_df, rough, load_sql("stream_application_upsert"))
    n_quarantined = (
        outputs.Output(spark, output)
        .read_appended("quarantine", "reason string")
        .count()
    )
    records = (
        connect_duckdb(rough).execute(load_sql("ingest_application_csv")).fetchall()
    )
    assert n_quarantined + sum(row.n_records for row in result_df.collect()) == len(
        records
    )


def test_application_upsert_streams_archived_lines_by_default(spark, rough):
    result_df = upserts.stream_application_upsert(spark, rough)
    assert_matches_sql(result_df, rough, load_sql("stream_application_upsert"))


def test_large_windows_and_late_duplicates_need_no_state_store(spark, tmp_path, output):
    start = datetime(2025, 3, 3)
    next_year = datetime(2026, 3, 3)

    def make_event(
        event_id: int, event_time: datetime, duration_ms: float | None
    ) -> dict:
        defaults = {"event_name": "request", "url_path": "/score"}
        return {
            **defaults,
            "event_id": event_id,
            "event_time": event_time,
            "duration_ms": duration_ms,
        }

    events = [
        make_event(event_id, start, float(event_id)) for event_id in range(30_000)
    ]
    for batch in (
        events[:20_000],
        [make_event(-1, next_year, None)] * 5_000,
        events[10_000:],
    ):
        append_rows(tmp_path, "service_events", batch)
        result_df = monitors.stream_request_windows(spark, str(tmp_path), output=output)
    first, second = sorted(result_df.collect())
    assert (first.window_start, first.n_requests) == (
        start,
        30_000,
    ) and 28_200 <= first.p95_ms < 28_800
    assert (second.window_start, second.n_requests, second.p95_ms) == (
        next_year,
        1,
        None,
    )
    assert not Path(output, "progress", "state").exists()


def test_drops_events_older_than_late_limit(spark, tmp_path, output):
    start = datetime(2025, 3, 3)
    for batch in ([(1, 0), (2, 10)], [(2, 10), (3, 9)], [(4, 0)]):
        events = [
            {
                "event_id": event_id,
                "event_name": "prediction",
                "event_time": start + timedelta(hours=hours),
            }
            for event_id, hours in batch
        ]
        append_rows(tmp_path, "service_events", events)
        result_df = monitors.stream_decision_monitor(
            spark, str(tmp_path), output=output, late_limit="3 hours"
        )
    assert {row.hour_start.hour: row.n_predictions for row in result_df.collect()} == {
        0: 1,
        9: 1,
        10: 1,
    }
