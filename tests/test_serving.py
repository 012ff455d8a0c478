"""Tests for validation, scoring, the score store and registry tables. All request bodies are synthetic."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from riskframe.operators.events import LoadLimits
from riskframe.plans.governance import runs, versions
from riskframe.plans.monitoring import service
from riskframe.plans.serving import caching
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table
from riskframe.sqlfiles import load_sql
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    load,
    request,
)

BATCH_ENDPOINT = "/score/batch"
CASES = [
    ("/score", "{}", []),
    (
        "/score",
        '{"FLAG_PHONE": 0.5, "AMT_CREDIT": " 1e3", "CNT_CHILDREN": true, "CODE_GENDER": ""}',
        [],
    ),
    ("/score", '{"AMT_CREDIT": "x", "AMT_CREDIT": 1, "CODE_GENDER": "\\ud800"}', []),
    ("/score", None, [(-1, "", "bad_json")]),
    ("/score", "{} trailing", [(-1, "", "bad_json")]),
    ("/score", "{'AMT_CREDIT': 1}", [(-1, "", "bad_json")]),
    ("/score", "[" * 100_000, [(-1, "", "bad_json")]),
    ("/score", "null", [(0, "", "not_object")]),
    ("/score", '{"amt_credit": null}', [(0, "amt_credit", "unknown_field")]),
    ("/score", '{"AMT_CREDIT": "NaN"}', [(0, "AMT_CREDIT", "bad_type")]),
    ("/score", '{"AMT_CREDIT": "1_000"}', [(0, "AMT_CREDIT", "bad_type")]),
    ("/score", '{"AMT_CREDIT": ' + "9" * 5000 + "}", [(0, "AMT_CREDIT", "not_finite")]),
    ("/score", '{"FLAG_PHONE": -Infinity}', [(0, "FLAG_PHONE", "not_finite")]),
    (BATCH_ENDPOINT, json.dumps({"applications": [{}] * 100, "other": 1}), []),
    (BATCH_ENDPOINT, json.dumps({"applications": [{}] * 101}), [(-1, "", "bad_batch")]),
    (BATCH_ENDPOINT, '{"applications": {}}', [(-1, "", "bad_batch")]),
    (
        BATCH_ENDPOINT,
        '{"applications": [{}, 7, {"CODE_GENDER": 1, "FLAG_PHONE": "2"}]}',
        [
            (1, "", "not_object"),
            (2, "CODE_GENDER", "bad_type"),
            (2, "FLAG_PHONE", "out_of_range"),
        ],
    ),
]


def copy_tables(source_dir: str, folder: Path, *table_names: str) -> str:
    for table_name in table_names:
        append_rows(folder, table_name, load(source_dir, table_name))
    return str(folder)


def make_alias_move(move_id: int, alias: str, version: int) -> dict:
    moved_at = datetime(2026, 1, 1)
    return {
        "move_id": move_id,
        "alias_name": alias,
        "model_version": version,
        "moved_at": moved_at,
    }


def test_cache_keys_are_unique_per_model_version_and_payload(spark, rough):
    keys_df = caching.payload_cache_keys(spark, rough)
    order_by = "ORDER BY received_at, capture_id, item_no"
    sql = f"""SELECT first(capture_id {order_by}), first(item_no {order_by}), model_version, count(*), len(payload)
              FROM ({load_sql("accepted_items")}) GROUP BY model_version, payload"""
    assert_same_rows(
        keys_df.drop("cache_key"), connect_duckdb(rough).execute(sql).fetchall()
    )
    assert keys_df.select("cache_key").distinct().count() == keys_df.count()


def test_score_store_resumes_after_last_merged_day(spark, rough, output):
    caching.score_store_upsert(spark, rough, until=date(2025, 3, 8), output=output)
    initial_commits = Output(spark, output).commits
    for _ in range(2):
        scores_df = caching.score_store_upsert(spark, rough, output=output)
        assert list(Output(spark, output).commits.values())[:-1] == list(
            initial_commits.values()
        )
    assert_matches_sql(scores_df, rough, load_sql("score_store_upsert"))


def test_late_requests_trigger_backfill_from_their_received_date(
    spark, tiny, tmp_path, output
):
    def make_request(capture_id: int, *time_parts: int) -> dict:
        return {
            **request(capture_id, '{"AMT_CREDIT": 5}'),
            "received_at": datetime(2025, 3, *time_parts),
        }

    folder = copy_tables(tiny, tmp_path, "model_bundles", "column_specs")
    append_rows(
        tmp_path,
        "score_requests",
        [make_request(1, 1), make_request(2, 2), make_request(3, 3, 0, 1)],
    )
    assert (
        caching.score_store_upsert(spark, folder, output=output).first().capture_id == 3
    )
    # This late-arriving request turns the next day's cache miss into a hit.
    append_rows(tmp_path, "score_requests", [make_request(4, 2, 23, 59)])
    for _ in range(2):
        scores_df = caching.score_store_upsert(spark, folder, output=output)
        assert len(Output(spark, output).commits) == 5
    assert scores_df.first().capture_id == 4
    assert_matches_sql(scores_df, folder, load_sql("score_store_upsert"))


def test_bundle_contract_check(spark, tiny):
    specs = load(tiny, "column_specs").to_pylist()
    spec_fields = {
        (spec["column_name"], spec["input_group"])
        for spec in specs
        if spec["input_group"]
    }
    expected = []
    for bundle in load(tiny, "model_bundles").to_pylist():
        bundle_fields = {
            tuple(field.values()) for field in bundle["input_fields"] or []
        }
        status = (
            "ok"
            if bundle_fields == spec_fields
            else "mismatch" if bundle_fields else "no_input_contract"
        )
        diff_counts = len(spec_fields - bundle_fields), len(bundle_fields - spec_fields)
        expected.append(
            (bundle["model_version"], status, *diff_counts, bundle["threshold"] or 0.5)
        )
    result_df = versions.bundle_contract_check(spark, tiny)
    assert_same_rows(result_df.drop("fingerprint"), expected)
    assert len({int(row.fingerprint, 16) for row in result_df.collect()}) == len(
        expected
    )


def test_exports_round_trip_and_rejected_export_keeps_previous_version(
    spark, tiny, tmp_path, output
):
    folder = copy_tables(tiny, tmp_path, "model_bundles", "training_runs")
    append_rows(
        tmp_path,
        "alias_moves",
        [
            make_alias_move(1, "a/b", 6),
            make_alias_move(2, "live", 7),
            make_alias_move(3, "lost", 99),
        ],
    )
    versions.export_model_bundles(spark, folder, output=output)
    append_rows(
        tmp_path,
        "alias_moves",
        [make_alias_move(4, "a/b", 8), make_alias_move(5, "live", 1)],
    )
    versions.export_model_bundles(spark, folder, alias="a/b", output=output)
    report_df = versions.export_model_bundles(spark, folder, output=output).select(
        "alias_name", "status"
    )
    assert dict(report_df.collect()) == {
        "a/b": "exported",
        "live": "no_input_contract",
        "lost": "no_bundle",
    }
    exports_df = versions.read_exports(spark, output)
    assert dict(
        exports_df.select("alias_name", "provenance.model_version").collect()
    ) == {"a/b": 8, "live": 7}
    registered_df = read_table(spark, folder, "model_bundles")
    assert exports_df.select(registered_df.columns).exceptAll(registered_df).isEmpty()
    with pytest.raises(LookupError):
        versions.export_model_bundles(spark, folder, alias="Live")


def test_promotion_replay_is_idempotent(spark, small, output):
    for _ in range(2):
        history_df = runs.promotion_replay(spark, small, output=output)
    promoted = (
        history_df.filter("outcome = 'promoted'")
        .select("version_no", "run_id")
        .collect()
    )
    registry = Output(spark, output)
    assert_same_rows(registry.read_appended("versions", runs.VERSIONS_SCHEMA), promoted)
    assert_same_rows(registry.read("aliases"), [("production", len(promoted))])


def test_event_log_records_contain_only_fields_for_their_event_type(
    spark, tiny, output
):
    service.event_log_round_trip(spark, tiny, output=output)
    part_files = Path(output).glob("*/events/part-*")
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    common_fields = {"event_id", "event", "timestamp", "severity"}
    assert {record["event"]: set(record) - common_fields for record in records} == {
        "request": {"request_id", "method", "path", "status_code", "duration_ms"},
        "prediction": {"request_id", "probability", "decision", "threshold", "cache"},
        "model_loaded": {"model_path", "registry_version", "load_ms"},
    }
    assert (
        datetime.fromisoformat(records[0]["timestamp"]).utcoffset().total_seconds() == 0
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"min_requests": -1},
        {"max_p95_ms": math.inf},
        {"max_p95_ms": "soon"},
        {"max_fail_ratio": 1.5},
    ],
)
def test_load_limits_reject_invalid_values(limits):
    with pytest.raises(ValueError, match=next(iter(limits))):
        LoadLimits(**limits)
