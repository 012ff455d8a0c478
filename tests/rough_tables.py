"""Test tables with injected skew, nulls and duplicates. All corrupted values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.support import append_rows, load

NON_NULLABLE_COLUMNS = {
    "applications": {"sk_id_curr"},
    "application_lines": {"line_id", "file_name", "line_no", "line_text"},
    "grid_predictions": {
        "cell_no",
        "imbalance",
        "model",
        "sk_id_curr",
        "stage",
        "target",
    },
    "training_runs": {
        "imbalance",
        "model",
        "run_id",
        "run_kind",
        "started_at",
        "sweep_id",
    },
    "score_requests": {
        "cache_up",
        "capture_id",
        "model_version",
        "received_at",
        "url_path",
    },
    "service_events": {
        "collected_at",
        "event_id",
        "event_name",
        "event_time",
        "instance_name",
        "severity",
    },
    "loan_descriptions": {"loan_id"},
    "document_scans": {"file_name", "label", "row_no", "scan_id"},
    "published_texts": {"entry_id", "corpus_id", "release_no", "split"},
}
TABLES_WITH_DUPLICATES = (
    "grid_predictions",
    "score_requests",
    "service_events",
    "loan_descriptions",
)
UNCHANGED_TABLES = ("column_specs", "model_bundles", "alias_moves", "shard_manifest")
ROW_COUNTS = {"applications": 900, "score_requests": 450, "service_events": 3000}

# Midnight before the daylight saving transition that skips an hour in the test session's time zone.
MIDNIGHT = datetime(2025, 3, 9)
EDGE_CASE_STRINGS = ("", " padded ", "it's \\ ${odd}", "Ünï🙂", "\uffee")
HOT_KEY_BODIES = (
    '{"AMT_CREDIT": 1, "FLAG_PHONE": 0}',
    '{"FLAG_PHONE": -0.0, "AMT_CREDIT": "1e0", "OWN_CAR_AGE": null}',
    '{"AMT_CREDIT": 7, "FLAG_PHONE": false, "AMT_CREDIT": true}',
)


def _get_hot_key_overrides(table_name: str, row: dict, rng: random.Random) -> dict:
    """Return the column overrides that assign a row to its table's hot key."""
    around_midnight = MIDNIGHT + timedelta(seconds=30 * rng.randint(-40, 40))
    in_dst_gap = around_midnight + timedelta(hours=2, minutes=30)
    return {
        "applications": {
            "amt_credit": 1000.0,
            "organization_type": rng.choice(EDGE_CASE_STRINGS),
        },
        "grid_predictions": {
            "cell_no": 2,
            "probability": rng.choice([0.0, 0.5, 0.5, 1.0, 1.5]),
        },
        "training_runs": {"sweep_id": 1, "started_at": datetime(2024, 12, 1, 18)},
        "score_requests": {
            "url_path": "/score",
            "model_version": 7,
            "body": rng.choice(HOT_KEY_BODIES),
            "received_at": around_midnight,
        },
        "service_events": {
            "instance_name": "hot",
            "request_id": "hot",
            "event_time": in_dst_gap,
        },
        "loan_descriptions": {
            "description": rng.choice(["Bills", " BILLS<br>"]),
            "purpose": "other",
        },
        "application_lines": {
            "line_text": (
                None if row.get("line_no", 1) % 7 == 0 else row.get("line_text")
            )
        },
    }.get(table_name, {})


def write(source: str, folder: Path) -> None:
    rng = random.Random(7)
    for table_name in UNCHANGED_TABLES:
        append_rows(folder, table_name, load(source, table_name))
    for table_name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = load(source, table_name)
        rows = table.slice(0, ROW_COUNTS.get(table_name)).to_pylist()
        if table_name != "grid_predictions":
            # Rows sharing an id must stay identical, so deduplicate now and add duplicates after corruption.
            rows = list({row[table.column_names[0]]: row for row in rows}.values())
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(_get_hot_key_overrides(table_name, row, rng))
            for column in table.schema:
                if column.name not in non_nullable and rng.random() < 0.04:
                    non_finite = (
                        [math.nan, math.inf, -math.inf]
                        if column.type == pa.float64()
                        else []
                    )
                    row[column.name] = rng.choice([None, *non_finite])
        if table_name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            append_rows(
                folder, table_name, pa.Table.from_pylist(rows[part::3], table.schema)
            )
