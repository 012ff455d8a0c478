"""Schemas and readers for the input tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import WIDE_ROW_SETTINGS, apply_unless_set
from riskframe.sources import files

# The application table is intentionally omitted: its columns are defined in ``column_specs``.
SCHEMAS = {
    "application_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "column_specs": """
        column_name string, column_no int, value_kind string, input_group string,
        informative_missing boolean""",
    "grid_predictions": """
        sk_id_curr bigint, cell_no int, model string, imbalance string, stage string, fold int,
        target bigint, probability double""",
    "training_runs": """
        run_id bigint, sweep_id bigint, run_kind string, started_at timestamp_ntz, model string,
        imbalance string,
        params struct<n_estimators: int, max_depth: int, learning_rate: double, subsample: double,
                      colsample_bytree: double, min_child_weight: int, reg_lambda: double>,
        roc_auc double, pr_auc double, precision_score double, recall_score double,
        threshold double, f1_score double, expected_cost double, fit_seconds double""",
    "model_bundles": """
        model_version bigint, run_id bigint, registered_at timestamp_ntz, roc_auc double,
        pr_auc double, precision_score double, recall_score double, threshold double,
        input_fields array<struct<column_name: string, input_group: string>>, intercept double,
        terms array<struct<feature: string, kind: string, category: string, fill: double,
                           center: double, spread: double, weight: double>>""",
    "alias_moves": """
        move_id bigint, alias_name string, model_version bigint, moved_at timestamp_ntz""",
    "score_requests": """
        capture_id bigint, received_at timestamp_ntz, url_path string, model_version bigint,
        cache_up boolean, body string""",
    "service_events": """
        event_id bigint, event_name string, event_time timestamp_ntz, collected_at timestamp_ntz,
        severity string, instance_name string, request_id string, http_method string,
        url_path string, status_code bigint, duration_ms double, probability double,
        decision boolean, threshold double, cache_status string, model_path string,
        registry_version bigint, load_ms double""",
    "loan_descriptions": """
        loan_id bigint, issued_on date, loan_amnt bigint, purpose string, description string""",
    "document_scans": """
        scan_id bigint, file_name string, row_no bigint,
        image struct<bytes: binary, path: string>, label bigint""",
    "shard_manifest": "file_name string, expected_bytes bigint",
    "published_texts": """
        entry_id bigint, corpus_id bigint, release_no int, split string, label string, clean_text string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    apply_unless_set(spark, WIDE_ROW_SETTINGS)
    return files.read_parquet(spark, [f"{data_dir}/{name}.parquet"], SCHEMAS.get(name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only when the path is a glob pattern.
    return reader.parquet(f"{files.escape_glob(data_dir)}/{{{name}.parquet}}")
