"""Ingestion of delivered CSV files into the typed training table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from riskframe.functions.values import quoted
from riskframe.plans import job
from riskframe.runtime import create_literal_table, materialize
from riskframe.sources import deliveries, files
from riskframe.sources.contract import ID, TARGET, read_contract
from riskframe.sources.deliveries import STATUS_KEPT
from riskframe.sources.outputs import Output, write_tables
from riskframe.sources.tables import read_table

log = logging.getLogger(__name__)

# Columns included in the load report to help a reader identify each record.
DISPLAY_COLUMNS = (ID, TARGET, "code_gender", "name_type_suite", "amt_credit")


def read_delivery_lines(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    """Read the lines of the CSV files in ``folder``, or the archived lines if ``folder`` is None."""
    if folder is not None:
        return deliveries.read_lines(spark, folder)
    files.require(
        spark, f"{data_dir}/application_lines.parquet", "application deliveries"
    )
    return read_table(spark, data_dir, "application_lines")


def list_delivery_files(lines_df: DataFrame, folder: str | None) -> DataFrame:
    """Return every delivery's ``file_name``. If ``folder`` is given, include files that yield no lines."""
    if folder is None:
        return lines_df.select("file_name").distinct()
    file_names = files.list_files_recursive(lines_df.sparkSession, folder)
    return create_literal_table(
        lines_df.sparkSession, zip(file_names), "file_name string"
    )


@job
def ingest_application_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the CSV files in ``folder`` and report the status of every record.

    Valid records are published as ``applications``, the file, line number and status of rejected
    records as ``quarantine``, and the row counts before and after cleaning as ``counts.json``.
    """
    contract = read_contract(spark, data_dir)
    lines_df = read_delivery_lines(spark, data_dir, folder)
    records_df = materialize(deliveries.parse_records(lines_df, contract).drop("raw"))
    is_valid = col("status") == STATUS_KEPT
    status_counts = dict(records_df.groupBy("status").count().collect())
    counts = {
        "before": sum(status_counts.values()),
        "after": status_counts.get(STATUS_KEPT, 0),
    }
    with Output(spark, output).commit() as commit_dir:
        write_tables(
            commit_dir,
            applications=records_df.filter(is_valid).drop("status"),
            quarantine=records_df.filter(~is_valid).select(
                "file_name", "line_no", "status"
            ),
        )
        files.write_json(
            spark, f"{commit_dir}/counts.json", {**counts, "by_status": status_counts}
        )
    log.info("Kept %(after)d of %(before)d records.", counts)

    null_checks_sql = ", ".join(f"{quoted(name)} is null" for name in contract.kinds)
    n_null = expr(f"size(array_remove(array({null_checks_sql}), false))")
    is_parsed = ~col("status").isin("bad_header", "malformed")
    return records_df.select(
        "file_name",
        "line_no",
        "status",
        *DISPLAY_COLUMNS,
        when(is_parsed, n_null).alias("n_null"),
    )
