"""Streaming upserts that keep the training tables current as loans and application files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from riskframe.functions.values import quoted
from riskframe.operators import texts
from riskframe.operators.hygiene import has_valid_label
from riskframe.plans import stateful_job
from riskframe.runtime import materialize
from riskframe.sources import deliveries
from riskframe.sources.contract import ID, TARGET, ColumnContract, read_contract
from riskframe.sources.outputs import MergedTable, Output
from riskframe.sources.tables import read_table, stream_table
from riskframe.streaming import runner

# At or above this value, a double cannot distinguish consecutive integers.
ID_LIMIT = 2**53


@stateful_job
def stream_description_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate loans by cleaned text, permanently excluding texts with conflicting purposes.

    An excluded text stays in the stored table with a null label.
    """
    loans = stream_table(spark, data_dir, "loan_descriptions").filter(
        "description is not null"
    )
    stored_df = runner.run_incremental_aggregation(
        loans.select("loan_id", "purpose", "description"),
        runner.Deduplicator("loan_id", col("loan_id")),
        lambda batch_df: texts.deduplicate_by_text(texts.clean_loans(batch_df)),
        texts.merge_texts,
        Output(spark, output),
        "texts",
        every,
    )
    return stored_df.filter("label is not null")


def _get_latest_records(rows: DataFrame) -> DataFrame:
    fields = ", ".join(
        quoted(name) for name in rows.columns if name not in (ID, "n_records")
    )
    latest_df = rows.groupBy(ID).agg(
        expr(f"max_by(struct({fields}), struct(file_name, line_no)) as record"),
        F.sum("n_records").alias("n_records"),
    )
    return latest_df.select(ID, "record.*", "n_records")


def get_application_table(output: Output, contract: ColumnContract) -> MergedTable:
    """Return the target table of ``stream_application_upsert``, with all contract columns."""
    types = {
        name: "string" if kind == "text" else "double"
        for name, kind in contract.kinds.items()
    }
    types |= {
        ID: "long",
        TARGET: "long",
        "file_name": "string",
        "line_no": "long",
        "n_records": "long",
    }
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
    return MergedTable(output, "applications", schema, _get_latest_records)


@stateful_job
def stream_application_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert CSV files as they arrive in ``folder``, keeping the latest row per application id.

    The latest record is chosen by file name, then line number, regardless of arrival order.
    Rejected records are appended to ``quarantine`` with a reason.
    If no folder is given, the table of archived lines is streamed instead.
    """
    contract = read_contract(spark, data_dir)
    commit_store = Output(spark, output)
    table = get_application_table(commit_store, contract)
    has_valid_id = expr(f"coalesce({ID} % 1 = 0 and abs({ID}) < {ID_LIMIT}, false)")
    reject_reason = (
        when(col("status") != deliveries.STATUS_KEPT, col("status"))
        .when(~has_valid_id, "bad_id")
        .when(~has_valid_label(), "bad_target")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int, commit_dir: str) -> None:
        if folder:
            records = deliveries.parse_records(
                deliveries.add_line_numbers(batch_df), contract
            )
        else:
            archive_df = read_table(spark, data_dir, "application_lines")
            records = deliveries.parse_records(
                batch_df, contract, headers_in=archive_df
            )
        records = materialize(
            records.withColumn("reason", reject_reason).drop("raw", "status")
        )
        rejected_df = records.filter("reason is not null").select(
            "file_name", "line_no", "reason"
        )
        rejected_df.write.parquet(f"{commit_dir}/quarantine")
        long_columns = {ID: col(ID), TARGET: col(TARGET), "n_records": lit(1)}
        valid_df = records.filter("reason is null").drop("reason")
        valid_df = valid_df.withColumns(
            {name: column.cast("long") for name, column in long_columns.items()}
        )
        table.upsert(commit_dir, _get_latest_records(valid_df))

    if folder:
        source_stream = deliveries.stream_text(spark, folder)
    else:
        source_stream = stream_table(spark, data_dir, "application_lines")
    runner.run(source_stream, commit_store, upsert_batch, every)
    return table.read().select(
        ID, "file_name", "line_no", TARGET, "amt_credit", "n_records"
    )
