"""Audits that verify the compared models were trained and tested on the expected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    shiftright,
    when,
)

from riskframe.functions.values import set_checksum
from riskframe.operators import sampling
from riskframe.operators.checksums import EMPTY_CHECKSUM, sorted_checksums
from riskframe.operators.hygiene import filter_usable_rows
from riskframe.plans import job
from riskframe.runtime import (
    run_concurrently,
    create_literal_table,
    materialize,
    make_scratch_path,
)
from riskframe.sources.contract import ID, TARGET, read_contract
from riskframe.sources.outputs import Output, get_or_create_baseline
from riskframe.sources.tables import read_table
from riskframe.streaming.upserts import get_application_table, stream_application_upsert

MAX_RATE_DRIFT = 0.005


@job
def out_of_fold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model scored every application once, with no out-of-fold/test leakage."""
    predictions_df = read_table(spark, data_dir, "grid_predictions")
    oof_fold_sql = "if(stage = 'oof', fold, null)"
    id_stats_df = (
        predictions_df.groupBy(*predictions_df.columns)
        .count()
        .groupBy("cell_no", ID)
        .agg(
            expr("sum(count) as n_rows"),
            expr("sum(count - 1) as n_repeated"),
            expr(f"min({oof_fold_sql}) < max({oof_fold_sql}) as multi_fold"),
            expr("bool_or(stage = 'oof') and bool_or(stage = 'test') as leaked"),
            expr("bool_or(probability between 0 and 1) as scored"),
        )
    )
    distinct_id_count = predictions_df.agg(count_distinct(ID)).scalar()
    return (
        id_stats_df.groupBy("cell_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_ids"),
            F.sum("n_repeated").alias("n_repeated"),
            count_if("multi_fold").alias("n_multi_fold"),
            count_if("leaked").alias("n_leaked"),
            count_if("scored").alias("n_scored"),
        )
        .withColumn("n_unscored", distinct_id_count - col("n_scored"))
        .withColumn(
            "passed", expr("n_repeated + n_multi_fold + n_leaked + n_unscored = 0")
        )
        .drop("n_scored")
    )


def _load_stage_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model, stage and application."""
    predictions_df = read_table(spark, data_dir, "grid_predictions")
    return predictions_df.groupBy("cell_no", "stage", ID).agg(
        expr("max(int(target = 1)) as defaulted")
    )


def _add_same_as_first(report_df: DataFrame, column: str) -> DataFrame:
    report_df = materialize(report_df)
    first_value = report_df.agg(min_by(column, "cell_no")).scalar()
    return report_df.withColumn("same_as_first", col(column) == first_value)


def _compute_id_checksums(ids_df: DataFrame, group_col: str) -> DataFrame:
    return sorted_checksums(ids_df, group_col, ID, shiftright(ID, 10), ",")


@job
def split_drift_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify by checksum that all models use the same test set, and check that the split is stratified."""
    membership_df = _load_stage_membership(spark, data_dir)
    split_stats_df = membership_df.groupBy("cell_no").agg(
        expr("count_if(stage = 'test') as n_test"),
        expr("count_if(stage = 'oof') as n_train"),
        expr("avg(if(stage = 'test', defaulted, null)) as test_rate"),
        expr("avg(if(stage = 'oof', defaulted, null)) as train_rate"),
    )
    checksums_df = _compute_id_checksums(
        membership_df.filter("stage = 'test'"), "cell_no"
    )
    report_df = split_stats_df.join(checksums_df, "cell_no", "left")
    report_df = report_df.fillna({"test_checksum": EMPTY_CHECKSUM})
    return _add_same_as_first(report_df, "test_checksum").selectExpr(
        "cell_no",
        "n_test",
        "n_train",
        "test_checksum",
        "same_as_first",
        "test_rate",
        "train_rate",
        f"coalesce(abs(test_rate - train_rate) < {MAX_RATE_DRIFT}d, false) as stratified",
    )


@job
def split_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' test sets using an order-independent checksum that scales to any log size."""
    report_df = (
        _load_stage_membership(spark, data_dir)
        .groupBy("cell_no")
        .agg(
            expr("count_if(stage = 'test') as n_test"),
            set_checksum(when(col("stage") == "test", col(ID))).alias("fingerprint"),
        )
    )
    return _add_same_as_first(report_df, "fingerprint")


def _summarise_split(applications_df: DataFrame) -> dict:
    """Return the row counts of the default train/test split and the checksum of its test IDs."""
    labels_df = filter_usable_rows(applications_df).select(ID, TARGET)
    split_df = materialize(
        sampling.assign_train_test_split(
            sampling.add_stratified_order(labels_df, ID, TARGET)
        )
    )
    split_sizes = dict(split_df.groupBy("split").count().collect())
    checksums = dict(
        _compute_id_checksums(split_df.filter("split = 'test'"), "split").collect()
    )
    return {
        "n_train": split_sizes.get("train", 0),
        "n_test": split_sizes.get("test", 0),
        "test_checksum": checksums.get("test", EMPTY_CHECKSUM),
    }


def _upsert_deliveries(
    spark: SparkSession, data_dir: str, applications_df: DataFrame
) -> DataFrame:
    """Return the applications with the latest delivered records upserted by ID."""
    scratch_path = make_scratch_path(spark, "delivered")
    columns = [ID, TARGET, "code_gender"]
    stream_application_upsert(spark, data_dir, output=scratch_path)
    table = get_application_table(
        Output(spark, scratch_path), read_contract(spark, data_dir)
    )
    delivered_df = table.read().select(columns)
    return (
        applications_df.select(columns)
        .join(delivered_df, ID, "left_anti")
        .unionByName(delivered_df)
    )


@job
def split_baseline_check(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str | None = None,
    replace: bool = False,
    deliveries: bool = True,
) -> DataFrame:
    """Compare the train/test split with a stored baseline to detect drift that affects all models.

    The applications' split is saved to ``baseline`` if none exists yet or ``replace`` is set. The
    'rerun' state recomputes the split, and 'delivered' recomputes it after upserting the delivered records.
    """
    applications_df = read_table(spark, data_dir, "applications")
    tasks = {"rerun": lambda: _summarise_split(applications_df)}
    if deliveries:
        tasks["delivered"] = lambda: _summarise_split(
            _upsert_deliveries(spark, data_dir, applications_df)
        )
    summaries = dict(zip(tasks, run_concurrently(spark, *tasks.values())))
    baseline_summary = get_or_create_baseline(
        Output(spark, baseline), summaries["rerun"], replace
    )
    rows = [{"state": state, **summary} for state, summary in summaries.items()]
    return (
        create_literal_table(
            spark,
            rows,
            "state string, n_train bigint, n_test bigint, test_checksum string",
        )
        .withColumn("recorded_n_test", lit(baseline_summary["n_test"]).cast("long"))
        .withColumn("recorded_checksum", lit(baseline_summary["test_checksum"]))
        .withColumn("size_matches", expr("n_test = recorded_n_test"))
        .withColumn("checksum_matches", expr("test_checksum = recorded_checksum"))
        .withColumn("passed", expr("size_matches and checksum_matches"))
    )
