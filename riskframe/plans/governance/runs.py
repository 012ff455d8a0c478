"""Rank tracked runs and evaluate candidates against the two promotion gates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskframe.functions.times import to_micros
from riskframe.functions.values import finite_or_null
from riskframe.operators import gates
from riskframe.operators.asof import asof_join
from riskframe.operators.ordered import add_row_number
from riskframe.plans import job
from riskframe.runtime import materialize
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

COMPARED_METRICS = (
    "roc_auc",
    "pr_auc",
    "precision_score",
    "recall_score",
    "f1_score",
    "threshold",
    "expected_cost",
)
VERSIONS_SCHEMA = "version_no bigint, run_id bigint"


def _read_candidate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs").filter("run_kind = 'candidate'")


@job
def run_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs in each training or tuning sweep by average precision and flag the champion."""
    passthrough_cols = ["model", "imbalance", *COMPARED_METRICS]
    runs_df = (
        read_table(spark, data_dir, "training_runs")
        .filter("run_kind in ('grid', 'trial')")
        .withColumns({metric: finite_or_null(metric) for metric in COMPARED_METRICS})
        .select("run_id", "sweep_id", "started_at", *passthrough_cols)
    )
    sort_order = [
        coalesce(-col("pr_auc"), lit(math.inf)),
        to_micros("started_at"),
        "run_id",
    ]
    return add_row_number(
        runs_df, ["sweep_id"], sort_order, "place", stage=False
    ).selectExpr(
        "run_id",
        "sweep_id",
        "int(place) as rank_no",
        "place = 1 and pr_auc is not null as is_champion",
        *passthrough_cols,
    )


@job
def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every candidate against each absolute quality threshold."""
    return gates.build_gate_report(_read_candidate_runs(spark, data_dir))


@job
def incumbent_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every candidate with the model that was in production when its run started."""
    runs_df = read_table(spark, data_dir, "training_runs")
    versions_df = read_table(spark, data_dir, "model_bundles").select(
        "model_version", "run_id"
    )
    scores_df = runs_df.join(versions_df, "run_id").select(
        "model_version", finite_or_null("pr_auc").alias("pr_auc")
    )
    production_history_df = (
        read_table(spark, data_dir, "alias_moves")
        .filter(col("alias_name") == gates.PRODUCTION_ALIAS)
        .join(scores_df, "model_version", "left")
        .selectExpr("moved_at as at", "move_id as id", "model_version", "pr_auc")
    )
    candidates_df = _read_candidate_runs(spark, data_dir).select(
        col("started_at").alias("at"),
        col("run_id").alias("id"),
        finite_or_null("pr_auc").alias("pr_auc"),
    )
    beats_incumbent = col("match").isNull() | gates.beats_incumbent(
        col("pr_auc"), col("match.pr_auc")
    )
    return asof_join(
        candidates_df, production_history_df, [], to_micros("at"), col("id")
    ).select(
        col("id").alias("run_id"),
        "pr_auc",
        col("match.model_version").alias("incumbent_version"),
        col("match.pr_auc").alias("incumbent_pr_auc"),
        beats_incumbent.alias("beats_incumbent"),
    )


@job
def promotion_replay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the promotion history by replaying candidates through both gates from an empty registry.

    A single commit appends new promotions to the ``versions`` table and points ``aliases`` at the
    latest version. A rerun with no new promotions writes nothing.
    """
    history_df = materialize(
        gates.replay_promotions(_read_candidate_runs(spark, data_dir))
    )
    promotions_df = history_df.filter("version_no is not null").select(
        "version_no", "run_id"
    )
    registry = Output(spark, output)
    existing_versions_df = registry.read_appended("versions", VERSIONS_SCHEMA)
    if registry.commits and not existing_versions_df.exceptAll(promotions_df).isEmpty():
        raise ValueError(
            f"The runs contradict the versions already recorded at {registry.root}."
        )
    new_versions_df = promotions_df.join(
        existing_versions_df, "version_no", "left_anti"
    )
    if not new_versions_df.isEmpty():
        production_alias_df = promotions_df.agg(
            lit(gates.PRODUCTION_ALIAS).alias("alias_name"),
            F.max("version_no").alias("version_no"),
        )
        registry.publish(versions=new_versions_df, aliases=production_alias_df)
    return history_df
