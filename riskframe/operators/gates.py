"""Model promotion rules, evaluated on the training run and alias move tables."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from riskframe.functions.times import to_micros
from riskframe.functions.values import finite_or_null
from riskframe.operators.ordered import add_preceding_max, add_row_number
from riskframe.runtime import materialize

PRODUCTION_ALIAS = "production"
# Absolute quality thresholds; a value equal to its threshold passes.
METRIC_MINIMUMS = {"roc_auc": 0.75, "recall_score": 0.50, "precision_score": 0.12}


def meets_minimum(metric: str, minimum: float) -> Column:
    """Check whether a metric is at least ``minimum``; null and non-finite values fail."""
    return coalesce(finite_or_null(metric) >= minimum, lit(False))


def passes_gate(minimums: dict[str, float] = METRIC_MINIMUMS) -> Column:
    return reduce(
        operator.and_,
        (meets_minimum(*criterion) for criterion in minimums.items()),
        lit(True),
    )


def beats_incumbent(pr_auc: Column, incumbent_pr_auc: Column) -> Column:
    """Check whether ``pr_auc`` is non-null and the incumbent's score is either strictly lower or null."""
    return pr_auc.isNotNull() & coalesce(pr_auc > incumbent_pr_auc, lit(True))


def build_gate_report(
    runs: DataFrame, minimums: dict[str, float] = METRIC_MINIMUMS
) -> DataFrame:
    """Return one row per run and criterion, evaluating every criterion even if an earlier one failed."""
    criteria = [
        struct(
            lit(metric).alias("criterion"),
            finite_or_null(metric).alias("observed"),
            lit(minimum).alias("minimum"),
            meets_minimum(metric, minimum).alias("passed"),
        )
        for metric, minimum in minimums.items()
    ]
    return runs.select(
        "run_id", inline(array(*criteria)), passes_gate(minimums).alias("gate_passed")
    )


def get_current_aliases(alias_moves: DataFrame) -> DataFrame:
    """Return the most recently assigned ``model_version`` for each ``alias_name``."""
    latest_version = max_by("model_version", struct("moved_at", "move_id"))
    return alias_moves.groupBy("alias_name").agg(latest_version.alias("model_version"))


def replay_promotions(candidates: DataFrame) -> DataFrame:
    """Replay both promotion gates to get each candidate's ``outcome``, ``incumbent_run_id`` and ``version_no``.

    No sequential processing is needed: the incumbent is the best earlier run that passed the quality
    gate (the earliest on ties), which can be computed as a running maximum.
    """
    started_micros = to_micros("started_at")
    ranking_key = struct(
        coalesce(finite_or_null("pr_auc"), lit(-math.inf)).alias("pr_auc"),
        (-started_micros).alias("seniority"),
        (-col("run_id")).alias("precedence"),
        "run_id",
    )
    runs_df = candidates.select(
        "run_id",
        started_micros.alias("started"),
        when(passes_gate(), ranking_key).alias("standing"),
    )
    outcomes_df = materialize(
        add_preceding_max(
            runs_df, [], ["started", "run_id"], "standing", "incumbent"
        ).selectExpr(
            "run_id",
            """case when standing is null then 'failed_gate'
                    when incumbent is null or standing.pr_auc > incumbent.pr_auc then 'promoted'
                    else 'not_better' end as outcome""",
            "incumbent.run_id as incumbent_run_id",
            "started",
        )
    )
    is_promoted = col("outcome") == "promoted"
    versions_df = add_row_number(
        outcomes_df.filter(is_promoted),
        [],
        ["started", "run_id"],
        "version_no",
        stage=False,
    )
    return versions_df.unionByName(
        outcomes_df.filter(~is_promoted), allowMissingColumns=True
    ).drop("started")
