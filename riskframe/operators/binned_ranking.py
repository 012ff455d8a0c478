"""Approximate ranking metrics from a fixed-bin histogram, with guaranteed error bounds.

The histogram is aggregated map-side, so the shuffle size does not grow with the prediction log. Only
the order of rows within a bin is unknown, which gives lower and upper bounds for each metric. A group
whose bounds are too wide, because its scores are concentrated in a few bins, is recomputed exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskframe.operators import ranking
from riskframe.operators.lookup import lookup_join
from riskframe.runtime import materialize

BINS_PER_LOG_ODDS = 512
ROC_TOLERANCE = 0.002
PR_TOLERANCE = 0.01
COST_TOLERANCE = 0.01


def approximate_metrics(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute exact counts, approximate ``roc_auc`` and ``pr_auc``, and a near-minimum-cost ``threshold`` per group."""
    log_odds_sql = (
        "ln(greatest(probability, 1e-16)) - ln(greatest(1 - probability, 1e-16))"
    )
    metrics_df = materialize(
        _compute_binned_metrics(
            predictions, group_columns, f"floor({BINS_PER_LOG_ODDS} * ({log_odds_sql}))"
        )
    )
    out_of_tolerance_df = metrics_df.filter("not proven")
    if not out_of_tolerance_df.isEmpty():
        recompute_df = lookup_join(
            predictions,
            out_of_tolerance_df,
            group_columns,
            predictions.columns,
            "left_semi",
        )
        metrics_df = metrics_df.filter("proven").unionByName(
            _compute_binned_metrics(recompute_df, group_columns, "probability")
        )
    return metrics_df.drop("proven")


def _compute_binned_metrics(
    predictions: DataFrame, group_columns: Sequence[str], bin_sql: str
) -> DataFrame:
    histogram_df = predictions.groupBy(*group_columns, expr(bin_sql).alias("bin")).agg(
        *ranking.class_counts(),
        expr("min(probability) < max(probability) as blurred"),
        expr("min(probability) as probability"),
    )
    ambiguous_negatives = "if(blurred, negatives, 0)"
    max_precision = f"try_divide(tp, tp + fp - {ambiguous_negatives})"
    min_precision = (
        "if(blurred, (tp - positives + 1) / (tp - positives + 1 + fp), tp / (tp + fp))"
    )
    summary_df = (
        ranking.add_confusion_counts(histogram_df, group_columns)
        .groupBy(*group_columns)
        .agg(
            expr("max(tp + fp) as n"),
            expr("max(tp) as n_positive"),
            ranking.roc_auc(),
            ranking.average_precision(),
            ranking.min_cost_point().alias("best"),
            expr(f"sum(positives / 2 * {ambiguous_negatives}) as pairs_slack"),
            expr(
                f"sum(positives * ({max_precision} - {min_precision})) as precision_slack"
            ),
            F.min(ranking.misclassification_cost() - expr(ambiguous_negatives)).alias(
                "cost_floor"
            ),
        )
    )
    within_tolerance = expr(
        f"""pairs_slack <= {ROC_TOLERANCE}d * n_positive * (n - n_positive)
        and coalesce(precision_slack, 0) <= {PR_TOLERANCE}d * n_positive
        and best.expected_cost <= {1 + COST_TOLERANCE}d * cost_floor + {ranking.FALSE_NEGATIVE_COST}d"""
    )
    return summary_df.select(
        *group_columns,
        "n",
        "n_positive",
        "roc_auc",
        "pr_auc",
        "best.threshold",
        within_tolerance.alias("proven"),
    )
