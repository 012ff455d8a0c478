"""Exact ranking metrics, confusion counts and cost-based thresholds.

All metrics derive from one score curve: the cumulative positive and negative counts per group over
the distinct probabilities, in descending order. Tied rows are aggregated before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from riskframe.functions.values import share
from riskframe.operators.ordered import add_running_sums

# The cost of a false negative (a missed default) relative to a false positive, and the fallback threshold.
FALSE_NEGATIVE_COST = 10.0
DEFAULT_THRESHOLD = 0.5


def scored(predictions: DataFrame) -> DataFrame:
    """Filter to valid predictions: those with a binary target and a probability in [0, 1]."""
    return predictions.filter("target in (0, 1) and probability between 0 and 1")


def class_counts() -> list[Column]:
    return [expr("sum(target) as positives"), expr("sum(1 - target) as negatives")]


def build_score_curve(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the confusion counts per group, using each distinct ``probability`` as the threshold."""
    return add_confusion_counts(
        predictions.groupBy(*group_columns, "probability").agg(*class_counts()),
        group_columns,
    )


def add_confusion_counts(
    counts_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Add ``tp``, ``fp``, ``fn`` and ``tn`` to per-probability ``positives`` and ``negatives``."""
    cumulative_df = add_running_sums(
        counts_df, group_columns, [-col("probability")], ["positives", "negatives"]
    )
    return cumulative_df.selectExpr(
        *counts_df.columns,
        "cum_positives as tp",
        "cum_negatives as fp",
        "total_positives - cum_positives as fn",
        "total_negatives - cum_negatives as tn",
    )


def roc_auc() -> Column:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return expr(
        "try_divide(sum(negatives * (tp - positives / 2)), double(max(tp)) * max(fp)) as roc_auc"
    )


def average_precision() -> Column:
    """Return the mean precision at each positive example's probability, without interpolation."""
    return expr("try_divide(sum(positives * (tp / (tp + fp))), max(tp)) as pr_auc")


def misclassification_cost(miss_cost: float | Column = FALSE_NEGATIVE_COST) -> Column:
    return (col("fn") * miss_cost + col("fp")).cast("double")


def analytic_threshold(
    miss_cost: float | Column = FALSE_NEGATIVE_COST,
) -> float | Column:
    """Return the cost-minimising threshold for a perfectly calibrated model."""
    return 1 / (1 + miss_cost)


def min_cost_point(miss_cost: float = FALSE_NEGATIVE_COST) -> Column:
    """Return the curve's minimum-cost point as a struct, breaking ties by the highest threshold."""
    return F.min(
        struct(
            misclassification_cost(miss_cost).alias("expected_cost"),
            (-col("probability")).alias("descending"),
            col("probability").alias("threshold"),
            "fn",
            "fp",
        )
    )


def _count_where(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def cost_at_threshold(
    threshold: float | Column, miss_cost: float = FALSE_NEGATIVE_COST
) -> Column:
    """Return the misclassification cost at an arbitrary threshold, or 0 for an empty group."""
    predicted_positive = col("probability") >= threshold
    return _count_where(~predicted_positive, "positives") * miss_cost + _count_where(
        predicted_positive, "negatives"
    )


def compute_curve_metrics(
    curve_df: DataFrame,
    group_columns: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
    miss_cost: float = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Compute each group's ranking metrics and its classification metrics at ``threshold``."""
    predicted_positive = col("probability") >= threshold
    aggregated_df = curve_df.groupBy(*group_columns).agg(
        roc_auc(),
        average_precision(),
        _count_where(~predicted_positive, "negatives").alias("tn"),
        _count_where(predicted_positive, "negatives").alias("fp"),
        _count_where(~predicted_positive, "positives").alias("fn"),
        _count_where(predicted_positive, "positives").alias("tp"),
        F.max(lit(threshold)).alias("threshold"),
    )
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    return aggregated_df.select(
        *group_columns,
        "roc_auc",
        "pr_auc",
        share(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        share(tp, tp + fp).alias("precision_score"),
        share(tp, tp + fn).alias("recall_score"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        tn,
        fp,
        fn,
        tp,
        misclassification_cost(miss_cost).alias("expected_cost"),
        "threshold",
    )


def evaluate(
    predictions: DataFrame,
    group_columns: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
    miss_cost: float = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Evaluate ``probability`` against ``target``, returning one row of metrics per group."""
    return compute_curve_metrics(
        build_score_curve(predictions, group_columns),
        group_columns,
        threshold,
        miss_cost,
    )


def choose_threshold(
    predictions: DataFrame, miss_cost: float = FALSE_NEGATIVE_COST
) -> float:
    """Return the observed probability that minimises misclassification cost as a threshold."""
    best_point = (
        build_score_curve(predictions, []).agg(min_cost_point(miss_cost)).first()[0]
    )
    if best_point is None:
        raise ValueError("A threshold cannot be chosen without predictions.")
    return best_point.threshold
