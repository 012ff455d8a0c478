"""Metrics, curves and thresholds for the models in the prediction log. Rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, bround, col, expr, inline, lit, struct

from riskframe.functions.values import share
from riskframe.operators import gates, ranking
from riskframe.operators.binned_ranking import approximate_metrics
from riskframe.operators.lookup import lookup_join
from riskframe.operators.quantiles import quantile_bins
from riskframe.operators.ranking import DEFAULT_THRESHOLD, FALSE_NEGATIVE_COST
from riskframe.plans import job
from riskframe.runtime import materialize
from riskframe.sources.contract import ID
from riskframe.sources.tables import read_table

FALSE_NEGATIVE_COSTS = (1, 2, 5, 10, 20, 50)
UNKNOWN_SEGMENT = "(unknown)"


def _load_predictions(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    predictions_df = ranking.scored(read_table(spark, data_dir, "grid_predictions"))
    return predictions_df.filter(col("stage") == stage) if stage else predictions_df


def _build_oof_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.build_score_curve(
        _load_predictions(spark, data_dir, "oof"), ["cell_no"]
    )


def _select_oof_thresholds(
    spark: SparkSession, data_dir: str, miss_cost: float
) -> DataFrame:
    min_cost_df = (
        _build_oof_curve(spark, data_dir)
        .groupBy("cell_no")
        .agg(ranking.min_cost_point(miss_cost).alias("best"))
    )
    return min_cost_df.selectExpr(
        "cell_no", "best.threshold", "best.expected_cost as oof_cost"
    )


@job
def evaluate_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    miss_cost: float = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Compute exact ranking and classification metrics for every model and stage."""
    return ranking.evaluate(
        _load_predictions(spark, data_dir), ["cell_no", "stage"], threshold, miss_cost
    )


@job
def cost_curve(
    spark: SparkSession, data_dir: str, *, miss_cost: float = FALSE_NEGATIVE_COST
) -> DataFrame:
    """Compute the confusion matrix, cost, precision and recall at every out-of-fold score threshold."""
    return _build_oof_curve(spark, data_dir).select(
        "cell_no",
        col("probability").alias("threshold"),
        "tp",
        "fp",
        "fn",
        "tn",
        ranking.misclassification_cost(miss_cost).alias("expected_cost"),
        share("tp", expr("tp + fp")).alias("precision_score"),
        share("tp", expr("tp + fn")).alias("recall_score"),
    )


@job
def cost_optimal_threshold(
    spark: SparkSession, data_dir: str, *, miss_cost: float = FALSE_NEGATIVE_COST
) -> DataFrame:
    """Select each model's minimum-cost threshold out of fold and evaluate its cost on the test set."""
    oof_thresholds_df = materialize(_select_oof_thresholds(spark, data_dir, miss_cost))
    test_df = _load_predictions(spark, data_dir, "test").selectExpr(
        "cell_no", ID, "probability", "target as positives", "1 - target as negatives"
    )
    thresholds = {
        "test_cost": col("threshold"),
        "test_cost_at_half": DEFAULT_THRESHOLD,
        "test_cost_analytic": ranking.analytic_threshold(miss_cost),
    }
    costs_df = (
        lookup_join(test_df, oof_thresholds_df, ["cell_no"], [ID])
        .groupBy("cell_no")
        .agg(
            *(
                ranking.cost_at_threshold(threshold, miss_cost).alias(name)
                for name, threshold in thresholds.items()
            )
        )
    )
    return oof_thresholds_df.join(costs_df, "cell_no", "left").fillna(
        0.0, list(thresholds)
    )


@job
def cost_ratio_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    miss_costs: Sequence[int] = FALSE_NEGATIVE_COSTS,
) -> DataFrame:
    """Show how the minimum-cost threshold varies with the cost of a false negative (missed default)."""
    cost_scenarios = [
        struct(
            lit(miss_cost).alias("cost_fn"),
            ranking.min_cost_point(miss_cost).alias("best"),
        )
        for miss_cost in miss_costs
    ]
    return (
        _build_oof_curve(spark, data_dir)
        .groupBy("cell_no")
        .agg(array(*cost_scenarios).alias("options"))
        .select("cell_no", inline("options"))
        .select(
            "cell_no",
            "cost_fn",
            "best.threshold",
            "best.fn",
            "best.fp",
            "best.expected_cost",
        )
        .withColumn("analytic_threshold", ranking.analytic_threshold(col("cost_fn")))
    )


@job
def fold_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validation objective: average precision per fold and its mean per model."""
    fold_keys = ["cell_no", "fold"]
    return (
        ranking.build_score_curve(
            _load_predictions(spark, data_dir, "oof").filter("fold is not null"),
            fold_keys,
        )
        .groupBy(*fold_keys)
        .agg(
            expr("max(tp + fp) as n"),
            expr("max(tp) as n_positive"),
            ranking.average_precision(),
        )
        .withColumn("mean_pr_auc", avg("pr_auc").over(Window.partitionBy("cell_no")))
    )


@job
def champion_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged model with the best test average precision, with its threshold and gate result."""
    test_curve_df = ranking.build_score_curve(
        _load_predictions(spark, data_dir, "test"), ["cell_no"]
    )
    thresholds_df = _select_oof_thresholds(spark, data_dir, FALSE_NEGATIVE_COST)
    candidate_curves_df = lookup_join(
        test_curve_df, thresholds_df, ["cell_no"], ["probability"]
    )
    # Round to 12 decimal places so that equal models tie regardless of floating-point summation order.
    sort_order = [bround("pr_auc", 12).desc(), "cell_no"]
    return (
        ranking.compute_curve_metrics(
            candidate_curves_df, ["cell_no"], col("threshold")
        )
        .filter("roc_auc is not null")
        .orderBy(*sort_order)
        .limit(1)
        .select(
            "cell_no",
            "threshold",
            "roc_auc",
            "pr_auc",
            "precision_score",
            "recall_score",
            "expected_cost",
            gates.passes_gate().alias("gate_passed"),
        )
    )


@job
def segment_metrics(
    spark: SparkSession, data_dir: str, *, segment: str = "organization_type"
) -> DataFrame:
    """Compute ROC AUC and predicted versus observed default rates per model and segment."""
    segments_df = read_table(spark, data_dir, "applications").select(
        ID, col(segment).cast("string").alias("segment")
    )
    predictions_df = _load_predictions(spark, data_dir).select(
        ID, "cell_no", "target", "probability"
    )
    segmented_df = predictions_df.join(segments_df, ID, "left")
    return (
        ranking.build_score_curve(
            segmented_df.fillna({"segment": UNKNOWN_SEGMENT}), ["cell_no", "segment"]
        )
        .groupBy("cell_no", "segment")
        .agg(
            expr("max(tp + fp) as n"),
            expr("max(tp) / max(tp + fp) as target_rate"),
            expr(
                "sum(probability * (positives + negatives)) / max(tp + fp) as mean_probability"
            ),
            ranking.roc_auc(),
        )
    )


@job
def calibration_by_decile(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compare predicted and observed default rates across quantile bins of the out-of-fold scores."""
    scores_df = _load_predictions(spark, data_dir, "oof").withColumnRenamed(
        "probability", "value"
    )
    return quantile_bins(scores_df, ["cell_no"], bins).withColumnRenamed(
        "mean_value", "mean_probability"
    )


@job
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ranking metrics and minimum-cost threshold from a score histogram."""
    return approximate_metrics(_load_predictions(spark, data_dir), ["cell_no"])
