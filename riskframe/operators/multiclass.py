"""Evaluation metrics for multiclass classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from riskframe.functions.values import share


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute the precision, recall and F1 of ``predicted_label`` for each ``label``."""
    confusion_df = predictions.groupBy("label", "predicted_label").count()
    unpivot_sql = """inline(array(
        struct(label, count as actual, 0L as predicted, if(label = predicted_label, count, 0) as hit),
        struct(predicted_label as label, 0L as actual, count as predicted, 0L as hit)))"""
    true_positives, n_actual, n_predicted = map(F.sum, ("hit", "actual", "predicted"))
    return (
        confusion_df.selectExpr(unpivot_sql)
        .groupBy("label")
        .agg(
            n_actual.alias("n"),
            share(true_positives, n_predicted).alias("precision_score"),
            share(true_positives, n_actual).alias("recall_score"),
            share(2 * true_positives, n_actual + n_predicted).alias("f1_score"),
        )
    )


def accuracy(predictions: DataFrame) -> float:
    """Return the fraction of correct predictions, or 0 for empty input."""
    return predictions.agg(avg(expr("int(label = predicted_label)"))).first()[0] or 0.0
