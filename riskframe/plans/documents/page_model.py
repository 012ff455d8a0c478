"""Image classifier that predicts the class of a scanned page."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.operators import pages
from riskframe.operators.multiclass import accuracy, classification_report
from riskframe.plans import job
from riskframe.plans.documents import inventory
from riskframe.runtime import coalesce_for_training, parallel_map, materialize
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

PENALTY_GRID = (0.01, 0.3)


@job
def document_classifier(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify the held-out pages using multinomial logistic regression on layout features.

    Pages are deduplicated to prevent leakage between training and evaluation. Regularisation
    strength is tuned on the validation split, and per-class metrics on the test split are
    published as ``test_report``.
    """
    scans_df = pages.in_splits(read_table(spark, data_dir, "document_scans"))
    examples_df = inventory.usable_pages(pages.with_status(pages.with_layout(scans_df)))
    examples_df = materialize(
        examples_df.select(
            "scan_id",
            "source_split",
            "label",
            array_to_vector("layout").alias("features"),
        )
    )
    train_df, holdout_df = (
        examples_df.filter(f"source_split {op} 'train'") for op in ("=", "!=")
    )
    train_count = train_df.count()
    if not train_count:
        raise ValueError("There are no usable training pages.")

    def fit_and_evaluate(reg_param: float) -> tuple[float, DataFrame]:
        estimator = LogisticRegression(
            family="multinomial", regParam=reg_param, maxIter=40, tol=1e-4
        )
        predictions_df = estimator.fit(
            coalesce_for_training(train_df, train_count)
        ).transform(holdout_df)
        predictions_df = predictions_df.withColumn(
            "predicted_label", col("prediction").cast("long")
        )
        return (
            accuracy(predictions_df.filter("source_split = 'validation'")),
            predictions_df,
        )

    _, best_df = max(
        parallel_map(spark, fit_and_evaluate, PENALTY_GRID),
        key=lambda result: result[0],
    )
    Output(spark, output).publish(
        test_report=classification_report(best_df.filter("source_split = 'test'"))
    )
    return best_df.select("scan_id", "source_split", "label", "predicted_label")
