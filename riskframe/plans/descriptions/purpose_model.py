"""Text classifier that predicts a loan's purpose from the borrower's description."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from riskframe.functions.text import words
from riskframe.operators.multiclass import accuracy, classification_report
from riskframe.operators.sampling import SEED
from riskframe.operators.texts import MIN_CLASS_SIZE
from riskframe.plans import job
from riskframe.plans.descriptions.curation import split_texts
from riskframe.runtime import parallel_map, materialize, spread
from riskframe.sources.outputs import Output

HASH_BUCKETS = 2**16
SMOOTHING_GRID = (0.03, 0.3)


@job
def purpose_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    min_class_size: int = MIN_CLASS_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Classify every curated text using naive Bayes on hashed unigrams and bigrams.

    The model is fitted on the 'train' split in a single pass, and smoothing is tuned on the 'val' split.
    Per-class precision, recall and F1 on the 'test' split are published as ``test_report``.
    """
    curated_df = spread(materialize(split_texts(spark, data_dir, min_class_size, seed)))
    bigram_transformer = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, binary=True, inputCol="terms", outputCol="features"
    )
    terms_df = bigram_transformer.transform(
        curated_df.withColumn("words", words(col("clean_text")))
    )
    terms_df = terms_df.select(
        *curated_df.columns, concat("words", "pairs").alias("terms")
    )
    examples_df = materialize(hashing_tf.transform(terms_df).drop("terms"))
    train_df = examples_df.filter("split = 'train'")
    if train_df.isEmpty():
        raise ValueError("There are no curated training texts.")
    indexer = StringIndexer(inputCol="label", outputCol="class_no").fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )

    def fit_and_evaluate(smoothing: float) -> tuple[float, DataFrame]:
        model = NaiveBayes(labelCol="class_no", smoothing=smoothing).fit(
            indexer.transform(train_df)
        )
        predictions_df = label_decoder.transform(model.transform(examples_df))
        return accuracy(predictions_df.filter("split = 'val'")), predictions_df

    _, best_df = max(
        parallel_map(spark, fit_and_evaluate, SMOOTHING_GRID),
        key=lambda result: result[0],
    )
    Output(spark, output).publish(
        test_report=classification_report(best_df.filter("split = 'test'"))
    )
    return best_df.select("clean_text", "label", "split", "predicted_label")
