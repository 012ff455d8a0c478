"""Cleaning and deduplication of loan descriptions into one labelled example per distinct text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from riskframe.functions.text import normalize_text, strip_whitespace
from riskframe.operators.lookup import lookup_join
from riskframe.runtime import materialize, ship_package

OTHER_LABEL = "other"
MIN_CLASS_SIZE = 500


def clean_loans(loans: DataFrame) -> DataFrame:
    """Return ``loan_id, clean_text, label`` for loans with a purpose and non-empty cleaned text.

    Supports both batch and streaming DataFrames.
    """
    ship_package(loans.sparkSession)
    return (
        loans.filter("description is not null and purpose is not null")
        .select(
            "loan_id",
            normalize_text(col("description")).alias("clean_text"),
            strip_whitespace(col("purpose")).alias("label"),
        )
        .filter("clean_text != ''")
    )


def deduplicate_by_text(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per text, with a null ``label`` if labels conflict. Input loans must be unique."""
    return cleaned_df.groupBy("clean_text").agg(
        expr("if(min(label) = max(label), min(label), null) as label"),
        count("*").alias("n_loans"),
        F.min("loan_id").alias("first_loan_id"),
    )


def merge_texts(parts: DataFrame) -> DataFrame:
    """Merge partial ``deduplicate_by_text`` results computed over disjoint sets of loans."""
    return parts.groupBy("clean_text").agg(
        expr(
            "if(every(label is not null) and min(label) = max(label), min(label), null) as label"
        ),
        F.sum("n_loans").alias("n_loans"),
        F.min("first_loan_id").alias("first_loan_id"),
    )


def merge_rare_labels(
    texts: DataFrame, min_class_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Relabel classes smaller than ``min_class_size`` as 'other'; ``merged`` flags the changed rows."""
    texts = materialize(texts)
    frequent_labels_df = (
        texts.groupBy("label").count().filter(col("count") >= min_class_size)
    )
    is_rare = col("count").isNull()
    return (
        lookup_join(texts, frequent_labels_df, ["label"], ["clean_text"], "left")
        .withColumn("merged", is_rare & (col("label") != OTHER_LABEL))
        .withColumn("label", when(is_rare, OTHER_LABEL).otherwise(col("label")))
        .drop("count")
    )
