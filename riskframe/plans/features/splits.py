"""Reproducible stratified splits, folds, samples and class weights for the usable applications."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import sampling
from riskframe.operators.balancing import ClassSizes, class_weight_column
from riskframe.operators.hygiene import filter_usable_rows
from riskframe.operators.sampling import SEED
from riskframe.plans import job
from riskframe.sources.contract import ID, TARGET
from riskframe.sources.tables import read_table


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_rows(read_table(spark, data_dir, "applications")).select(
        ID, TARGET
    )


def _load_ordered_labels(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return sampling.add_stratified_order(
        _load_labels(spark, data_dir), ID, TARGET, seed
    )


@job
def stratified_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the applications as a test set, stratified by target."""
    return sampling.assign_train_test_split(
        _load_ordered_labels(spark, data_dir, seed), test_share
    ).drop(*sampling.SAMPLING_ORDER_COLUMNS)


@job
def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the applications to shuffled, equal-sized folds, stratified by target."""
    return _load_ordered_labels(spark, data_dir, seed).select(
        ID, TARGET, sampling.fold_index(folds).alias("fold")
    )


@job
def stratified_subsample(
    spark: SparkSession, data_dir: str, *, share: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Flag an exact fraction of the applications as a subsample for faster tuning, stratified by target."""
    return sampling.draw(
        _load_ordered_labels(spark, data_dir, seed), share, "picked"
    ).drop(*sampling.SAMPLING_ORDER_COLUMNS)


@job
def class_weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights so that defaulted and repaid applications have equal total weight."""
    labels_df = _load_labels(spark, data_dir)
    class_sizes = ClassSizes.of(labels_df)
    return labels_df.withColumns(
        {
            "balanced_weight": class_weight_column(class_sizes.balanced_weights()),
            "positive_weight": class_weight_column(class_sizes.positive_weights()),
        }
    )
