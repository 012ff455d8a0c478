"""Model families, class imbalance strategies, and model fitting on a training set."""

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, get, lit, struct

from riskframe.functions.features import DERIVED_FEATURE_NAMES, validate_source_columns
from riskframe.models.boosting import PARTITION_ROWS as BOOSTING_ROWS
from riskframe.models.boosting import BoostedTrees
from riskframe.models.forest import HistogramForest
from riskframe.models.logistic import NewtonLogistic
from riskframe.models.stages import fit_preprocessing_pipeline, select_source_columns
from riskframe.models.trees import BoostingParams
from riskframe.operators import sampling
from riskframe.operators.balancing import (
    ClassSizes,
    class_weight_column,
    generate_smote_samples,
)
from riskframe.operators.hygiene import filter_usable_rows
from riskframe.runtime import coalesce_for_training, materialize, get_num_partitions
from riskframe.sources.contract import ID, TARGET, ColumnContract

# A compressed row is about 20x larger as a dense vector, so partitions are sized by row count.
ROWS_PER_PARTITION = 200_000


def logistic_regression(total_weight: float, seed: int, **params) -> Estimator:
    """Build a logistic regression that minimises the summed log loss plus half the squared L2 norm.

    MLlib averages the loss, so ``regParam`` is scaled by the total sample weight.
    """
    estimator_params = {
        "regParam": 1 / total_weight,
        "standardization": False,
        **params,
    }
    return LogisticRegression(
        labelCol=TARGET, weightCol="weight", family="binomial", **estimator_params
    )


def newton_logistic(total_weight: float, seed: int, **params) -> Estimator:
    """Build the same logistic regression with a Newton solver, which needs far fewer passes over the data.

    Falls back to the MLlib solver for parameters other than ``maxIter`` and ``tol``.
    """
    mllib_estimator = logistic_regression(total_weight, seed, **params)
    return (
        mllib_estimator
        if params.keys() - {"maxIter", "tol"}
        else NewtonLogistic(mllib_estimator)
    )


def random_forest(total_weight: float, seed: int, **params) -> Estimator:
    """Build a random forest trained in one pass per tree level, falling back to MLlib for unsupported parameters."""
    estimator_params = {"seed": seed, "cacheNodeIds": True, **params}
    mllib_estimator = RandomForestClassifier(
        labelCol=TARGET, weightCol="weight", **estimator_params
    )
    unsupported_params = params.keys() - {"numTrees", "maxDepth", "minInstancesPerNode"}
    # A single tree considers all features at each split, so it also falls back to MLlib.
    return (
        mllib_estimator
        if unsupported_params or mllib_estimator.getNumTrees() < 2
        else HistogramForest(mllib_estimator)
    )


def boosted_trees(
    total_weight: float, seed: int, partition_rows: int = BOOSTING_ROWS, **params
) -> Estimator:
    """Build a histogram-based gradient boosting estimator.

    A tuned fit uses the same partitioning as its tuning trials; an untuned fit is always split.
    """
    tuned_params = params.keys() - {"n_estimators", "max_depth", "learning_rate"}
    return BoostedTrees(
        BoostingParams(seed=seed, **params),
        partition_rows,
        None if tuned_params else ROWS_PER_PARTITION,
    )


@dataclass(frozen=True)
class ModelFamily:
    """An estimator factory with its default parameters and class weighting scheme.

    ``task_rows`` is the minimum number of rows that justifies a separate task for this estimator.
    """

    build: Callable[..., Estimator]
    defaults: dict
    class_weights: Callable[[ClassSizes], tuple[float, float]] = (
        ClassSizes.balanced_weights
    )
    task_rows: int = 3_000


# Add an entry to make another model family available to the grid search and the training job.
MODEL_FAMILIES = {
    "logistic_regression": ModelFamily(
        newton_logistic, {"maxIter": 1000, "tol": 1e-8}, task_rows=8_000
    ),
    "random_forest": ModelFamily(
        random_forest, {"numTrees": 200, "maxDepth": 12, "minInstancesPerNode": 20}
    ),
    "boosted_trees": ModelFamily(
        boosted_trees,
        {"n_estimators": 300, "max_depth": 5, "learning_rate": 0.1},
        ClassSizes.positive_weights,
    ),
}
IMBALANCE_STRATEGIES = ("none", "class_weight", "resample")


def validate_model_and_strategy_names(
    models: Iterable[str], strategies: Iterable[str]
) -> None:
    for kind, names, allowed in (
        ("model", models, MODEL_FAMILIES),
        ("imbalance arm", strategies, IMBALANCE_STRATEGIES),
    ):
        for name in names:
            if name not in allowed:
                raise ValueError(
                    f"There is no {kind} {name!r}; choose from {', '.join(allowed)}."
                )


def prepare_modelling_rows(
    applications: DataFrame, contract: ColumnContract, seed: int = sampling.SEED
) -> DataFrame:
    """Filter to usable applications, select the model source columns and add the stratified sampling order.

    The result is checkpointed in an order that depends only on the ids, which makes seeded
    estimators reproducible.
    """
    validate_source_columns(applications)
    usable_df = select_source_columns(filter_usable_rows(applications), contract)
    parallelism = usable_df.sparkSession.sparkContext.defaultParallelism
    stratified_df = sampling.add_stratified_order(usable_df, ID, TARGET, seed)
    partitioned_df = stratified_df.repartition(
        max(parallelism, usable_df.count() // ROWS_PER_PARTITION), ID
    )
    return materialize(partitioned_df.sortWithinPartitions(ID))


def add_probability(
    model: Transformer, rows: DataFrame, name: str = "probability"
) -> DataFrame:
    """Append the predicted probability of the positive class, leaving the input columns unchanged."""
    positive_probability = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
    return model.transform(rows.withColumn("_given", struct("*"))).select(
        "_given.*", positive_probability.alias(name)
    )


class TrainingSet:
    """A preprocessed dataset shared across fits, with preprocessing fitted on the ``is_train`` rows only."""

    def __init__(
        self,
        rows: DataFrame,
        is_train: Column,
        contract: ColumnContract,
        derived: Sequence[str] = DERIVED_FEATURE_NAMES,
        seed: int = sampling.SEED,
    ):
        self.seed = seed
        self.sizes = ClassSizes.of(rows.filter(is_train))
        if not sum(self.sizes):
            raise ValueError("There are no usable training rows.")
        self.preparation = fit_preprocessing_pipeline(
            rows.filter(is_train), contract, derived
        )
        self.prepared = materialize(
            self.preparation.transform(rows).select(
                ID, TARGET, "features", is_train.alias("is_train")
            )
        )
        self.vectors = self.prepared.filter("is_train").drop("is_train")
        self.held_out = self.prepared.filter("not is_train").drop("is_train")
        self._resampled = None
        self._lock = threading.Lock()

    def resampled(self) -> DataFrame:
        """Return the training rows plus SMOTE samples, which are generated once and used only for fitting."""
        with self._lock:
            if self._resampled is None:
                arrays_df = self.vectors.withColumn(
                    "features", vector_to_array("features")
                )
                synthetic_df = generate_smote_samples(
                    arrays_df, self.sizes, seed=self.seed
                )
                synthetic_df = synthetic_df.repartition(
                    get_num_partitions(self.vectors), "synthetic_no"
                )
                synthetic_df = synthetic_df.sortWithinPartitions("synthetic_no").select(
                    TARGET, array_to_vector("features").alias("features")
                )
                self._resampled = self.vectors.drop(ID).unionByName(
                    materialize(synthetic_df)
                )
        return self._resampled

    def weighted(self, model: str, strategy: str) -> tuple[DataFrame, float]:
        """Return the weighted training rows and their total weight.

        An imbalance strategy either applies class weights or resamples, never both.
        """
        validate_model_and_strategy_names([model], [strategy])
        train_df = self.vectors
        class_sizes = self.sizes
        weights = (1.0, 1.0)
        if strategy == "class_weight":
            weights = MODEL_FAMILIES[model].class_weights(class_sizes)
        elif strategy == "resample" and min(class_sizes) > 1:
            train_df = self.resampled()
            class_sizes = ClassSizes(max(class_sizes), max(class_sizes))
        total_weight = (
            class_sizes.negatives * weights[0] + class_sizes.positives * weights[1]
        )
        return train_df.withColumn("weight", class_weight_column(weights)), total_weight

    def fit(self, model: str, strategy: str = "none", **params) -> Model:
        """Fit a classifier on the preprocessed feature vectors."""
        train_df, total_weight = self.weighted(model, strategy)
        family = MODEL_FAMILIES[model]
        train_df = coalesce_for_training(train_df, sum(self.sizes), family.task_rows)
        return family.build(
            total_weight, self.seed, **{**family.defaults, **params}
        ).fit(train_df)

    def pipeline(self, classifier: Model) -> PipelineModel:
        """Chain the preprocessing stages and ``classifier`` into a model that scores raw applications."""
        return PipelineModel([*self.preparation.stages, classifier])
