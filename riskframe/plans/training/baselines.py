"""Baseline jobs that fit individual models and return their predictions, coefficients or metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.functions.features import (
    DERIVED_FEATURE_NAMES,
    validate_source_columns,
    add_derived_features,
)
from riskframe.models.bundle import Bundle
from riskframe.models.fitting import TrainingSet, logistic_regression, add_probability
from riskframe.models.stages import Preparer, get_model_feature_groups
from riskframe.operators import validation
from riskframe.operators.balancing import ClassSizes
from riskframe.operators.hygiene import filter_usable_rows
from riskframe.operators.ranking import DEFAULT_THRESHOLD
from riskframe.operators.sampling import SEED
from riskframe.plans import job
from riskframe.plans.training.experiment import Experiment
from riskframe.runtime import (
    parallel_map,
    create_literal_table,
    materialize,
    make_scratch_path,
    spread,
)
from riskframe.sources.contract import ID, TARGET, FeatureGroups, read_contract
from riskframe.sources.synthetic import generate_synthetic_applications
from riskframe.sources.tables import read_table

BASELINE_MODEL = "logistic_regression"


def _score_all(spark: SparkSession, data_dir: str, model: str, seed: int) -> DataFrame:
    experiment = Experiment.over(spark, data_dir, seed)
    scored_df = add_probability(experiment.fit(model), experiment.training.prepared)
    return scored_df.selectExpr(
        ID, TARGET, "if(is_train, 'train', 'test') as split", "probability"
    )


@job
def logistic_baseline(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Fit a logistic regression on the training split and score every usable application."""
    return _score_all(spark, data_dir, BASELINE_MODEL, seed)


@job
def random_forest_model(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Fit a 200-tree random forest on the training split and score every usable application."""
    return _score_all(spark, data_dir, "random_forest", seed)


@job
def boosted_trees_model(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Fit 300 boosted trees on the training split and score every usable application."""
    return _score_all(spark, data_dir, "boosted_trees", seed)


@job
def out_of_fold_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = BASELINE_MODEL,
    arm: str = "none",
    params: dict | None = None,
    folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Score every usable application with a model and preprocessing fitted only on the other folds."""
    experiment = Experiment.over(spark, data_dir, seed)
    return experiment.out_of_fold(experiment.line, folds, model, arm, **(params or {}))


@job
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the log odds of default per standard deviation of each derived feature."""
    df = filter_usable_rows(read_table(spark, data_dir, "applications"))
    validate_source_columns(df)
    df = materialize(
        spread(add_derived_features(df).select(TARGET, *DERIVED_FEATURE_NAMES))
    )
    class_sizes, weights = ClassSizes.of(df), {}
    if all(class_sizes):
        preparer = Preparer(FeatureGroups(numeric=DERIVED_FEATURE_NAMES)).fit(df)
        features_df = preparer.transform(df).withColumn("weight", lit(1.0))
        fitted_model = logistic_regression(
            sum(class_sizes), SEED, maxIter=1000, tol=1e-13
        ).fit(features_df)
        coefficients = dict(
            zip(preparer.feature_names(), fitted_model.coefficients.toArray().tolist())
        )
        weights = {
            **dict.fromkeys(DERIVED_FEATURE_NAMES, 0.0),
            **coefficients,
            "intercept": fitted_model.intercept,
        }
    return create_literal_table(spark, weights.items(), "term string, weight double")


@job
def feature_ablation(
    spark: SparkSession, data_dir: str, *, model: str = BASELINE_MODEL, seed: int = SEED
) -> DataFrame:
    """Compare models trained with and without the derived features on the same split."""
    full_experiment = Experiment.over(spark, data_dir, seed)

    def evaluate(experiment: Experiment) -> dict:
        (result,) = experiment.grid([model], ["none"])
        feature_groups = get_model_feature_groups(
            experiment.contract.inputs, experiment.derived
        )
        return {
            **result,
            **experiment.settings,
            "n_features": len(feature_groups.columns),
        }

    ablated_experiment = Experiment(
        full_experiment.line, full_experiment.contract, engineered=False, seed=seed
    )
    return create_literal_table(
        spark,
        parallel_map(spark, evaluate, [full_experiment, ablated_experiment]),
        """engineered boolean, n_features int, n_train bigint, n_test bigint, roc_auc double,
        pr_auc double""",
    )


@job
def synthetic_bundle(
    spark: SparkSession, data_dir: str, *, output: str, rows: int = 400, seed: int = 0
) -> DataFrame:
    """Save a bundle fitted on synthetic data for deployment testing, and return its scores on that data."""
    contract = read_contract(spark, data_dir)
    synthetic_df = generate_synthetic_applications(spark, contract.inputs, rows, seed)
    training_set = TrainingSet(synthetic_df, lit(True), contract)
    pipeline_model = training_set.pipeline(training_set.fit(BASELINE_MODEL))
    metadata = {
        "model": BASELINE_MODEL,
        "threshold": DEFAULT_THRESHOLD,
        "synthetic": True,
    }
    bundle = Bundle(
        pipeline_model,
        contract.inputs,
        get_model_feature_groups(contract.inputs),
        metadata,
    )
    bundle.save(spark, output)
    return bundle.score(synthetic_df, contract.inputs).select(
        ID, "probability", "decision", "threshold"
    )


@job
def bundle_round_trip(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score the valid requests before and after saving and reloading a model; the scores should match."""
    experiment = Experiment.over(spark, data_dir)
    inputs = experiment.contract.inputs
    pipeline_model = experiment.training.pipeline(experiment.fit(BASELINE_MODEL))
    path = output or make_scratch_path(spark, "bundle")
    metadata = {
        "model": BASELINE_MODEL,
        "threshold": DEFAULT_THRESHOLD,
        **experiment.settings,
    }
    Bundle(pipeline_model, inputs, get_model_feature_groups(inputs), metadata).save(
        spark, path
    )

    requests_df = read_table(spark, data_dir, "score_requests")
    items_df = validation.accepted_items(validation.validate_once(requests_df, inputs))
    scored_df = add_probability(pipeline_model, items_df, "probability_before")
    rescored_df = Bundle.load(spark, path).score(scored_df, inputs)
    return rescored_df.select(
        "capture_id",
        "item_no",
        "probability",
        "probability_before",
        "threshold",
        "decision",
    )
