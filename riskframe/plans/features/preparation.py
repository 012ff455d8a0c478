"""Derived features, column contracts and model input vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.features import (
    DERIVED_FEATURE_NAMES,
    NOT_EMPLOYED_FLAG,
    validate_source_columns,
    add_derived_features,
)
from riskframe.models.stages import (
    fit_preprocessing_pipeline,
    get_fitted_feature_groups,
    get_model_feature_groups,
    select_source_columns,
)
from riskframe.operators import balancing, validation
from riskframe.operators.hygiene import filter_usable_rows
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.preparation import fit_scaling_params, vocabulary
from riskframe.operators.profile import observed_groups
from riskframe.operators.sampling import SEED
from riskframe.plans import job
from riskframe.runtime import parallel_map, create_literal_table, spread
from riskframe.sources import files
from riskframe.sources.contract import (
    ID,
    TARGET,
    ColumnContract,
    FeatureGroups,
    read_contract,
)
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table


def _load_training_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ColumnContract]:
    contract = read_contract(spark, data_dir)
    usable_df = filter_usable_rows(read_table(spark, data_dir, "applications"))
    return select_source_columns(usable_df, contract), contract


@job
def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the not-employed sentinel value and derive risk features for every application."""
    applications_df = read_table(spark, data_dir, "applications")
    validate_source_columns(applications_df)
    return add_derived_features(applications_df).select(
        ID, "days_employed", NOT_EMPLOYED_FLAG, *DERIVED_FEATURE_NAMES
    )


def derive_contracts(
    df: DataFrame,
    contract: ColumnContract,
    derived_features: Sequence[str] = DERIVED_FEATURE_NAMES,
) -> dict[str, FeatureGroups]:
    """Infer feature groups for the 'raw', 'input' and 'model' columns from their values in ``df``."""
    input_cols = contract.inputs.columns
    model_cols = get_fitted_feature_groups(contract, derived_features).columns
    derived_df = add_derived_features(df, derived_features).select(
        "days_employed", NOT_EMPLOYED_FLAG, *derived_features
    )
    raw_groups, derived_groups = parallel_map(
        df.sparkSession, observed_groups, [df, derived_df]
    )
    raw_group_by_col = dict(raw_groups.pairs)
    model_group_by_col = dict(raw_groups.pairs + derived_groups.pairs)
    contracts = {
        "raw": raw_groups,
        "input": FeatureGroups.from_pairs(
            (name, raw_group_by_col.get(name)) for name in input_cols
        ),
        "model": FeatureGroups.from_pairs(
            (name, model_group_by_col.get(name)) for name in model_cols
        ),
    }
    contracts["raw"].check_covers(set(df.columns) - {ID, TARGET})
    contracts["input"].check_covers(input_cols)
    contracts["model"].check_covers(model_cols)
    return contracts


@job
def feature_groups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Infer which columns are numeric, categorical or binary, and publish the contracts as JSON."""
    usable_df = filter_usable_rows(read_table(spark, data_dir, "applications"))
    contracts = derive_contracts(usable_df, read_contract(spark, data_dir))
    contract_rows = []
    with Output(spark, output).commit() as commit_dir:
        for name, groups in contracts.items():
            path = f"{commit_dir}/{name}_contract.json"
            files.write_json(spark, path, groups.to_dict())
            if FeatureGroups.from_dict(files.read_json(spark, path)) != groups:
                raise OSError(
                    f"The contract at {path} does not read back as it was written."
                )
            contract_rows += [
                (name, *pair, slot_no) for slot_no, pair in enumerate(groups.pairs)
            ]
    return create_literal_table(
        spark,
        contract_rows,
        "contract_name string, column_name string, feature_group string, slot_no int",
    )


@job
def numeric_preparation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value, centre and scale of each numeric feature and missingness indicator."""
    train_df, contract = _load_training_rows(spark, data_dir)
    numeric_cols = get_model_feature_groups(contract.inputs).numeric
    return create_literal_table(
        spark,
        fit_scaling_params(
            add_derived_features(train_df), numeric_cols, contract.informative
        ),
        "feature string, n_missing bigint, fill double, center double, spread double",
    )


@job
def category_preparation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation value of each categorical and binary feature, and the one-hot vocabularies."""
    train_df, contract = _load_training_rows(spark, data_dir)
    return vocabulary(
        add_derived_features(train_df, ()), get_model_feature_groups(contract.inputs)
    )


@job
def prepared_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the usable applications into imputed, standardised feature vectors."""
    train_df, contract = _load_training_rows(spark, data_dir)
    feature_deriver, preprocessor = fit_preprocessing_pipeline(
        train_df, contract
    ).stages
    return feature_deriver.transform(spread(train_df)).select(
        ID, TARGET, preprocessor.vector().alias("features")
    )


@job
def prepared_request_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the items of valid requests with the preprocessing pipeline fitted on the training data."""
    train_df, contract = _load_training_rows(spark, data_dir)
    feature_deriver, preprocessor = fit_preprocessing_pipeline(
        train_df, contract
    ).stages
    requests_df = read_table(spark, data_dir, "score_requests")
    items_df = validation.accepted_items(
        validation.validate_once(requests_df, contract.inputs)
    )
    return feature_deriver.transform(items_df).select(
        "capture_id",
        "item_no",
        preprocessor.unseen().alias("n_unseen"),
        preprocessor.vector().alias("features"),
    )


def _load_class_sizes(spark: SparkSession, data_dir: str) -> balancing.ClassSizes:
    return balancing.ClassSizes.of(
        filter_usable_rows(read_table(spark, data_dir, "applications"))
    )


@job
def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = balancing.SMOTE_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Find the k nearest neighbours of each minority-class application within its class."""
    vectors_df = prepared_training_vectors(spark, data_dir)
    minority_df = balancing.select_minority_samples(
        vectors_df, _load_class_sizes(spark, data_dir)
    )
    return nearest_neighbours(minority_df, k, seed).withColumnRenamed("id", ID)


@job
def minority_oversample(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = balancing.SMOTE_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Oversample the minority class with SMOTE until the classes are balanced."""
    vectors_df = prepared_training_vectors(spark, data_dir)
    return balancing.generate_smote_samples(
        vectors_df, _load_class_sizes(spark, data_dir), k, seed
    )
