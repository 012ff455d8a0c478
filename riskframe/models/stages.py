"""Feature derivation and preprocessing as ``pyspark.ml`` stages that can be saved and loaded."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from riskframe.functions.features import (
    DERIVED_FEATURE_NAMES,
    NOT_EMPLOYED_FLAG,
    validate_source_columns,
    get_feature_source_columns,
    add_derived_features,
)
from riskframe.functions.values import quoted, text_sql, string_array_sql
from riskframe.operators.preparation import (
    INDICATOR_PREFIX,
    fit_scaling_params,
    vocabulary,
)
from riskframe.runtime import collect_bounded, run_concurrently
from riskframe.sources.contract import ID, TARGET, ColumnContract, FeatureGroups

MAX_CATEGORIES = 1_000_000


def get_model_feature_groups(
    inputs: FeatureGroups, derived: Sequence[str] = DERIVED_FEATURE_NAMES
) -> FeatureGroups:
    """Return the model's feature groups: the inputs, the not-employed flag and the derived features."""
    added_pairs = [
        (NOT_EMPLOYED_FLAG, "binary"),
        *((name, "numeric") for name in derived),
    ]
    return FeatureGroups.from_pairs(inputs.pairs + added_pairs)


def get_fitted_feature_groups(
    contract: ColumnContract, derived: Sequence[str] = DERIVED_FEATURE_NAMES
) -> FeatureGroups:
    """Return the feature groups to preprocess for the given contract and derived features."""
    if contract.features is None:
        return get_model_feature_groups(contract.inputs, derived)
    unused_features = set(DERIVED_FEATURE_NAMES) - set(derived)
    return FeatureGroups.from_pairs(
        pair for pair in contract.features.pairs if pair[0] not in unused_features
    )


def select_source_columns(
    applications: DataFrame, contract: ColumnContract
) -> DataFrame:
    """Select the id, the label, the model inputs and the source columns of all derived features."""
    source_columns = {
        ID,
        TARGET,
        *contract.inputs.columns,
        *get_feature_source_columns(),
    }
    return applications.selectExpr(
        *(quoted(name) for name in applications.columns if name in source_columns)
    )


class FeatureDeriver(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Decodes ``days_employed`` and appends the not-employed flag and the derived features."""

    derived = Param(Params._dummy(), "derived", "names of the derived features to add")

    def __init__(self, derived: Sequence[str] = DERIVED_FEATURE_NAMES):
        super().__init__()
        self._set(derived=list(derived))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_derived_features(dataset, self.getOrDefault(self.derived))


class Preparer(Estimator):
    """Fits imputation values, scaling parameters and one-hot vocabularies on the training data."""

    def __init__(self, groups: FeatureGroups, informative: Sequence[str] = ()):
        super().__init__()
        self.groups = groups
        self.informative = tuple(informative)

    def _fit(self, dataset: DataFrame) -> "PreparerModel":
        scaling_params, vocabulary_rows = run_concurrently(
            dataset.sparkSession,
            lambda: fit_scaling_params(dataset, self.groups.numeric, self.informative),
            lambda: collect_bounded(
                vocabulary(dataset, self.groups), MAX_CATEGORIES, "categories"
            ),
        )
        scaling_params.sort(
            key=lambda row: (row.feature in self.informative, row.feature)
        )
        fill_values = {
            row.feature: row.category for row in vocabulary_rows if row.is_fill
        }
        categories = defaultdict(list)
        for row in sorted(vocabulary_rows, key=lambda row: row.category):
            categories[row.feature].append(row.category)
        return PreparerModel(
            {
                "numbers": [
                    [row.feature, row.fill, row.center, row.spread]
                    for row in scaling_params
                    if row.fill is not None
                ],
                "indicators": [
                    [row.feature.removeprefix(INDICATOR_PREFIX), row.center, row.spread]
                    for row in scaling_params
                    if row.fill is None
                ],
                "categories": [
                    [name, fill_values[name], categories[name]]
                    for name in self.groups.categorical
                    if name in fill_values
                ],
                "flags": [
                    [name, float(fill_values[name])]
                    for name in self.groups.binary
                    if name in fill_values
                ],
            }
        )


class PreparerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``features`` vector.

    It holds, in order: regular numeric features, numeric features with informative missingness, missing
    indicators, one-hot blocks and binary flags.

    The fitted parameters are compiled into one projection, so the transform needs no join or shuffle. The
    one-hot blocks are sparse, and categories are resolved by hash lookup.
    """

    learned = Param(
        Params._dummy(), "learned", "fills, scales and vocabularies by block"
    )

    def __init__(self, learned: dict | None = None):
        super().__init__()
        self._set(learned=learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df, vector_columns = dataset, []
        for name, exprs in (("_numbers", self._numbers()), ("_flags", self._flags())):
            size_metadata = {"ml_attr": {"num_attrs": len(exprs)}}
            df = df.select(
                "*",
                array_to_vector(expr(_cast_double_array_sql(exprs))).alias(
                    name, metadata=size_metadata
                ),
            )
            vector_columns.append(name)
        if blocks := list(enumerate(self._block("categories"))):
            tokens = (
                expr(f"concat('{i}=', {_impute_category_sql(name, fill_value)})")
                for i, (name, fill_value, _) in blocks
            )
            token_vocabulary = [
                f"{i}={category}"
                for i, (_, _, categories) in blocks
                for category in categories
            ]
            encoder = CountVectorizerModel.from_vocabulary(
                token_vocabulary, "_tokens", "_one_hot"
            )
            df = encoder.transform(df.withColumn("_tokens", array(*tokens)))
            vector_columns.insert(1, "_one_hot")
        assembled_df = VectorAssembler(
            inputCols=vector_columns, outputCol="features"
        ).transform(df.drop("features"))
        return assembled_df.drop("_tokens", *vector_columns).withMetadata(
            "features", {}
        )

    def _block(self, name: str) -> list[list]:
        return self.getOrDefault(self.learned)[name]

    def _numbers(self) -> list[str]:
        return [
            f"({_impute_numeric_sql(name, fill_value)} - {center!r}d) / {scale!r}d"
            for name, fill_value, center, scale in self._block("numbers")
        ] + [
            f"if({_is_present_sql(name)}, {-center / scale!r}d, {(1 - center) / scale!r}d)"
            for name, center, scale in self._block("indicators")
        ]

    def _flags(self) -> list[str]:
        return [
            _impute_numeric_sql(name, fill_value)
            for name, fill_value in self._block("flags")
        ]

    def vector(self) -> Column:
        """Return the feature vector as a dense ``array<double>`` column."""
        one_hot_exprs = [_one_hot(*encoding) for encoding in self._block("categories")]
        return expr(
            f"concat({', '.join([_cast_double_array_sql(self._numbers()), *one_hot_exprs, _cast_double_array_sql(self._flags())])})"
        )

    def unseen(self) -> Column:
        """Count the categorical values in each row that were not seen during training."""
        is_unseen_exprs = [
            f"int({_category_index_sql(*encoding)} = 0)"
            for encoding in self._block("categories")
        ]
        return expr(" + ".join(["0", *is_unseen_exprs]))

    def feature_names(self) -> list[str]:
        """Return the feature names in vector order."""
        return [
            *(name for name, *_ in self._block("numbers")),
            *(INDICATOR_PREFIX + name for name, *_ in self._block("indicators")),
            *(
                f"{name}={category}"
                for name, _, categories in self._block("categories")
                for category in categories
            ),
            *(name for name, _ in self._block("flags")),
        ]


def _cast_double_array_sql(exprs: Sequence[str]) -> str:
    return f"cast(array({', '.join(exprs)}) as array<double>)"


def _is_present_sql(name: str) -> str:
    return f"abs(double({quoted(name)})) < double('inf')"


def _impute_numeric_sql(name: str, fill_value: float) -> str:
    return f"if({_is_present_sql(name)}, double({quoted(name)}), {fill_value!r}d)"


def _impute_category_sql(name: str, fill_value: str) -> str:
    return f"coalesce({quoted(name)}, {text_sql(fill_value)})"


def _category_index_sql(name: str, fill_value: str, categories: list[str]) -> str:
    return f"array_position({string_array_sql(categories)}, {_impute_category_sql(name, fill_value)})"


def _one_hot(name: str, fill_value: str, categories: list[str]) -> str:
    """Return SQL that one-hot encodes a column by slicing a constant array containing a single 1.

    For an unseen category the slice starts after the 1, so the result is all zeros.
    """
    size = len(categories)
    padded_array = (
        f"concat(array_repeat(0d, {size - 1}), array(1d), array_repeat(0d, {size}))"
    )
    return f"slice({padded_array}, int({size + 1} - {_category_index_sql(name, fill_value, categories)}), {size})"


def fit_preprocessing_pipeline(
    train_df: DataFrame,
    contract: ColumnContract,
    derived: Sequence[str] = DERIVED_FEATURE_NAMES,
) -> PipelineModel:
    """Fit the pipeline that transforms raw applications into feature vectors."""
    validate_source_columns(train_df)
    preparer = Preparer(
        get_fitted_feature_groups(contract, derived), contract.informative
    )
    return Pipeline(stages=[FeatureDeriver(derived), preparer]).fit(train_df)
