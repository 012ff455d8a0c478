"""A trained model with its input and feature contracts and metadata, saved and loaded as one unit."""

import warnings
from dataclasses import dataclass, field

import pyspark
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from riskframe import __version__
from riskframe.functions.values import quoted
from riskframe.models.fitting import add_probability
from riskframe.models.stages import get_model_feature_groups
from riskframe.operators import linear
from riskframe.operators.ranking import DEFAULT_THRESHOLD
from riskframe.sources import files
from riskframe.sources.contract import (
    FeatureGroups,
    read_feature_groups,
    write_feature_groups,
)
from riskframe.sources.outputs import Output


class ContractError(ValueError):
    """Raised when a bundle's input contract is missing or does not match the committed contract."""


def _get_library_versions() -> dict[str, str]:
    return {"riskframe": __version__, "pyspark": pyspark.__version__}


class LinearTerms(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that scores raw applications with a registered linear model version."""

    version = Param(Params._dummy(), "version", "its number, intercept and terms")

    def __init__(self, version: dict | None = None):
        super().__init__()
        self._set(version=version)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        version = self.getOrDefault(self.version)
        terms = [Row(**term) for term in version["terms"] if term]
        used_features = {term.feature for term in terms}
        scorer = linear.Scorer(
            [column for column in dataset.dtypes if column[0] in used_features]
        )
        features = scorer.features(dataset.withColumn("_row", struct("*")), ["_row"])
        features_with_model = scorer.with_model(
            features, Row(**{**version, "terms": terms, "threshold": 0.0})
        )
        probability_vector = array_to_vector(
            expr("array(1 - probability, probability)")
        )
        return scorer.decide(features_with_model, ["_row"]).select(
            "_row.*", probability_vector.alias("probability")
        )


@dataclass(frozen=True)
class Bundle:
    """A model with its contracts: ``inputs`` are the raw request columns, ``features`` those the model uses."""

    model: PipelineModel
    inputs: FeatureGroups
    features: FeatureGroups
    metadata: dict = field(default_factory=dict)

    @classmethod
    def from_linear(cls, bundle_row: Row) -> "Bundle":
        """Build a bundle from a ``model_bundles`` row that stores its model as linear terms."""
        metadata = bundle_row.asDict(recursive=True)
        if (input_fields := metadata.pop("input_fields")) is None:
            raise ContractError(
                f"Version {bundle_row.model_version} has no input contract."
            )
        inputs = FeatureGroups.from_pairs(
            (spec["column_name"], spec["input_group"]) for spec in input_fields
        )
        model_params = {name: metadata.pop(name) for name in ("intercept", "terms")}
        stage = LinearTerms({**model_params, "model_version": bundle_row.model_version})
        return cls(
            PipelineModel([stage]), inputs, get_model_feature_groups(inputs), metadata
        )

    def write_into(self, spark: SparkSession, folder: str) -> None:
        """Write the model, contracts and metadata to the folder of an open commit."""
        self.model.save(f"{folder}/model")
        write_feature_groups(spark, folder, self.inputs, self.features)
        metadata = {"libraries": _get_library_versions(), **self.metadata}
        files.write_json(spark, f"{folder}/metadata.json", metadata)

    def save(self, spark: SparkSession, path: str) -> None:
        with Output(spark, path).commit() as folder:
            self.write_into(spark, folder)

    @classmethod
    def read_from(cls, spark: SparkSession, folder: str) -> "Bundle":
        if not files.exists(spark, f"{folder}/input_contract.json"):
            raise ContractError(
                f"The bundle at {folder} has no input contract; train it again."
            )
        metadata = files.read_json(spark, f"{folder}/metadata.json")
        if metadata.get("libraries") != _get_library_versions():
            warnings.warn(
                f"The bundle was saved with {metadata.get('libraries')} "
                f"and is loaded with {_get_library_versions()}.",
                stacklevel=2,
            )
        return cls(
            PipelineModel.load(f"{folder}/model"),
            *read_feature_groups(spark, folder),
            metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load the latest bundle saved at ``path``."""
        return cls.read_from(spark, Output(spark, path).latest())

    def require(self, expected_inputs: FeatureGroups) -> None:
        """Raise ``ContractError`` unless the bundle's inputs exactly match the committed contract."""
        if self.inputs != expected_inputs:
            mismatches = sorted(set(self.inputs.pairs) ^ set(expected_inputs.pairs))
            raise ContractError(
                f"The bundle and the committed contract differ in {mismatches}."
            )

    def score(
        self,
        df: DataFrame,
        expected_inputs: FeatureGroups,
        threshold: float | None = None,
    ) -> DataFrame:
        """Append ``probability``, ``decision`` and ``threshold``; missing input columns are treated as null.

        ``threshold`` defaults to the bundle's threshold, or to 0.5 if the bundle has none.
        """
        self.require(expected_inputs)
        linear.validate_threshold(threshold)
        candidates = (threshold, self.metadata.get("threshold"), DEFAULT_THRESHOLD)
        threshold = float(
            next(candidate for candidate in candidates if candidate is not None)
        )
        missing_column_exprs = [
            f"cast(null as {column.dataType.simpleString()}) as {quoted(column.name)}"
            for column in self.inputs.schema
            if column.name not in df.columns
        ]
        return add_probability(
            self.model, df.selectExpr("*", *missing_column_exprs)
        ).withColumns(
            {"decision": col("probability") >= threshold, "threshold": lit(threshold)}
        )
