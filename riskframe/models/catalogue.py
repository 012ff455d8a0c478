"""Lookup and routing of the registered model versions that can be served under one input contract."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.models.bundle import Bundle
from riskframe.models.registry import ModelRegistry
from riskframe.operators import linear
from riskframe.operators.lookup import LookupTable
from riskframe.runtime import collect_bounded
from riskframe.sources.contract import read_contract
from riskframe.sources.tables import read_table

MAX_TRAINED_VERSIONS = 100


class ModelCatalogue:
    """Provides the linear model versions in ``data_dir`` and the trained versions in ``registry``.

    ``contract`` points to adopted feature groups to use instead of those in ``column_specs``, and
    ``threshold`` overrides each version's threshold. Tables are reloaded on every call, so streaming
    queries pick up new versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        registry: str | None = None,
        contract: str | None = None,
        threshold: float | None = None,
    ):
        linear.validate_threshold(threshold)
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold
        self.inputs = read_contract(spark, data_dir, contract).inputs
        self.scorer = linear.Scorer.for_inputs(self.inputs)
        self._registry = ModelRegistry(spark, registry, data_dir) if registry else None
        self._loaded: dict[int, Bundle] = {}

    def table(self, name: str) -> DataFrame:
        return (
            self._registry.table(name)
            if self._registry
            else read_table(self.spark, self.data_dir, name)
        )

    def linear(self) -> DataFrame:
        return linear.select_servable_bundles(
            self.table("model_bundles"), self.inputs, self.threshold
        )

    def folded(self) -> LookupTable:
        """Return the servable linear versions as a lookup table for joining to input rows."""
        return self.scorer.models(self.linear())

    def trained(self, requested_versions: DataFrame) -> dict[int, Bundle]:
        """Load the servable trained bundles whose ``model_version`` appears in ``requested_versions``."""
        if self._registry is None:
            return {}
        saved_bundles = linear.add_contract_status(
            self.table("model_bundles").filter("location is not null"), self.inputs
        )
        requested_bundles = saved_bundles.filter("status = 'ok'").join(
            requested_versions.select("model_version").distinct(), "model_version"
        )
        self._loaded = {
            row.model_version: self._loaded.get(row.model_version)
            or self._registry.load(row)
            for row in collect_bounded(
                requested_bundles,
                MAX_TRAINED_VERSIONS,
                "trained versions in use at once",
            )
        }
        return self._loaded


@dataclass(frozen=True)
class ModelRouter:
    """Routes each request to the linear or trained model version that it specifies."""

    catalogue: ModelCatalogue
    folded: LookupTable
    trained: dict[int, Bundle]

    def with_served(self, requests: DataFrame) -> DataFrame:
        """Add a ``served`` column indicating whether the request's model version is servable."""
        is_servable = col("intercept").isNotNull() | col("model_version").isin(
            list(self.trained)
        )
        joined = self.folded.join(requests, ["capture_id"], "left")
        return joined.select(*requests.columns, is_servable.alias("served"))

    def score(self, items: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols``, the model version and the prediction for items with a servable version."""
        inputs = self.catalogue.inputs
        threshold = self.catalogue.threshold
        scores = self.catalogue.scorer.score(items, self.folded, passthrough_cols)
        for version, bundle in self.trained.items():
            version_items = items.filter(col("model_version") == version)
            scores = scores.union(
                bundle.score(version_items, inputs, threshold).select(scores.columns)
            )
        return scores
