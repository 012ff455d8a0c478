"""The column contract: the columns of the application table and their feature groups."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskframe.runtime import collect_bounded
from riskframe.sources import files
from riskframe.sources.outputs import Output
from riskframe.sources.tables import read_table

ID = "sk_id_curr"
TARGET = "target"
FEATURE_GROUP_NAMES = ("numeric", "categorical", "binary")
MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class FeatureGroups:
    """Column names grouped by feature type, each group sorted in code-point order."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[str, str | None]]) -> "FeatureGroups":
        pairs = sorted(set(pairs), key=lambda pair: pair[0])
        return cls(
            *(
                tuple(name for name, column_group in pairs if column_group == group)
                for group in FEATURE_GROUP_NAMES
            )
        )

    @classmethod
    def from_dict(cls, groups: dict[str, list[str]]) -> "FeatureGroups":
        return cls(*(tuple(groups[group]) for group in FEATURE_GROUP_NAMES))

    def to_dict(self) -> dict[str, list[str]]:
        return {group: list(getattr(self, group)) for group in FEATURE_GROUP_NAMES}

    @property
    def pairs(self) -> list[tuple[str, str]]:
        """``(column, group)`` pairs in contract order: numeric, categorical, binary."""
        return [
            (name, group)
            for group in FEATURE_GROUP_NAMES
            for name in getattr(self, group)
        ]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.pairs]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    name, StringType() if group == "categorical" else DoubleType()
                )
                for name, group in self.pairs
            ]
        )

    def check_covers(self, columns: Iterable[str]) -> None:
        """Raise ValueError unless the groups contain exactly ``columns`` and exclude the ID and target."""
        leaked_columns = sorted({ID, TARGET} & set(self.columns))
        if leaked_columns:
            raise ValueError(f"Not allowed as features: {', '.join(leaked_columns)}.")
        if sorted(self.columns) != sorted(columns):
            raise ValueError(
                "The feature groups do not cover every column exactly once."
            )


@dataclass(frozen=True)
class ColumnContract:
    """The declared schema and feature groups of the application table.

    ``kinds`` maps every column, in file order, to 'integer', 'float' or 'text'. ``inputs`` are the
    columns that models and requests use. ``informative`` columns get a missingness indicator.
    ``features``, if set, overrides the default model features (the inputs plus the derived features).
    """

    kinds: dict[str, str]
    inputs: FeatureGroups
    informative: tuple[str, ...] = ()
    features: FeatureGroups | None = None

    @classmethod
    def from_specs(cls, column_specs: DataFrame) -> "ColumnContract":
        specs = collect_bounded(column_specs, MAX_COLUMNS, "columns in the contract")
        specs.sort(key=lambda spec: (spec.column_no, spec.column_name))
        return cls(
            {spec.column_name: spec.value_kind for spec in specs},
            FeatureGroups.from_pairs(
                (spec.column_name, spec.input_group) for spec in specs
            ),
            tuple(
                sorted(spec.column_name for spec in specs if spec.informative_missing)
            ),
        )


def write_feature_groups(
    spark: SparkSession, folder: str, inputs: FeatureGroups, features: FeatureGroups
) -> None:
    """Write the input and model contracts as JSON to the open commit at ``folder``."""
    files.write_json(spark, f"{folder}/input_contract.json", inputs.to_dict())
    files.write_json(spark, f"{folder}/model_contract.json", features.to_dict())


def read_feature_groups(
    spark: SparkSession, folder: str
) -> tuple[FeatureGroups, FeatureGroups]:
    paths = (f"{folder}/{name}_contract.json" for name in ("input", "model"))
    return tuple(
        FeatureGroups.from_dict(files.read_json(spark, path)) for path in paths
    )


def read_contract(
    spark: SparkSession, data_dir: str, override_path: str | None = None
) -> ColumnContract:
    """Read the contract from ``column_specs``, optionally overriding its feature groups.

    If ``override_path`` is given, the groups come from its latest commit. It may point to an export,
    or to the output of ``contract_from_decisions`` or ``adopt_contract``.
    """
    contract = ColumnContract.from_specs(read_table(spark, data_dir, "column_specs"))
    if override_path is None:
        return contract
    inputs, features = read_feature_groups(spark, Output(spark, override_path).latest())
    return replace(contract, inputs=inputs, features=features)
