"""Scoring with registered linear model bundles.

A bundle's terms are compiled into a few arrays and joined to the input on model version, or
inlined as literals when all rows use the same version. Rows are then scored with native Spark
expressions, without exploding them into terms or leaving the JVM.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_except, coalesce, expr, lit, size, udf

from riskframe.functions.features import (
    DERIVED_FEATURE_NAMES,
    NOT_EMPLOYED_FLAG,
    add_derived_features,
)
from riskframe.functions.values import (
    double_array_sql,
    quoted,
    balanced_sum_sql,
    string_array_sql,
)
from riskframe.operators.lookup import LookupTable
from riskframe.operators.ranking import DEFAULT_THRESHOLD
from riskframe.runtime import ship_package
from riskframe.sources.contract import FeatureGroups

RECORDED_METRICS = ("roc_auc", "pr_auc", "precision_score", "recall_score", "threshold")

_COMPILED_TERMS_SCHEMA = """
    constant double, slopes array<double>, bonuses array<map<string, double>>,
    if_absent array<double>"""


def serving_threshold() -> Column:
    return coalesce("threshold", lit(DEFAULT_THRESHOLD))


def add_contract_status(bundles: DataFrame, contract: FeatureGroups) -> DataFrame:
    """Compare each bundle's input fields with ``contract``, adding ``n_missing``, ``n_extra`` and ``status``."""
    names, groups = (
        string_array_sql(pair[index] for pair in contract.pairs) for index in (0, 1)
    )
    fields_type = "array<struct<column_name: string, input_group: string>>"
    expected_fields = expr(f"cast(arrays_zip({names}, {groups}) as {fields_type})")
    actual_fields = coalesce("input_fields", array().cast(fields_type))
    status_sql = """case when input_fields is null then 'no_input_contract'
                     when n_missing + n_extra = 0 then 'ok' else 'mismatch' end"""
    return bundles.withColumns(
        {
            "n_missing": size(array_except(expected_fields, actual_fields)),
            "n_extra": size(array_except(actual_fields, expected_fields)),
        }
    ).withColumn("status", expr(status_sql))


def validate_threshold(threshold: float | None) -> None:
    if threshold is not None and not 0 <= threshold <= 1:
        raise ValueError(f"A threshold must lie between 0 and 1, not at {threshold}.")


def select_servable_bundles(
    bundles: DataFrame, contract: FeatureGroups, threshold: float | None = None
) -> DataFrame:
    """Return the linear bundles that match ``contract``.

    ``threshold`` overrides each bundle's own threshold; if neither is set, 0.5 is used.
    """
    validate_threshold(threshold)
    threshold_col = serving_threshold() if threshold is None else lit(float(threshold))
    compatible_df = add_contract_status(bundles, contract).filter(
        "status = 'ok' and terms is not null"
    )
    return compatible_df.select(
        "model_version", "intercept", "terms", threshold_col.alias("threshold")
    )


def _term_contribution(term: Row, x: float | None) -> float:
    """Return the term's log-odds contribution at ``x``, or 0 if it is undefined or non-finite."""
    if None in (x, term.weight, term.center) or not term.spread:
        return 0.0
    contribution = term.weight * (x - term.center) / term.spread
    return contribution if math.isfinite(contribution) else 0.0


def _compile_terms(
    terms: Sequence[Row], numeric_columns: Sequence[str], text_columns: Sequence[str]
) -> tuple:
    """Compile terms into a constant, numeric slopes, category weights and missing-value offsets.

    The constant is the total contribution for a row of zeros and unseen categories. A feature's
    offset is added to it when that feature is missing.
    """
    constant = 0.0
    slopes = dict.fromkeys(numeric_columns, 0.0)
    category_weights = {name: {} for name in text_columns}
    missing_offsets = dict.fromkeys([*numeric_columns, *text_columns], 0.0)
    for term in filter(None, terms):
        name, baseline = term.feature, _term_contribution(term, 0.0)
        if name not in missing_offsets:
            constant += _term_contribution(term, term.fill)
            continue
        coefficient = (
            term.weight / term.spread
            if baseline or _term_contribution(term, 1.0)
            else 0.0
        )
        if term.kind == "number" and name in slopes:
            slopes[name] += coefficient
        elif (
            term.kind == "category"
            and name in category_weights
            and term.category is not None
        ):
            category_weights[name][term.category] = (
                category_weights[name].get(term.category, 0.0) + coefficient
            )
        elif term.kind not in ("category", "missing"):
            baseline = 0.0
        constant += baseline
        missing_offsets[name] += _term_contribution(term, term.fill) - baseline
    return (
        constant,
        list(slopes.values()),
        list(category_weights.values()),
        list(missing_offsets.values()),
    )


class Scorer:
    """Scores raw input rows whose schema is given as (name, type) pairs, as in ``DataFrame.dtypes``."""

    def __init__(self, dtypes: Sequence[tuple[str, str]]):
        self.texts = [name for name, dtype in dtypes if dtype == "string"]
        numeric_columns = [name for name, dtype in dtypes if dtype != "string"]
        self.numbers = sorted(
            {
                *numeric_columns,
                "days_employed",
                NOT_EMPLOYED_FLAG,
                *DERIVED_FEATURE_NAMES,
            }
        )

    @classmethod
    def for_inputs(cls, feature_groups: FeatureGroups) -> "Scorer":
        return cls(
            [
                (field.name, field.dataType.simpleString())
                for field in feature_groups.schema
            ]
        )

    def models(self, bundles: DataFrame) -> LookupTable:
        """Compile the output of ``select_servable_bundles`` into a lookup table for ``decide``."""
        ship_package(bundles.sparkSession)
        compile_udf = udf(
            lambda terms: _compile_terms(terms, self.numbers, self.texts),
            _COMPILED_TERMS_SCHEMA,
            useArrow=True,
        )
        compiled_df = bundles.withColumn("folded", compile_udf("terms"))
        return LookupTable(
            compiled_df.select("model_version", "intercept", "threshold", "folded.*"),
            ["model_version"],
        )

    def with_model(self, df: DataFrame, bundle: Row) -> DataFrame:
        """Add one servable bundle to every row as literal columns, avoiding a join."""
        constant, slopes, category_weights, missing_offsets = _compile_terms(
            bundle.terms, self.numbers, self.texts
        )
        map_exprs = (
            f"map_from_arrays({string_array_sql(weights)}, {double_array_sql(weights.values())})"
            for weights in category_weights
        )
        return df.selectExpr(
            "*",
            f"{bundle.model_version}L as model_version",
            f"double('{bundle.intercept}') as intercept",
            f"double('{bundle.threshold}') as threshold",
            f"double('{constant}') as constant",
            f"{double_array_sql(slopes)} as slopes",
            f"array({', '.join(map_exprs)}) as bonuses",
            f"{double_array_sql(missing_offsets)} as if_absent",
        )

    def features(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        return add_derived_features(df).selectExpr(
            *keep_columns, *map(quoted, self.numbers + self.texts)
        )

    def _probability(self) -> Column:
        """Return the probability of default for ``features`` output joined to a compiled model."""
        contributions = [
            f"if(abs(double({name})) < double('inf'), slopes[{index}] * {name}, if_absent[{index}])"
            for index, name in enumerate(map(quoted, self.numbers))
        ] + [
            f"if({name} is null, if_absent[{len(self.numbers) + index}], "
            f"coalesce(bonuses[{index}][{name}], 0d))"
            for index, name in enumerate(map(quoted, self.texts))
        ]
        # Terms that overflow to +inf and -inf sum to NaN; treat that as zero log odds (probability 0.5).
        log_odds = (
            f"nanvl({balanced_sum_sql(['intercept', 'constant', *contributions])}, 0d)"
        )
        return expr(f"1 / (1 + exp(-{log_odds})) as probability")

    def decide(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns``, ``model_version``, ``probability``, ``decision`` and ``threshold`` per row."""
        return df.select(
            *keep_columns, "model_version", self._probability(), "threshold"
        ).selectExpr(
            *keep_columns,
            "model_version",
            "probability",
            "probability >= threshold as decision",
            "threshold",
        )

    def score(
        self, df: DataFrame, models: LookupTable, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Score each raw row with the model for its ``model_version``, dropping unmatched rows."""
        return self.decide(
            models.join(
                self.features(df, [*keep_columns, "model_version"]), keep_columns
            ),
            keep_columns,
        )
