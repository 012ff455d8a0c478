"""Derived risk features. Each is computed from a single row, which avoids training/serving skew."""

import operator
from collections.abc import Callable, Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from riskframe.functions.values import finite_or_null, finite_or_null_sql, quoted, ratio

# Sentinel value in days_employed that means "not employed".
DAYS_EMPLOYED_SENTINEL = 365_243
NOT_EMPLOYED_FLAG = "flag_not_employed"

# Source columns: credit bureau inquiry counts, external scores, and columns required for training.
BUREAU_INQUIRY_COLUMNS = tuple(
    f"amt_req_credit_bureau_{period}"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)
EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
REQUIRED_SOURCE_COLUMNS = (
    "amt_annuity",
    "amt_credit",
    "amt_goods_price",
    "amt_income_total",
    "cnt_fam_members",
    "days_birth",
    "days_employed",
)


class Feature(NamedTuple):
    """A feature definition: a formula and the source columns passed to it after cleaning."""

    formula: Callable[..., Column]
    sources: tuple[str, ...]


def count_present(*values: Column) -> Column:
    return reduce(operator.add, (value.isNotNull().cast("double") for value in values))


def sum_present(*values: Column) -> Column:
    """Return the sum of the non-null values, or null if all are null."""
    total = reduce(operator.add, (coalesce(value, lit(0.0)) for value in values))
    return when(coalesce(*values).isNotNull(), finite_or_null(total))


def mean_present(*values: Column) -> Column:
    return try_divide(sum_present(*values), count_present(*values))


# Feature registry. Add an entry here to define a new feature.
FEATURES = {
    "annuity_income_ratio": Feature(ratio, ("amt_annuity", "amt_income_total")),
    "bureau_inquiry_total": Feature(sum_present, BUREAU_INQUIRY_COLUMNS),
    "credit_income_ratio": Feature(ratio, ("amt_credit", "amt_income_total")),
    "credit_term": Feature(ratio, ("amt_annuity", "amt_credit")),
    "employed_age_ratio": Feature(ratio, ("days_employed", "days_birth")),
    "ext_source_count": Feature(count_present, EXTERNAL_SCORE_COLUMNS),
    "ext_source_mean": Feature(mean_present, EXTERNAL_SCORE_COLUMNS),
    "goods_credit_ratio": Feature(ratio, ("amt_goods_price", "amt_credit")),
    "income_per_person": Feature(ratio, ("amt_income_total", "cnt_fam_members")),
}
DERIVED_FEATURE_NAMES = tuple(FEATURES)


def get_feature_source_columns() -> set[str]:
    """Return the source columns used by the features in ``FEATURES``."""
    source_columns = set(REQUIRED_SOURCE_COLUMNS)
    for feature in FEATURES.values():
        source_columns.update(feature.sources)
    return source_columns


def validate_source_columns(df: DataFrame) -> None:
    """Raise ``ValueError`` if a source column required for training is missing."""
    missing_columns = [
        name for name in REQUIRED_SOURCE_COLUMNS if name not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"Training needs the absent source columns: {', '.join(missing_columns)}."
        )


def add_derived_features(
    df: DataFrame, feature_names: Sequence[str] = DERIVED_FEATURE_NAMES
) -> DataFrame:
    """Replace the ``days_employed`` sentinel with null and add the not-employed flag and requested features.

    Missing columns and unparsable or non-finite values are treated as null, so scoring never fails
    on a bad row.
    """
    available_columns = set(df.columns)

    def parse_double(name: str) -> Column:
        source_sql = quoted(name) if name in available_columns else "null"
        return expr(finite_or_null_sql(f"try_cast({source_sql} as double)"))

    raw_days_employed = parse_double("days_employed")
    days_employed = when(raw_days_employed != DAYS_EMPLOYED_SENTINEL, raw_days_employed)
    get_cleaned_column = cache(
        lambda name: days_employed if name == "days_employed" else parse_double(name)
    )
    columns = {
        "days_employed": days_employed,
        NOT_EMPLOYED_FLAG: raw_days_employed.eqNullSafe(DAYS_EMPLOYED_SENTINEL).cast(
            "double"
        ),
    }
    for name in feature_names:
        formula, sources = FEATURES[name]
        columns[name] = formula(*map(get_cleaned_column, sources))
    return df.withColumns(columns)
