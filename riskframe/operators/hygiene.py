"""Data quality filters that select the applications usable for analysis and training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from riskframe.sources.contract import TARGET

# Sentinel value of code_gender that marks an invalid record.
UNKNOWN_GENDER = "XNA"


def has_valid_label() -> Column:
    return col(TARGET).isNotNull() & col(TARGET).isin(0, 1)


def has_unknown_gender() -> Column:
    """Check for the exact sentinel value; a null gender counts as missing, not invalid."""
    return col("code_gender").eqNullSafe(UNKNOWN_GENDER)


def filter_usable_rows(applications: DataFrame) -> DataFrame:
    """Drop rows with an invalid label or the unknown-gender sentinel, skipping a filter if its column is absent."""
    if TARGET in applications.columns:
        applications = applications.filter(has_valid_label())
    if "code_gender" in applications.columns:
        applications = applications.filter(~has_unknown_gender())
    return applications


def summarise_class_balance(applications: DataFrame) -> DataFrame:
    """Return one row with the number of rows each filter drops and the class balance of the remaining rows."""
    is_usable = has_valid_label() & ~has_unknown_gender()
    return applications.agg(
        count("*").alias("n_raw"),
        count_if(~has_valid_label()).alias("n_no_target"),
        count_if(has_valid_label() & has_unknown_gender()).alias("n_xna"),
        count_if(is_usable).alias("n_usable"),
        count_if(is_usable & (col(TARGET) == 1)).alias("n_positive"),
    ).selectExpr(
        "*",
        "try_divide(n_positive, n_usable) as positive_share",
        "try_divide(n_usable - n_positive, n_positive) as negatives_per_positive",
    )
