"""Profiling reports on the usable applications: those with a 0/1 target and no 'XNA' gender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, lit, nullif, row_number

from riskframe.functions.features import DAYS_EMPLOYED_SENTINEL
from riskframe.functions.values import finite_or_null_sql
from riskframe.operators import hygiene, profile
from riskframe.operators.correlation import correlations
from riskframe.plans import job
from riskframe.sources.contract import TARGET
from riskframe.sources.tables import read_table

DECILE_COLUMNS = ("ext_source_2", "days_birth", "amt_credit", "cnt_children")
SKEWED_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "cnt_children",
    "days_employed",
)
QUANTILES_PER_MILLE = (10, 250, 500, 750, 990, 999)
DOCUMENT_FLAG_PREFIX = "flag_document_"
NEAR_CONSTANT_THRESHOLD = 0.99


def read_usable_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return hygiene.filter_usable_rows(read_table(spark, data_dir, "applications"))


def compute_target_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return correlations(df, columns, [TARGET]).selectExpr(
        "left_column as column_name", "correlation", "n_rows"
    )


@job
def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows removed by cleaning and the class balance of the remaining rows."""
    return hygiene.summarise_class_balance(read_table(spark, data_dir, "applications"))


@job
def missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns by their number of missing values."""
    return profile.profile_missingness(read_usable_applications(spark, data_dir))


@job
def missingness_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates for missing and present values to detect informative missingness."""
    cleaned_days_employed = nullif("days_employed", lit(DAYS_EMPLOYED_SENTINEL))
    return profile.target_rate_by_missingness(
        read_usable_applications(spark, data_dir).withColumn(
            "days_employed", cleaned_days_employed
        )
    )


@job
def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each string column's cardinality and the share of its most frequent category."""
    return profile.profile_cardinality(read_usable_applications(spark, data_dir))


@job
def category_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category of every string column with its count, share and default rate."""
    return profile.target_rate_by_category(read_usable_applications(spark, data_dir))


@job
def target_rate_by_decile(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = DECILE_COLUMNS,
    bins: int = 10,
) -> DataFrame:
    """Compute the default rate in each exact quantile bin of the given numeric columns."""
    return profile.target_rate_by_bin(
        read_usable_applications(spark, data_dir), columns, bins
    )


@job
def correlation_screen(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Find redundant numeric columns: pairs whose absolute correlation is at least ``threshold``."""
    df = read_usable_applications(spark, data_dir)
    pairs_df = correlations(df, profile.get_numeric_columns(df)).selectExpr(
        "left_column", "right_column", "abs(correlation) as correlation", "n_rows"
    )
    return pairs_df.filter(col("correlation") >= threshold)


@job
def target_correlation_top(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the ``top`` numeric columns ranked by absolute correlation with the target."""
    df = read_usable_applications(spark, data_dir)
    # The unpartitioned window sees only one row per column. Round to 12 decimals so that
    # equal correlations tie despite floating-point error.
    order_by = [bround(F.abs("correlation"), 12).desc(), "column_name"]
    return (
        compute_target_correlations(df, profile.get_numeric_columns(df))
        .filter("correlation is not null")
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
        .filter(col("rank_no") <= top)
        .select("column_name", "rank_no", "correlation", "n_rows")
    )


@job
def numeric_summary(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = SKEWED_COLUMNS
) -> DataFrame:
    """Summarise skewed columns with exact tail percentiles to expose outliers and sentinel values."""
    return profile.summarise_numeric_columns(
        read_usable_applications(spark, data_dir), columns
    )


@job
def document_flag_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark near-constant document flag columns for removal."""
    df = read_usable_applications(spark, data_dir)
    flag_cols = [name for name in df.columns if name.startswith(DOCUMENT_FLAG_PREFIX)]
    return (
        profile.profile_mode_share(df, flag_cols)
        .join(compute_target_correlations(df, flag_cols), "column_name", "left")
        .selectExpr(
            "column_name",
            "top_share",
            "mean_value",
            "correlation as corr_target",
            f"coalesce(top_share >= {NEAR_CONSTANT_THRESHOLD}d, false) as to_drop",
        )
    )


@job
def missing_cause_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate missing values against the flags expected to explain them.

    Checks that car age is missing exactly when the applicant has no car, and that the
    employer-phone flag is 0 exactly when the applicant is not employed.
    """

    def build_check_sql(
        name: str,
        flag_sql: str,
        is_missing_sql: str,
        flag_if_missing: str,
        flag_if_present: str,
    ) -> str:
        return f"""struct(
            '{name}' as check_name, coalesce({flag_sql}, '(null)') as flag_value, {is_missing_sql} as is_absent,
            {flag_sql} <=> if({is_missing_sql}, '{flag_if_missing}', '{flag_if_present}') as expected)"""

    car_age_missing_sql = f"{finite_or_null_sql('own_car_age')} is null"
    phone_flag_sql = "string(try_cast(flag_emp_phone as bigint))"
    checks = (
        build_check_sql("car_age", "flag_own_car", car_age_missing_sql, "N", "Y"),
        build_check_sql(
            "not_employed",
            phone_flag_sql,
            f"days_employed <=> {DAYS_EMPLOYED_SENTINEL}",
            "0",
            "1",
        ),
    )
    n_exceptions = expr("sum(if(expected, 0, n)) over (partition by check_name)")
    return (
        read_usable_applications(spark, data_dir)
        .selectExpr(TARGET, f"inline(array({', '.join(checks)}))")
        .groupBy("check_name", "flag_value", "is_absent", "expected")
        .agg(count("*").alias("n"), avg(TARGET).alias("target_rate"))
        .withColumn("n_exceptions", n_exceptions)
        .withColumn("identity_holds", col("n_exceptions") == 0)
        .drop("expected")
    )


@job
def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of every numeric column in a single pass."""
    df = read_usable_applications(spark, data_dir)
    return profile.compute_approx_quantiles(
        df, profile.get_numeric_columns(df), QUANTILES_PER_MILLE
    )


@job
def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's number of distinct values in a single pass."""
    return profile.compute_approx_distinct_counts(
        read_usable_applications(spark, data_dir)
    )
