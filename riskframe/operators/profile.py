"""Column profiling for any table. NaN and infinity are treated as missing throughout."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_samp,
    xxhash64,
)
from pyspark.sql.types import BooleanType, FractionalType, NumericType

from riskframe.functions.values import (
    finite_or_null,
    finite_or_null_sql,
    quoted,
    share,
    string_array_sql,
)
from riskframe.operators.chunks import iter_table_chunks
from riskframe.operators.quantiles import (
    cumulative_distribution,
    quantile,
    quantile_bins,
)
from riskframe.runtime import create_literal_table, ship_package
from riskframe.sources.contract import ID, TARGET, FeatureGroups

SKETCH_ACCURACY = 4_000
SUMMARY_QUANTILES = {
    "p01": Fraction(1, 100),
    "p25": Fraction(1, 4),
    "p50": Fraction(1, 2),
    "p75": Fraction(3, 4),
    "p99": Fraction(99, 100),
    "p999": Fraction(999, 1000),
}


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """Map each column to 'float', 'integer' or 'text', in schema order."""

    def classify_type(data_type) -> str:
        if isinstance(data_type, FractionalType):
            return "float"
        return (
            "integer" if isinstance(data_type, (NumericType, BooleanType)) else "text"
        )

    return {field.name: classify_type(field.dataType) for field in df.schema}


def get_text_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in get_column_kinds(df).items() if kind == "text"]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns, excluding the ID and target."""
    kinds = get_column_kinds(df)
    return [
        name for name in kinds if kinds[name] != "text" and name not in (ID, TARGET)
    ]


def _build_cleaning_sql(df: DataFrame) -> dict[str, str]:
    return {
        name: finite_or_null_sql(quoted(name)) if kind == "float" else quoted(name)
        for name, kind in get_column_kinds(df).items()
    }


def cells(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``slot`` (the index in ``columns``) and ``value``.

    Aggregating by the integer slot is much cheaper than by name; ``replace_slot_with_column_name``
    restores the names.
    """
    cast_exprs = ", ".join(f"cast({quoted(name)} as {value_type})" for name in columns)
    long_df = df.selectExpr(
        *keep_columns,
        f"posexplode(cast(array({cast_exprs}) as array<{value_type}>)) as (slot, value)",
    )
    return (
        long_df.withColumn("value", finite_or_null("value"))
        if value_type == "double"
        else long_df
    )


def replace_slot_with_column_name(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with a leading ``column_name`` column."""
    return df.selectExpr(f"{string_array_sql(columns)}[slot] as column_name", "*").drop(
        "slot"
    )


def add_rows_for_missing_columns(
    report_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each of ``columns`` missing from a report keyed by ``column_name``."""
    names_df = create_literal_table(
        report_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(report_df, "column_name", "left")


def _count_present_values(
    df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    count_exprs = ", ".join(
        f"count({value_sql})" for value_sql in _build_cleaning_sql(df).values()
    )
    wide_df = df.groupBy(*group_columns).agg(
        count("*").alias("n_rows"), expr(f"array({count_exprs}) as counts")
    )
    return wide_df.selectExpr(
        *group_columns, "n_rows", "posexplode(counts) as (slot, n_present)"
    )


def profile_missingness(df: DataFrame) -> DataFrame:
    """Return each column's missing count and percentage, ranked by descending missing count."""
    report_df = _count_present_values(df).select(
        "slot",
        expr(f"{string_array_sql(get_column_kinds(df).values())}[slot] as value_kind"),
        expr("n_rows - n_present as n_missing"),
        share(expr("100 * (n_rows - n_present)"), "n_rows").alias("pct_missing"),
    )
    # An unpartitioned window is safe here because there is only one row per column.
    rank_window = Window.orderBy(desc("n_missing"), "column_name")
    return replace_slot_with_column_name(report_df, df.columns).withColumn(
        "rank_no", row_number().over(rank_window)
    )


def target_rate_by_missingness(df: DataFrame) -> DataFrame:
    """Compare the target rate of missing and non-missing rows for each column with missing values."""
    rates_df = (
        _count_present_values(df, [TARGET])
        .withColumn("n_missing", expr("n_rows - n_present"))
        .groupBy("slot")
        .agg(
            expr("sum(n_missing) as n_missing"),
            expr("sum(n_present) as n_present"),
            expr(
                f"try_divide(sum({TARGET} * n_missing), sum(n_missing)) as rate_missing"
            ),
            expr(
                f"try_divide(sum({TARGET} * n_present), sum(n_present)) as rate_present"
            ),
        )
    )
    return replace_slot_with_column_name(rates_df.filter("n_missing > 0"), df.columns)


def value_counts(long_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Count the occurrences ``n`` of each non-null value per slot in the output of ``cells``."""
    non_null_df = long_df.filter(col("value").isNotNull())
    return non_null_df.groupBy("slot", "value").agg(count("*").alias("n"), *aggregates)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Return each text column's distinct count, mode (smallest value on ties) and mode share."""
    columns = get_text_columns(df)
    report_df = (
        value_counts(cells(df, columns, "string"))
        .groupBy("slot")
        .agg(
            expr("count(*) as n_unique"),
            expr("min(struct(-n, value)).value as top_value"),
            expr("max(n) / sum(n) as top_share"),
        )
    )
    return add_rows_for_missing_columns(
        replace_slot_with_column_name(report_df, columns), columns
    ).fillna({"n_unique": 0})


def target_rate_by_category(df: DataFrame) -> DataFrame:
    """Return the count, share and target rate of each category in each text column."""
    columns = get_text_columns(df)
    counts_df = value_counts(
        cells(df, columns, "string", [TARGET]), avg(TARGET).alias("rate")
    )
    column_totals_df = _count_present_values(df.selectExpr(*map(quoted, columns)))
    report_df = counts_df.join(broadcast(column_totals_df), "slot").selectExpr(
        "slot",
        "value as category",
        "n",
        "n / n_present as share",
        "rate as target_rate",
    )
    return replace_slot_with_column_name(report_df, columns)


def profile_mode_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each numeric column's mean and the share of its most frequent value."""
    report_df = (
        value_counts(cells(df, columns, "double"))
        .groupBy("slot")
        .agg(
            expr("max(n) / sum(n) as top_share"),
            expr("sum(n * value) / sum(n) as mean_value"),
        )
    )
    return add_rows_for_missing_columns(
        replace_slot_with_column_name(report_df, columns), columns
    )


def summarise_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quantiles per column."""
    long_df = cells(df, columns, "double")
    moments_df = long_df.groupBy("slot").agg(
        count("value").alias("n"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
    )
    quantiles_df = (
        cumulative_distribution(long_df, ["slot"])
        .groupBy("slot")
        .agg(
            *(quantile(q).alias(name) for name, q in SUMMARY_QUANTILES.items()),
            F.max("value").alias("max_value"),
        )
    )
    return add_rows_for_missing_columns(
        replace_slot_with_column_name(moments_df.join(quantiles_df, "slot"), columns),
        columns,
    ).fillna({"n": 0})


def target_rate_by_bin(
    df: DataFrame, columns: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Return the target rate in each quantile bin of each column."""
    binned_df = quantile_bins(cells(df, columns, "double", [TARGET]), ["slot"], n_bins)
    return replace_slot_with_column_name(binned_df.drop("mean_value"), columns)


def compute_approx_quantiles(
    df: DataFrame, columns: Sequence[str], per_milles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles with mergeable sketches.

    Each estimate is an observed value with a relative rank error of at most 1 / SKETCH_ACCURACY.
    """
    estimates = percentile_approx(
        "value", [level / 1000 for level in per_milles], SKETCH_ACCURACY
    )
    long_df = cells(df, columns, "double")
    estimates_df = long_df.groupBy("slot").agg(
        count("value").alias("n"), estimates.alias("at")
    )
    return (
        add_rows_for_missing_columns(
            replace_slot_with_column_name(estimates_df, columns), columns
        )
        .select("*", posexplode(lit(list(per_milles))).alias("level", "per_mille"))
        .selectExpr(
            "column_name", "per_mille", "coalesce(n, 0) as n", "at[level] as estimate"
        )
    )


def _deduplicate_within_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_table_chunks(batches):
        for slot, column in enumerate(chunk.columns):
            if pa.types.is_floating(column.type):
                # Adding zero normalises -0.0 to 0.0 so that they count as one value.
                column = pc.add(column.filter(pc.is_finite(column)), 0.0)
            values, counts = column.drop_null().value_counts().flatten()
            slots = pa.repeat(slot, len(values))
            yield pa.record_batch(
                {"slot": slots, "value": values.cast(pa.string()), "n": counts}
            )


def compute_approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return exact non-missing counts and HyperLogLog distinct counts (about 0.6% standard error)."""
    ship_package(df.sparkSession)
    report_df = (
        df.mapInArrow(_deduplicate_within_chunks, "slot long, value string, n long")
        .groupBy("slot")
        .agg(
            F.sum("n").alias("n_present"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64("value"), 15)).alias(
                "n_distinct"
            ),
        )
    )
    return add_rows_for_missing_columns(
        replace_slot_with_column_name(report_df, df.columns), df.columns
    ).fillna(0)


def observed_groups(df: DataFrame) -> FeatureGroups:
    """Infer feature groups from the data: categorical (text), binary (0/1 or boolean) or numeric."""
    numeric_columns = get_numeric_columns(df)
    cleaning_sql = _build_cleaning_sql(df)
    binary_checks = ", ".join(
        f"bool_and(double({cleaning_sql[name]}) in (0, 1))" for name in numeric_columns
    )
    binary_mask = df.agg(expr(f"array({binary_checks})")).first()[0]
    boolean_columns = {name for name, dtype in df.dtypes if dtype == "boolean"}
    numeric_pairs = [
        (name, "binary" if is_binary or name in boolean_columns else "numeric")
        for name, is_binary in zip(numeric_columns, binary_mask)
    ]
    categorical_pairs = [
        (name, "categorical")
        for name in get_text_columns(df)
        if name not in (ID, TARGET)
    ]
    return FeatureGroups.from_pairs(numeric_pairs + categorical_pairs)
