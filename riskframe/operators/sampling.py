"""Stratified splits, samples and folds with exact sizes.

Rows are ordered by class, then by a seeded hash. Systematic sampling over that order gives an exact
total and keeps every class within one row of its proportional share, for any number of classes.
Subsequent samples and folds reuse the ordering, so together they cost a single shuffle.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from riskframe.operators.ordered import add_row_number

SEED = 42
SAMPLING_ORDER_COLUMNS = ("place", "line_length")


def add_stratified_order(
    df: DataFrame, key_column: str, label_column: str, seed: int = SEED
) -> DataFrame:
    """Add each row's zero-based position ``place`` and the total row count ``line_length``.

    ``key_column`` must be unique. The input is scanned more than once, so checkpoint it first if
    it is expensive to compute.
    """
    # Sort by two independent hashes to keep long string keys out of the sort key.
    order_by = [
        label_column,
        xxhash64(lit(seed), key_column),
        F.hash(lit(seed), key_column),
    ]
    ordered_df = add_row_number(
        df, [], order_by, "place", size="line_length", stage=False
    )
    return ordered_df.withColumn("place", col("place") - 1)


def draw(
    ordered_df: DataFrame, fraction: float, flag_column: str, ceil: bool = False
) -> DataFrame:
    """Flag a stratified sample of floor(fraction * rows) rows, rounding up instead if ``ceil`` is set.

    A fraction of 1 or more flags every row. Sampled and unsampled rows are renumbered separately,
    so each subset can be sampled again or assigned to folds.
    """
    if not fraction > 0:
        raise ValueError(f"The share must be positive, not {fraction}.")
    ratio = Fraction(min(fraction, 1)).limit_denominator(1_000_000)
    rounding_offset = ratio.denominator - 1 if ceil else 0
    sample_size_sql = f"((line_length * {ratio.numerator} + {rounding_offset}) div {ratio.denominator})"

    def count_sampled_before(position_sql: str) -> Column:
        return expr(
            f"cast({position_sql} as decimal(19)) * {sample_size_sql} div line_length"
        )

    n_sampled_before = count_sampled_before("place")
    sample_size = expr(sample_size_sql)
    flagged_df = ordered_df.withColumn(
        flag_column, count_sampled_before("place + 1") > n_sampled_before
    )
    return flagged_df.withColumns(
        {
            "place": when(col(flag_column), n_sampled_before).otherwise(
                col("place") - n_sampled_before
            ),
            "line_length": when(col(flag_column), sample_size).otherwise(
                col("line_length") - sample_size
            ),
        }
    )


def fold_index(n_folds: int) -> Column:
    """Return a row's zero-based cross-validation fold, based on its stratified position."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}.")
    return (col("place") % n_folds).cast("int")


def assign_train_test_split(
    ordered_df: DataFrame, test_fraction: float = 0.2
) -> DataFrame:
    """Add ``split``: 'test' for ``test_fraction`` of the rows (rounded up) and 'train' for the rest."""
    flagged_df = draw(ordered_df, test_fraction, "_held", ceil=True)
    return flagged_df.withColumn("split", expr("if(_held, 'test', 'train')")).drop(
        "_held"
    )


def assign_train_val_test_split(
    ordered_df: DataFrame, holdout_fraction: float = 0.3
) -> DataFrame:
    """Add ``split``, dividing the holdout rows evenly between 'test' and 'val'."""
    flagged_df = draw(
        draw(ordered_df, holdout_fraction, "_held", ceil=True), 0.5, "_test", ceil=True
    )
    split = expr(
        "case when not _held then 'train' when _test then 'test' else 'val' end"
    )
    return flagged_df.withColumn("split", split).drop(
        "_held", "_test", *SAMPLING_ORDER_COLUMNS
    )
