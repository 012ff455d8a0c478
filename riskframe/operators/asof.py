"""As-of join: match each row to the nearest row in time from another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from riskframe.operators.ordered import add_preceding_max


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    timestamp: Column,
    tiebreaker: Column,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to ``left`` holding the matching ``right`` row, or null if there is none.

    The match is the latest row with equal ``join_keys`` at or before ``timestamp``, with ties going to
    the highest ``tiebreaker``. With ``forward`` it is the earliest row at or after ``timestamp``, with
    ties going to the lowest. ``timestamp`` and ``tiebreaker`` must be numeric expressions that resolve
    on both tables. The tables are unioned and scanned in order rather than joined pairwise, so a hot
    key costs no more than many small ones.
    """
    timestamp, tiebreaker = (
        (-timestamp, -tiebreaker) if forward else (timestamp, tiebreaker)
    )
    payload = struct(*(name for name in right.columns if name not in join_keys))
    tagged_right = right.select(
        *join_keys,
        timestamp.alias("_at"),
        lit(0).alias("_side"),
        tiebreaker.alias("_tie"),
        struct(
            timestamp.alias("at"), tiebreaker.alias("tie"), payload.alias("row")
        ).alias("_offer"),
    )
    tagged_left = left.withColumns(
        {"_at": timestamp, "_side": lit(1), "_tie": tiebreaker}
    )
    combined_df = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    matched_df = add_preceding_max(
        combined_df, join_keys, ["_at", "_side", "_tie"], "_offer", "_best"
    )
    return matched_df.filter("_side = 1").select(
        *left.columns, col("_best.row").alias("match")
    )
