"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskframe.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
SALTS = 4_096


class LookupTable:
    """A lookup table that is checkpointed and sized once for reuse across joins.

    A small table is broadcast. Otherwise the join is salted with a hash of ``salt_columns``, and
    each lookup row is replicated only for the salt values that occur with its key.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self.table = materialize(lookup_df)
        self.keys = list(join_keys)
        (size_bytes,) = self.table.agg(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        self.is_small = (size_bytes or 0) <= BROADCAST_BYTES

    def join(
        self, rows: DataFrame, salt_columns: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(self.table), self.keys, how)
        salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_columns), lit(SALTS)))
        replicated_df = (
            salted_df.select(*self.keys, "_salt").distinct().join(self.table, self.keys)
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` through a single-use ``LookupTable``."""
    return LookupTable(lookup_df, join_keys).join(rows, salt_columns, how)
