"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH_SQL = "timestamp_ntz '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "interval '0.000001' second"


def to_micros(column_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(f"({column_name} - {_EPOCH_SQL}) div {_MICROSECOND_SQL}")


def interval_to_micros(interval: str) -> Column:
    """Convert an interval such as '36 hours' to microseconds."""
    return expr(f"(interval {interval}) div {_MICROSECOND_SQL}")


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH_SQL) + expr(_MICROSECOND_SQL) * micros


def floor_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of ``interval_micros``, including pre-epoch values."""
    return micros - pmod(micros, lit(interval_micros))
