"""Null-safe arithmetic. Missing values are always represented as null, never NaN or infinity."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)? *"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(value: str) -> str:
    """Format a string as a SQL literal, hex-encoding it if it has special characters to avoid escaping."""
    is_plain = re.fullmatch(r"[\w ]*", value, re.ASCII)
    return f"'{value}'" if is_plain else f"string(x'{value.encode().hex()}')"


def string_array_sql(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"cast(array({', '.join(map(text_sql, values))}) as array<string>)"


def double_array_sql(values: Iterable[float]) -> str:
    """Format numbers as a SQL array literal without losing precision."""
    return f"cast(array({', '.join(repr(str(value)) for value in values)}) as array<double>)"


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since a long chain is slow to analyze and can overflow the stack."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum_sql(terms[:mid])} + {balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < math.inf, value)


def finite_or_null_sql(expression: str) -> str:
    """Return ``finite_or_null`` as a SQL string, which is much faster to build for hundreds of columns."""
    return f"if(abs({expression}) < double('inf'), {expression}, null)"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the denominator is zero or the result overflows."""
    return finite_or_null(try_divide(numerator, denominator))


def share(part: Column | str, total: Column | str) -> Column:
    """Divide ``part`` by ``total``, returning 0 if ``total`` is zero."""
    return coalesce(try_divide(part, total), lit(0.0))


def md5_hash60(column: Column) -> Column:
    """Return the first 60 bits of the value's MD5 hash as a long."""
    return conv(md5(column.cast("string")).substr(1, 15), 16, 10).cast("long")


def set_checksum(column: Column) -> Column:
    """Aggregate distinct values into an order-independent checksum by XORing their hashes."""
    return coalesce(bit_xor(md5_hash60(column)), lit(0))


def uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing ``keys``."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
