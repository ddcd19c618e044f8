"""Numeric column expressions that preserve nulls."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log2,
    nanvl,
    rint,
    signum,
    stack,
    try_divide,
    when,
)

# Large enough that log2(x) plus this offset is positive for every positive double x.
_EXPONENT_OFFSET = 1100


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Return whether a double is greater than zero and not NaN."""
    return (value > 0) & ~isnan(value)


def is_whole(value: Column) -> Column:
    """Return whether a double has no fractional part."""
    return value == rint(value)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    if decimals == 0:
        return rint(value)
    return rint(value * 10**decimals) / 10**decimals


def clip(
    value: Column,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clamp a value to the bounds. Unlike plain ``least`` and ``greatest``, this preserves null."""
    return when(value.isNotNull(), least(greatest(value, lit(lower)), lit(upper)))


def money_sum(amount: Column, multiplier: Column | int = 1) -> Column:
    """Sum monetary amounts so that row order does not affect the result after rounding.

    Whole units sum exactly, and the fractional parts are too small to accumulate significant
    floating-point error.
    """
    units = rint(amount)
    return F.sum(units * multiplier) + F.sum((amount - units) * multiplier)


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def ratio_or_zero(part: Column, total: Column) -> Column:
    """Return ``part / total``, or zero if ``total`` is zero or either input is null."""
    return coalesce(try_divide(part, total), lit(0.0))


def stack_numbers(columns: Sequence[str]) -> Column:
    """Unpivot columns into (name, value) rows, casting values to double. NaN becomes null."""
    pairs = [(lit(name), nan_to_null(col(name).cast("double"))) for name in columns]
    return stack(lit(len(pairs)), *(expr for pair in pairs for expr in pair))


def magnitude_bucket(value: Column, bits: int) -> Column:
    """Map doubles to ordered logarithmic buckets, ``2 ** bits`` per power of two.

    The mapping is monotonic, and increasing ``bits`` subdivides the existing buckets.
    The double format alone bounds both the number of buckets, at about ``2 ** (bits + 12)``, and
    the number of distinct values per bucket, at about ``2 ** (53 - bits)``.
    """
    log_bucket = floor(least(log2(F.abs(value)), lit(_EXPONENT_OFFSET)) * 2.0**bits)
    return signum(value).cast("bigint") * (log_bucket + (_EXPONENT_OFFSET << bits))
