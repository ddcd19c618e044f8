"""Lenient string parsing: invalid values become null instead of failing the job.

Spark's built-in casts are too permissive (``3f``, ``NaN``, a bare year as a date), so the input is
validated first.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

from siftline.functions.numeric import finite_or_null, is_whole

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Missing-value markers used in manually maintained CSV files.
MISSING_TOKENS = ("", " ", "NA", "N/A", "null")

_EXACT_DOUBLE_LIMIT = 2.0**53


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def tokens_to_null(text: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace strings that exactly match one of ``tokens`` with null."""
    return when(~text.isin(list(tokens)), text)


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with optional sign, point, exponent and padding as a finite double."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a bigint; ``2.0`` is not accepted."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number (``12``, ``12.0``, ``1.2e1``) as a bigint with full 64-bit precision."""
    double_value = text.try_cast("double")
    decimal_value = text.try_cast("decimal(38, 19)")
    bigint_value = when(
        F.abs(double_value) < _EXACT_DOUBLE_LIMIT, double_value.try_cast("bigint")
    ).when(decimal_value == floor(decimal_value), decimal_value.try_cast("bigint"))
    is_valid = text.rlike(DECIMAL_PATTERN) & is_whole(double_value)
    return coalesce(parse_integer(text), when(is_valid, bigint_value))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_date_as_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date as a midnight timestamp without time zone."""
    return parse_date(text).cast("timestamp_ntz")


def parse_boolean(text: Column) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return when(text.isin("true", "false"), text == "true")
