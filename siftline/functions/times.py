"""Epoch and ISO 8601 helpers for wall-clock times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, substring


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def to_epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp without time zone to Unix epoch seconds, as a double."""
    return (
        (moment - _epoch())
        .cast("interval second")
        .cast("decimal(18, 6)")
        .cast("double")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp without time zone."""
    return _epoch() + make_dt_interval(secs=seconds.cast("decimal(18, 6)"))


def iso_day(text: Column) -> Column:
    """Extract the date from an ISO 8601 string without parsing it."""
    return substring(text, 1, 10)


def iso_hour(text: Column) -> Column:
    """Extract the hour from an ISO 8601 string without parsing it."""
    return substring(text, 12, 2)
