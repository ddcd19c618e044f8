"""Exceptions and validation helpers for invalid job input."""

from collections.abc import Iterable


class DataError(ValueError):
    """Base class for errors caused by invalid input data."""


class MissingColumnsError(DataError):
    """Required columns are missing."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"required columns are absent: {', '.join(self.columns)}")


class DuplicateKeyError(DataError):
    """A lookup table contains duplicate keys."""


class InvariantError(DataError):
    """A table fails the data quality checks required for publishing."""

    def __init__(self, violations: dict[str, int]):
        self.violations = violations
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(violations.items())
        )
        super().__init__(f"violated checks: {summary}")


class IncompleteOrdersError(DataError):
    """The order data is too incomplete to build a report."""


def require_at_least_one(**limits: int) -> None:
    """Raise ``ValueError`` for the first named limit that is below 1."""
    for name, value in limits.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` with the sorted names of any missing required columns."""
    missing = set(required).difference(available)
    if missing:
        raise MissingColumnsError(missing)
