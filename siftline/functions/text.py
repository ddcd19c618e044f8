"""String functions with Unicode-aware whitespace handling."""

from collections.abc import Mapping

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat_ws, lower, regexp_replace, when


def strip(text: Column) -> Column:
    """Remove surrounding whitespace, including the tabs and line breaks that ``trim`` leaves."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_label(text: Column) -> Column:
    """Strip and lowercase a label, regardless of the system locale."""
    return lower(collate(strip(text), "UNICODE")).cast("string")


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any trailing line break, matches the pattern."""
    return text.rlike(rf"(?U)\A(?:{pattern})\z")


def has_content(text: Column) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )


def deduplicate_column_names(column_names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate column names, ignoring case as Spark does."""
    unique_names: dict[str, str] = {}
    for base_name in column_names:
        name, suffix = base_name, 1
        while name.casefold() in unique_names:
            suffix += 1
            name = f"{base_name} ({suffix})"
        unique_names[name.casefold()] = name
    return list(unique_names.values())
