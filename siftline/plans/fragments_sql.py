"""DuckDB SQL fragments shared by the ``_sql`` modules.

Each ``_sql`` module is a single-node SQL reference implementation of the Spark module of the same
name. The queries expect the raw tables to be registered as views and are only run by the tests.
"""

WHITESPACE = r"\t-\r\x{85}\p{Z}"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def parse_bigint_sql(expr: str) -> str:
    """Build SQL that parses an integer-valued decimal string as a bigint."""
    return f"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT)
        WHEN ({parse_decimal_sql(expr)}) % 1 = 0 THEN try_cast({parse_decimal_sql(expr)} AS BIGINT) END"""


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a valid yyyy-MM-dd date."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END"


def round_half_even_sql(expr: str, decimals: int = 0) -> str:
    """Build SQL that rounds half to even (banker's rounding)."""
    scaled = f"(({expr})::DOUBLE * {10**decimals})"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"if({is_tie}, 2 * round({scaled} / 2), round({scaled})) / {10**decimals}"


def winsorize_sql(expr: str, window: str = "") -> str:
    """Build SQL that clips a column to ``[Q1 - 1.5 * IQR, Q3 + 1.5 * IQR]``."""
    q1, q3 = (f"quantile_cont({expr}, {p}) OVER ({window})" for p in (0.25, 0.75))
    iqr_margin = f"1.5 * ({q3} - {q1})"
    clipped = f"least(greatest({expr}, {q1} - {iqr_margin}), {q3} + {iqr_margin})"
    return f"CASE WHEN {expr} IS NOT NULL THEN {clipped} END"


def five_number_summary_sql(expr: str) -> str:
    """Build SQL aggregates for the minimum, quartiles and maximum."""
    return f"""min({expr}) AS min_value, quantile_cont({expr}, 0.25) AS q1,
        quantile_cont({expr}, 0.5) AS q2, quantile_cont({expr}, 0.75) AS q3,
        max({expr}) AS max_value"""


def profile_columns_sql(
    table: str, column_types: dict[str, str], numeric_cols: tuple[str, ...]
) -> str:
    """Build a query with one row per column: missing value count and, if numeric, distribution."""

    def profile_column(name: str, data_type: str) -> str:
        value = f"{name if name in numeric_cols else 'NULL'}::DOUBLE"
        return f"""
        SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
            count(*) - count({name}) AS n_missing, avg({value}) AS mean,
            stddev_samp({value}) AS std, {five_number_summary_sql(value)}
        FROM {table}"""

    return " UNION ALL ".join(
        profile_column(name, data_type) for name, data_type in column_types.items()
    )


def parse_strict_json_sql(expr: str) -> str:
    """Build SQL that parses strict JSON. DuckDB's own cast accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN NOT {is_nonstandard} THEN try_cast({expr} AS JSON) END"
