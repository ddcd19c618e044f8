"""Test helpers for collecting results and comparing them with reference SQL."""

import itertools
import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq

from tests.awkward_tables import TABLES


class InjectedFailure(Exception):
    """Simulated failure that interrupts a running job."""


def fail_on_nth_call(target, name, n, after=False):
    """Patch a function so that its n-th call raises ``InjectedFailure``, before or after it runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != n:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    return mock.patch.object(target, name, wrapper)


def read_raw_rows(data_dir, table):
    """Read a raw table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def collect_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def collect_column(df, column, order_by):
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def write_files(output_dir, **contents_by_name):
    """Write each named file without newline translation and return the output directory."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, text in contents_by_name.items():
        (Path(output_dir) / name).write_bytes(text.encode())
    return str(output_dir)


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the raw tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir, ignore_columns=()):
    """Assert that columns and rows match, except ``ignore_columns``, which SQL cannot produce."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    df = df.drop(*ignore_columns)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(map(_values_match, found, wanted)), (
            found,
            wanted,
        )
    assert len(actual) == len(expected), (len(actual), len(expected))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row):
    """Sort by non-float values first, so that rounding errors cannot change how rows are paired."""
    exact_key = [(0, "") if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key, [(1, v) if isinstance(v, float) else (0, 0) for v in row]
