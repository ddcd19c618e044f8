import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, parse_json

from siftline.functions import json_values, numeric, parsing, text, times
from tests.awkward_tables import MALFORMED_JSON, INVALID_NUMBERS
from tests.helpers import collect_column


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values, preserving input order."""

    def apply_to_values(column_fn, values, spark_type="string"):
        df = spark.createDataFrame(
            list(enumerate(values)), f"no int, value {spark_type}"
        )
        return collect_column(
            df.select("no", column_fn(col("value")).alias("result")), "result", "no"
        )

    return apply_to_values


@pytest.fixture
def check(apply):
    def assert_results(column_fn, expected, spark_type="string"):
        assert (
            dict(zip(expected, apply(column_fn, list(expected), spark_type)))
            == expected
        )

    return assert_results


def test_parse_decimal_parses_valid_input_and_nulls_invalid(check):
    valid_cases = {
        "+3": 3.0,
        ".2": 0.2,
        "5.": 5.0,
        " 1.5e2 ": 150.0,
        "-0.50": -0.5,
        "1E-2": 0.01,
    }
    check(
        parsing.parse_decimal,
        valid_cases | dict.fromkeys([None, "", "1e", "1 2", *INVALID_NUMBERS]),
    )


def test_parse_whole_number_preserves_int64_precision(check):
    valid_cases = {
        "12": 12,
        " 12.0 ": 12,
        "1.2e1": 12,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid_cases = dict.fromkeys(
        ["2.5", "1e-30", "1e30", "9007199254740993.5", *INVALID_NUMBERS]
    )
    check(parsing.parse_whole_number, valid_cases | boundary_cases | invalid_cases)


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid_dates = [
        "2026",
        "2026-02-30",
        "2026-3-2",
        "2026-03-02 ",
        "2026-03-02\n",
        "0000-01-01",
        None,
    ]
    check(
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates),
    )


def test_tokens_to_null_requires_exact_match(check):
    unchanged_cases = {value: value for value in ["na", "  ", "NULL", "N/A "]}
    check(
        parsing.tokens_to_null,
        unchanged_cases | dict.fromkeys(["", " ", "NA", "N/A", "null", None]),
    )


def test_rounds_half_to_even(check):
    check(
        numeric.round_half_even,
        {0.5: 0.0, 1.5: 2.0, 8.5: 8.0, -2.5: -2.0, None: None},
        "double",
    )
    check(
        lambda value: numeric.round_half_even(value, 2),
        {1.015: 1.01, 0.125: 0.12},
        "double",
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    df = spark.range(50_000, numPartitions=partitions)
    total = df.agg(numeric.money_sum(col("id") * 7 + 0.45)).first()[0]
    assert total == math.fsum(i * 7 + 0.45 for i in range(50_000))


def test_clip_preserves_nulls(check):
    expected = {-1.0: 0.0, 0.5: 0.5, 9.0: 1.0, None: None}
    check(lambda value: numeric.clip(value, 0.0, 1.0), expected, "double")


@pytest.mark.parametrize("bits", [8, 40])
def test_magnitude_bucket_is_monotonic_over_full_double_range(apply, bits):
    positive = [
        5e-324,
        1e-300,
        0.999,
        1.0,
        math.nextafter(1, 2),
        3.0,
        sys.float_info.max,
        math.inf,
    ]
    values = [-value for value in reversed(positive)] + [-0.0, 0.0] + positive
    buckets = apply(
        lambda value: numeric.magnitude_bucket(value, bits), values, "double"
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values) - 3


def test_normalize_label_trims_whitespace_and_lowercases(check):
    expected = {" FOOD ": "food", "\t DÉCOR\u3000\n": "décor", "A  B": "a  b", " ": ""}
    check(text.normalize_label, expected)


def test_full_match_rejects_trailing_newline(check):
    expected = {"ab": True, "ab\n": False, "a b": False}
    check(lambda value: text.full_match(value, r"\S+|x"), expected)


def test_epoch_seconds_conversion_ignores_time_zone(check):
    new_york_dst_gap = datetime(2026, 3, 8, 2, 30)
    expected = {datetime(1970, 1, 2): 86_400.0, new_york_dst_gap: 1_772_937_000.0}
    check(times.to_epoch_seconds, expected, "timestamp_ntz")
    check(
        times.from_epoch_seconds,
        {seconds: ts for ts, seconds in expected.items()},
        "double",
    )


def test_parse_json_strict_accepts_only_one_valid_json_value(check):
    valid_cases = {
        "{}": "object",
        " [1] ": "array",
        '"1"': "string",
        "1e2": "number",
        "null": "null",
    }
    invalid_cases = dict.fromkeys(
        [*MALFORMED_JSON, "1,2", "1]", "1,0]", " ", "\ufeff{}"]
    )
    check(
        lambda value: json_values.json_type(json_values.parse_json_strict(value)),
        valid_cases | invalid_cases,
    )


@pytest.mark.parametrize(
    ("read", "accepted"),
    [
        (json_values.as_integer, {"1": 1}),
        (json_values.as_string, {'"1"': "1"}),
        (json_values.as_boolean, {"true": True}),
        (
            json_values.as_number,
            {"1": 1.0, "1.0": 1.0, '"1"': 1.0, "1.5": 1.5, "1e2": 100.0},
        ),
        (json_values.as_whole_number, {"1": 1, "1.0": 1, '"1"': 1, "1e2": 100}),
    ],
)
def test_json_accessors_return_null_for_incompatible_types(check, read, accepted):
    values = [
        "1",
        "1.0",
        '"1"',
        "1.5",
        "1e2",
        "1e999",
        "true",
        "null",
        "[1]",
        '{"a": 1}',
    ]
    check(lambda value: read(parse_json(value)), dict.fromkeys(values) | accepted)
