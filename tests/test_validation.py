"""Tests for record validation and the user job. All accounts and addresses are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import parse_json, upper

from siftline.errors import DataError, MissingColumnsError
from siftline.operators.validation import (
    BOOLEAN,
    DATE,
    INTEGER,
    TEXT,
    CheckRule,
    Field,
    ListOf,
    Record,
    TransformRule,
    between,
    explode_errors,
    get_valid_records,
    validate_json,
    validate_text,
)
from siftline.plans import users
from siftline.sources.json_documents import explode_pages
from siftline.sources.tables import USER_PAGES
from tests.helpers import (
    collect_column,
    get_physical_plan,
    read_raw_rows,
    collect_tuples,
    write_files,
)

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def user(**overrides):
    record = {
        "id": 1,
        "username": "ada",
        "email": "ada@mail.example",
        "age": 30,
        "is_active": True,
        "signup_date": "2024-01-31",
        "profile": {"country": "XA", "tier": "plus", "score": 50},
    }
    return {
        key: value for key, value in (record | overrides).items() if value is not None
    }


def validate_documents(spark, schema, *documents):
    df = spark.createDataFrame(list(enumerate(documents)), "no int, text string")
    return validate_json(
        df.select("no", parse_json("text").alias("json")), "json", schema
    )


def collect_validation_errors(df):
    return collect_tuples(explode_errors(df, "no").drop("message"))


def test_rules_run_in_order_and_report_only_first_failure(spark):
    is_even = CheckRule("parity", "must be even", lambda value: value % 2 == 0)
    schema = Record(Field("n", INTEGER, [TransformRule(F.abs), between(0, 9), is_even]))
    df = validate_documents(
        spark, schema, '{"n": -4}', '{"n": 11}', '{"n": 3}', '{"n": "3"}', "{}", "[]"
    )
    assert collect_tuples(get_valid_records(df, "no")) == [(0, 4)]
    assert collect_validation_errors(df) == [
        (1, "n", "range"),
        (2, "n", "parity"),
        (3, "n", "type"),
        (4, "n", "missing"),
        (5, "$", "type"),
    ]


def test_optional_fields_may_be_missing_but_not_null(spark):
    nested_schema = Record(
        Field("sizes", ListOf(INTEGER), [between(1, 5)], optional=True)
    )
    schema = Record(
        Field("note", TEXT, optional=True), Field("box", nested_schema, optional=True)
    )
    documents = ["{}", '{"box": {}}', '{"note": null, "box": {"sizes": [1, 6, "2"]}}']
    df = validate_documents(spark, schema, *documents)
    assert collect_tuples(get_valid_records(df, "no")) == [
        (0, None, None),
        (1, None, ([],)),
    ]
    assert collect_validation_errors(df) == [
        (2, "box.sizes.1", "range"),
        (2, "box.sizes.2", "type"),
        (2, "note", "type"),
    ]


def test_with_rules_does_not_mutate_original_schema():
    extended_schema = users.USER.with_rules("profile.tier", TransformRule(upper))
    assert len(dict(extended_schema.walk())["profile", "tier"].rules) == 1
    assert not dict(users.USER.walk())["profile", "tier"].rules


@pytest.mark.parametrize("path", ["nickname", "profile", "age.years", "profile.badge"])
def test_with_rules_rejects_unknown_field(path):
    with pytest.raises(KeyError):
        users.USER.with_rules(path, TransformRule(upper))


def test_validate_text_applies_record_schema_to_string_columns(spark):
    schema = Record(Field("on", BOOLEAN), Field("day", DATE))
    rows = [(0, "true", "2024-02-29"), (1, "", "2023-02-29")]
    df = spark.createDataFrame(rows, "no int, on string, day string")
    assert collect_validation_errors(validate_text(df, schema)) == [
        (1, "day", "type"),
        (1, "on", "missing"),
    ]
    with pytest.raises(MissingColumnsError):
        validate_text(df.drop("day"), schema)


def test_each_page_is_parsed_once_regardless_of_rule_count(spark, awkward_dir):
    assert (
        get_physical_plan(users.valid_users(spark, awkward_dir)).count("parseJson") == 1
    )


def test_user_validation_accounts_for_every_record_and_file(spark, tmp_path, out):
    records = [
        user(tags=["tea"]),
        user(age=-5),
        user(email="not-an-email", id=2.0),
        user(email=None),
        user(profile={"country": "XA", "tier": "plus", "score": 150.0}),
    ]
    page = json.dumps({"count": 99, "results": records}, indent=2)
    input_dir = write_files(
        tmp_path / "in", page=page, cut=page[:-9], array="[]", empty=""
    )

    result = users.run_user_validation(spark, input_dir, out)

    assert collect_tuples(spark.read.parquet(f"{out}/counts")) == [(5, 1, 4)]
    saved_user = spark.read.parquet(f"{out}/users").first()
    assert (saved_user.profile.score, saved_user.tags, saved_user.signup_date.day) == (
        50.0,
        ["tea"],
        31,
    )
    quarantined_rows = sorted(result.quarantine.collect(), key=lambda row: row.idx)
    assert [[error.field for error in row.errors] for row in quarantined_rows] == [
        ["age"],
        ["id", "email"],
        ["email"],
        ["profile.score"],
    ]
    assert repr([json.loads(row.record_json) for row in quarantined_rows]) == repr(
        records[1:]
    )
    statuses = collect_tuples(result.unusable_pages.select("verdict"))
    assert statuses == [("not_json",), ("not_json",), ("not_object",)]


def test_user_validation_supports_json_lines(spark, tmp_path, out):
    page = json.dumps({"results": [user(), user(age=121)]})
    input_dir = write_files(
        tmp_path / "in", one=f"{page}\n\n{page}\n", two=f"{page[:-1]}\r\n{page}"
    )
    result = users.run_user_validation(spark, input_dir, out, json_lines=True)
    assert collect_tuples(result.counts()) == [(6, 3, 3)]
    assert len({row.page_id for row in result.users.collect()}) == 3
    assert collect_tuples(result.unusable_pages.select("body", "verdict")) == [
        (page[:-1], "not_json")
    ]


def test_strict_mode_error_identifies_invalid_file(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", good='{"results": []}', odd_one='{"results": {}}'
    )
    with pytest.raises(DataError, match="odd_one.*no_results"):
        users.run_user_validation(spark, input_dir, out, strict=True)


def test_record_json_preserves_numbers_not_representable_as_double(spark):
    records = [
        '{"a":1e400,"1 \\"2":[-0.123456789012345678901,1.0,"3",false]}',
        "1e-400",
        '"7"',
    ]
    body = f'{{"count": 3, "results": [{", ".join(records)}]}}'
    pages_df = spark.createDataFrame([(1, body)], "page_id bigint, body string")
    assert (
        collect_column(users.describe_elements(pages_df), "record_json", "idx")
        == records
    )


def test_scan_json_envelope_matches_python_json_parser(spark, data_dir):
    def parse_results(body):
        try:
            results = json.loads(body, parse_constant=int)["results"]
        except (ValueError, TypeError, KeyError):
            return []
        return results if isinstance(results, list) else []

    expected = [
        (
            page["page_id"],
            idx,
            JSON_TYPES.get(type(element), "number"),
            len(element) if isinstance(element, dict) else None,
            repr(element),
        )
        for page in read_raw_rows(data_dir, USER_PAGES)
        for idx, element in enumerate(parse_results(page["body"]))
    ]
    actual = collect_tuples(users.scan_json_envelope(spark, data_dir))
    assert [(*row, repr(json.loads(text))) for *row, text in actual] == sorted(expected)


@pytest.mark.parametrize("outsized", ["string", "name", "depth"])
def test_oversized_value_does_not_drop_page_records(spark, outsized):
    extra_field = {
        "string": f'"x": "{"a" * 21_000_000}"',
        "name": f'"{"n" * 60_000}" : 1',
        "depth": f'"x": {"[" * 1001}"]"{"]" * 1001}',
    }[outsized]
    body = f'{{"results": [{{"id": 1, {extra_field}}}, {{"id": 2.0, "s": "[\\""}}]}}'
    pages_df = spark.createDataFrame(
        [(1, body), (2, body[:-1])], "page_id bigint, body string"
    )
    actual_df = explode_pages(pages_df, with_text=True).orderBy("page_id", "idx")
    first, second, malformed = actual_df.select("verdict", "record_json").collect()
    assert json.loads(first.record_json)["id"] == 1
    assert (second, malformed) == (("ok", '{"id":2.0,"s":"[\\""}'), ("not_json", None))


def test_unparseable_oversized_page_is_flagged_too_large(spark, monkeypatch):
    monkeypatch.setattr("siftline.sources.json_documents.MAX_PAGE_BYTES", 12)
    # The truncated page simulates one that is too large for the parser.
    bodies = ['{"results": [1]}', '{"results": [1', "{", None]
    pages_df = spark.createDataFrame(
        list(enumerate(bodies)), "page_id bigint, body string"
    )
    statuses = [
        row.verdict for row in explode_pages(pages_df).orderBy("page_id").collect()
    ]
    assert statuses == ["ok", "too_large", "not_json", "not_json"]
