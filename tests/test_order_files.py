"""Tests for the uploaded order file queries, using Python's CSV reader as the reference."""

import csv
import io
import math
import re
from datetime import date

import pytest

from siftline.errors import MissingColumnsError
from siftline.plans import order_files
from siftline.sources.tables import ORDER_FILES
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, read_raw_rows, collect_tuples, write_files

REQUIRED_COLUMNS = {"order_id", "category", "quantity", "unit_price"}
COLUMNS = [
    "order_id",
    "order_date",
    "region",
    "category",
    "quantity",
    "unit_price",
    "discount",
]


def parse_order_files(data_dir):
    for file in read_raw_rows(data_dir, ORDER_FILES):
        text = (file["csv_text"] or "").removeprefix("\ufeff")
        header, *records = [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ] or [[]]
        yield file, header, [dict(zip(header, record)) for record in records]


def to_number(text):
    try:
        number = float(text) if re.fullmatch(r"[-+ .0-9eE]+", text or "") else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def to_date(text):
    try:
        parsed_date = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def infer_column_type(values):
    type_checks = {
        "bigint": lambda text: re.fullmatch(r" *[-+]?[0-9]+ *", text)
        and abs(int(text)) < 2**63,
        "double": lambda text: to_number(text) is not None,
        "date": to_date,
    }
    return next(
        (
            name
            for name in type_checks
            if values and all(map(type_checks[name], values))
        ),
        "string",
    )


def test_parses_records_using_per_file_header(spark, data_dir):
    expected = [
        (file["file_id"], row_number, *map(record.get, [*COLUMNS, "note"]))
        for file, _, records in parse_order_files(data_dir)
        for row_number, record in enumerate(records, 1)
    ]
    assert_same_rows(order_files.scan_csv_text(spark, data_dir).collect(), expected)


def test_infers_types_from_all_values(spark, data_dir):
    expected = []
    for file, header, records in parse_order_files(data_dir):
        for position, name in enumerate(header, 1):
            values = [record[name] for record in records if record.get(name)]
            counts = len(values), len(records) - len(values)
            expected.append(
                (file["file_id"], position, name, infer_column_type(values), *counts)
            )
    assert_same_rows(order_files.infer_csv_types(spark, data_dir).collect(), expected)


def test_reports_missing_columns_per_file(spark, data_dir):
    expected = []
    for file, header, _ in parse_order_files(data_dir):
        missing_columns = ",".join(sorted(REQUIRED_COLUMNS.difference(header)))
        expected.append(
            (file["file_id"], file["file_name"], not missing_columns, missing_columns)
        )
    assert_same_rows(
        order_files.check_required_columns(spark, data_dir).collect(), expected
    )


def test_ingests_valid_files_with_typed_columns(spark, data_dir):
    def empty_to_none(text):
        return text or None

    parsers = dict(
        zip(
            COLUMNS,
            [empty_to_none, to_date, empty_to_none, empty_to_none, *[to_number] * 3],
        )
    )
    expected = [
        (
            file["file_id"],
            row_number,
            *(parse(record.get(name)) for name, parse in parsers.items()),
        )
        for file, header, records in parse_order_files(data_dir)
        for row_number, record in enumerate(records, 1)
        if REQUIRED_COLUMNS <= set(header)
    ]
    assert_same_rows(
        order_files.ingest_order_files(spark, data_dir).collect(), expected
    )


def test_reads_large_fields_intact_and_isolates_malformed_files(spark, tmp_path):
    note = 'a "b",\r\n' * 50_000
    escaped_note = note.replace('"', '""')
    files = [
        (1, "broken", 'order_id,note\n1,"never closed\n2,x"y"z"\n'),
        (2, "huge", f'note,order_id\n"{escaped_note}",7{",x" * 50_000}\n5" disk,8'),
    ]
    records_df = order_files.scan_csv_text(
        spark, write_tables(tmp_path, order_files=files)
    )
    actual = collect_tuples(records_df.filter("file_id = 2").select("order_id", "note"))
    assert actual == [("7", note), ("8", '5" disk')]


def test_ingests_directory_and_quarantines_rejected_files(spark, tmp_path, out):
    valid_csv = "unit_price,quantity,category,order_id\n2.5,two,Toys,A\n"
    input_dir = write_files(
        tmp_path / "in", good=valid_csv, bad="order_id,Category,quantity\n", empty=""
    )
    for _ in range(2):
        orders_df = order_files.run_order_ingest(spark, input_dir, out)
    assert collect_tuples(orders_df.drop("file_id")) == [
        (1, "A", None, None, "Toys", None, 2.5, None)
    ]
    rejected_df = spark.read.parquet(f"{out}/refused_files").select("absent_columns")
    assert collect_tuples(rejected_df) == [
        (sorted(REQUIRED_COLUMNS),),
        (["category", "unit_price"],),
    ]


def test_strict_mode_fails_before_writing_output(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", bad="quantity,order_id\n1,A\n")
    with pytest.raises(MissingColumnsError, match="category, unit_price"):
        order_files.run_order_ingest(
            spark, input_dir, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()
