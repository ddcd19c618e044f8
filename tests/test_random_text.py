"""Fuzz tests comparing the text parsers with Python's on random, mostly malformed strings."""

import csv
import io
import itertools
import json
import random

import pytest
from pyspark.sql.functions import col

from siftline.functions.json_values import parse_json_strict
from siftline.functions.parsing import parse_decimal
from siftline.sources.csv_documents import read_records
from siftline.sources.csv_files import read_typed_csv, write_csv
from tests.helpers import assert_same_rows
from tests.test_order_files import to_number


def generate_random_texts(tokens, count, max_tokens, seed=1):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def create_indexed_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "no bigint, text string")


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validity_matches_python(spark):
    tokens = [
        *'[]{},:" \n\t\x0c\x001-+.e0\\/',
        '"a"',
        '{"k":',
        "true",
        "NaN",
        "\\u00e9",
        "é",
    ]
    fragments = generate_random_texts(tokens, 30_000, 3)
    # Also insert each fragment into a valid document, cycling through every offset.
    document = '{"list": [10, -2.5e3, "some text", null, {}], "flag": false}'
    offsets = itertools.cycle(range(len(document) + 1))
    texts = sorted(
        {
            *fragments,
            *(document[:n] + s + document[n:] for s, n in zip(fragments, offsets)),
        }
    )
    actual_df = create_indexed_df(spark, texts).select(
        "text", parse_json_strict(col("text")).isNotNull()
    )
    assert sum(map(is_json, texts)) > 500
    assert_same_rows(actual_df.collect(), [(text, is_json(text)) for text in texts])


def test_decimal_parsing_matches_python(spark):
    texts = sorted(set(generate_random_texts("0019+-..eE fd\t", 30_000, 7)))
    actual_df = create_indexed_df(spark, texts).select(
        "text", parse_decimal(col("text"))
    )
    assert_same_rows(actual_df.collect(), [(text, to_number(text)) for text in texts])


def test_read_records_parses_python_csv_writer_output(spark):
    values = iter(generate_random_texts('",\r\n\\ a\ufeff\u2028', 18_000, 4))
    documents, expected = [], []
    for file_id in range(2000):
        records = [[next(values) for _ in range(3)] for _ in range(3)]
        text = io.StringIO()
        csv.writer(text).writerows([["a", "b", "c"], *records])
        documents.append(text.getvalue())
        expected += [
            (file_id, row_number, *record)
            for row_number, record in enumerate(records, 1)
        ]
    actual_df = read_records(
        create_indexed_df(spark, documents).toDF("file_id", "csv_text"), ["a", "b", "c"]
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_arbitrary_text_round_trips_through_csv(spark, out, set_conf, line_breaks):
    set_conf({"spark.sql.files.maxPartitionBytes": "20k"})
    texts = generate_random_texts(
        '"",\\ \ta#\x00\x1f\ufeff\u2028' + line_breaks, 20_000, 5
    )
    rows = [
        (first, idx, last)
        for idx, (first, last) in enumerate(zip(texts, reversed(texts)))
    ]
    schema = "first string, no bigint, last string"
    write_csv(spark.createDataFrame(rows, schema).repartition(1), out)
    expected = [(first or None, idx, last or None) for first, idx, last in rows]
    assert_same_rows(read_typed_csv(spark, out, schema).collect(), expected)
