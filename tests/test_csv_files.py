"""Test batch and streaming CSV reads against Python's csv module. All data is synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import spark_partition_id
from siftline.sources.csv_files import read_inferred_csv, read_text_csv
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    write_files,
)

LOG_HEADERS = (
    "ip,timestamp,path,status,user_agent",
    "status,ts,ip,path",
    "\ufeffx,path,ip,ts,status",
)
FIELDS = [
    "",
    "a",
    " é ",
    '5" disk',
    "\\",
    '"a,b"',
    '""""',
    '"\r\n"',
    '"a\n\n"",\nb\r"',
    '",\n,"',
]


def generate_messy_csv(header, num_records, seed, fields=FIELDS):
    rng = random.Random(seed)
    lines = [
        ",".join(rng.choices(fields, k=header.count(",") + 1))
        for _ in range(num_records)
    ]
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r\n\r\n"]) for line in [header, *lines]
    )


def parse_with_stdlib_csv(text):
    return list(
        csv.DictReader(io.StringIO(text.removeprefix("\ufeff").lstrip(), newline=""))
    )


@pytest.fixture
def log_texts():
    return {
        f"log{seed}": generate_messy_csv(header, 80, seed)
        for seed, header in enumerate(LOG_HEADERS)
    }


@pytest.mark.parametrize("block_bytes", ["128m", "190"])
def test_parses_mixed_line_endings_and_quotes_across_splits(
    spark, tmp_path, set_conf, block_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": block_bytes})
    texts = {
        "crlf then lf": "a,b\r\n" + "1,2\r\n" * 50 + "3,4\n" * 50,
        "lf then crlf": "\n" * 250 + "b,a\n" + "1,2\n" * 50 + "3,4\r\n" * 50 + "5,6",
        "messy": generate_messy_csv("\ufeffb,c,a", 200, 0),
        "value across blocks": 'a,b\n1,"'
        + 'x,""y""\r\n' * 80
        + '"\n2,"'
        + "\n" * 400
        + '"\n3,4\n',
        "header across lines": '"two\nlines",a,b\r\n1,2,3\r\n',
    }
    df = read_text_csv(spark, write_files(tmp_path, **texts), ["a", "b"], optional=())
    expected = (row for text in texts.values() for row in parse_with_stdlib_csv(text))
    assert_same_rows(
        df.collect(), [(row["a"] or None, row["b"] or None) for row in expected]
    )


def test_files_without_multiline_values_are_not_shuffled(spark, tmp_path):
    df = read_text_csv(
        spark, write_files(tmp_path, one='id,q1\n1,"a,b"\n', two="q1,id\nc,2\n")
    )
    assert collect_tuples(df) == [("1", "a,b"), ("2", "c")]
    assert "hashpartitioning" not in get_physical_plan(df)


def test_multiline_block_is_shuffled_once_into_multiple_partitions(
    spark, tmp_path, set_conf
):
    set_conf(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    text = 'a,b\n1,"two\nlines"\n' + f"2,{'x' * 70}\n" * 99_999
    df = read_text_csv(spark, write_files(tmp_path, big=text))
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 80_000
    assert get_physical_plan(df).count("hashpartitioning") == 1


@pytest.mark.parametrize("block_bytes", ["128m", "30k"])
def test_parses_edge_case_records_across_splits_within_block(
    spark, tmp_path, set_conf, block_bytes
):
    set_conf({"spark.sql.files.maxPartitionBytes": block_bytes})
    set_conf({"spark.sql.files.minPartitionNum": "1"})
    texts = {
        "messy": generate_messy_csv("b,c,a", 6000, 1),
        "repeated": "a,b\n" + '1,"x\ny"\n' * 5000 + ",\n" * 3 + '"",""\n\n2\n',
        "long value": 'a,b\n1,"'
        + "".join(f'{i},""\n' for i in range(12_000))
        + '"\n2,3\n',
        "late header": "\n" * 5000 + '"two\nlines",b,a\n,"\n",\n',
        "header only": "a,b\n",
        "empty": "",
    }
    expected = [
        (r["a"] or None, r["b"] or None)
        for t in texts.values()
        for r in parse_with_stdlib_csv(t)
    ]
    # An unclosed quote causes the rest of the file to be read as a single record.
    input_dir = write_files(tmp_path, **texts, unclosed='a,b\n1,"' + "x\n" * 5000)
    df = read_text_csv(spark, input_dir, ["a", "b"], optional=())
    assert_same_rows(df.collect(), [*expected, ("1", '"x')])


def test_infers_narrowest_type_per_column(spark, tmp_path):
    text = "a,b,c,d,e,f\n1,true,2026-01-02,2026-01-02T03:04:05,,1\r\n"
    text += "4000000000,False,,2026-01-03,,x\n"
    dtypes = [
        dtype
        for _, dtype in read_inferred_csv(spark, write_files(tmp_path, one=text)).dtypes
    ]
    assert dtypes == ["bigint", "boolean", "date", "timestamp", "string", "string"]


def test_single_line_records_bypass_shuffle_when_multiline_is_rare(spark, tmp_path):
    input_dir = write_files(
        tmp_path, breaks='a,b\n1,"x\ny"\n', plain="b,a\n" + "2,\n" * 50
    )
    df = read_text_csv(spark, input_dir, ["a", "b"])
    assert "Union" in get_physical_plan(df)
    assert collect_tuples(df) == [(None, "2")] * 50 + [("1", "x\ny")]


def test_multiline_read_fails_if_block_boundaries_change(spark, tmp_path, set_conf):
    df = read_text_csv(spark, write_files(tmp_path, one="a,b\n" + '1,"x\ny"\n' * 100))
    set_conf({"spark.sql.files.maxPartitionBytes": "300"})
    with pytest.raises(SparkRuntimeException, match="changed while they were read"):
        df.collect()
