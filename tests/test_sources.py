from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from siftline.errors import MissingColumnsError
from siftline.plans.diagnosis import run_csv_profile
from siftline.sources import batch_tables
from siftline.sources.batch_tables import BatchTable, KeyedTable
from siftline.sources.csv_files import read_text_csv, read_typed_csv, write_csv
from tests.helpers import collect_tuples, write_files


def test_reads_csv_by_column_name_with_bom_and_mixed_line_endings(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a='\ufeffb,a\r\n" x ",1\r\n\r\n', b='b,a\n"q""\\",\n'
    )
    df = read_text_csv(spark, input_dir, ["a", "b"])
    assert collect_tuples(df.select("a", "b")) == [(None, 'q"\\'), ("1", " x ")]


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    files = {
        "one": "a,b\n1,2\n",
        "two + [2].csv": "b,a\n4,3\n",
        "three": "c,b,a\nx,6,5\n",
    }
    input_dir = write_files(tmp_path, **files)
    df = read_text_csv(spark, input_dir, ["a", "b"]).select("a", "b", "c")
    assert collect_tuples(df) == [("1", "2", None), ("3", "4", None), ("5", "6", "x")]


@pytest.mark.parametrize(
    ("last_line", "last_row"),
    [
        ('5" disk,"a,""b"""', ('5" disk', 'a,"b"')),
        ('"two\nlines",x', ("two\nlines", "x")),
        ('5" disk,"a""\n"', ('5" disk', 'a"\n')),
    ],
)
def test_large_csv_is_split_despite_quotes_and_newlines(
    spark, tmp_path, set_conf, last_line, last_row
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_text_csv(
        spark, write_files(tmp_path, big="a,b\n" + "1,2\n" * 999 + last_line)
    )
    assert df.rdd.getNumPartitions() > 3
    assert collect_tuples(df) == [("1", "2")] * 999 + [last_row]


def test_handles_unnamed_and_duplicate_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, one=",a,note,note\n0,1,x,y\n", two="note,,note,a\nx,0,y,2\n"
    )
    assert collect_tuples(read_text_csv(spark, input_dir, ["a"]).select("a")) == [
        ("1",),
        ("2",),
    ]
    assert len(run_csv_profile(spark, f"{input_dir}/one").collect()) == 4


def test_missing_path_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text_csv(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingColumnsError) as exc_info:
        read_text_csv(spark, write_files(tmp_path, one="A,b\n1,2\n"), ["z", "b", "a"])
    assert exc_info.value.columns == ["a", "z"]


def test_typed_csv_round_trips_and_second_write_overwrites(spark, out):
    schema = "id bigint, at timestamp_ntz, x double, text string"
    rows = [
        (None,) * 4,
        (2**63 - 1, datetime(2026, 3, 8, 2, 30, 0, 1), 0.1 + 0.2, ' "a",\r\n'),
    ]
    for _ in range(2):
        write_csv(spark.createDataFrame(rows, schema), out)
    assert collect_tuples(read_typed_csv(spark, out, schema)) == rows


def test_profiles_csv_with_inferred_schema(spark, tmp_path):
    text = "n,price.`net`,name\n1,2,a\n2,NaN,3\n3,4.5,\n"
    assert collect_tuples(
        run_csv_profile(spark, write_files(tmp_path, one=text)).drop("std")
    ) == [
        ("n", "int", 3, 0, 2.0, 1.0, 1.5, 2.0, 2.5, 3.0),
        ("name", "string", 3, 1, *[None] * 6),
        ("price.`net`", "double", 3, 1, 3.25, 2.0, 2.625, 3.25, 3.875, 4.5),
    ]


def test_incomplete_batch_is_ignored_and_can_be_rewritten(spark, out):
    table = BatchTable(spark, out, "id bigint")
    assert (table.batches(), collect_tuples(table.read())) == ([], [])
    for batch_id in (10, 9, 11):
        table.write(batch_id, spark.range(1))
    # Simulate a job failure just before the last write is committed.
    Path(out, "batch=11", "_SUCCESS").unlink()
    assert collect_tuples(table.read()) == [(0, 9), (0, 10)]
    table.write(11, spark.range(5, 6))
    assert collect_tuples(table.read()) == [(0, 9), (0, 10), (5, 11)]


def test_upsert_keeps_latest_row_per_key_and_compacts_batches(spark, out, monkeypatch):
    monkeypatch.setattr(batch_tables, "MAX_UNMERGED_BATCHES", 2)
    schema = "key string, version int"
    table = KeyedTable(spark, out, schema, ["key"])
    expected = {}
    keys_by_batch = {0: ["a", None], 1: ["b", ""], 2: ["a"], 5: [None], 7: ["b"]}
    for batch_id in [0, 1, 1, 2, 2, 5, 7]:
        keys = keys_by_batch[batch_id]
        table.upsert(
            batch_id, spark.createDataFrame([(key, batch_id) for key in keys], schema)
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(collect_tuples(table.current()), key=str) == sorted(
            expected.items(), key=str
        )
    scanned_partitions = {
        Path(file).parent.name for file in table.current().inputFiles()
    }
    assert scanned_partitions == {"batch=5", "batch=7"}
    with pytest.raises(ValueError, match="too late"):
        table.upsert(3, table.current())
