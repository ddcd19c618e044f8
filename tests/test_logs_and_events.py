from datetime import datetime

import pytest

from siftline.errors import InvariantError
from siftline.plans import events, logs
from tests.helpers import get_physical_plan, collect_tuples, write_files

LOGS_CSV = """status,path,timestamp,ip
200,/b,2025-03-01T09:00:00,192.0.2.9
503,/a,2025-03-01T09:59:59,192.0.2.1
 500,/a,2025-03-02T10:00:00,192.0.2.2
5xx,/b,short,
"""
EVENTS_CSV = """amount,event_type,event_id,user_id,ts
10,refund,1,9007199254740993,2025-01-01 02:03:04
30,paid,2,1,2025-01-01T02:03:04.000005
20,paid,3,1,
0,view,4,,
NaN,paid,5,1,
7,,6,1,
"""


def test_log_report_breaks_ties_by_first_occurrence(spark, tmp_path):
    input_dir = write_files(tmp_path, log=LOGS_CSV)
    assert collect_tuples(
        logs.run_log_report(spark, input_dir, top_n=2, time_column="timestamp")
    ) == [
        ("error_5xx", "", None, 2, 50.0),
        ("hour", "", None, 1, None),
        ("hour", "09", None, 2, None),
        ("hour", "10", None, 1, None),
        ("top_ip", "192.0.2.1", 2, 1, None),
        ("top_ip", "192.0.2.9", 1, 1, None),
        ("top_path", "/a", 2, 2, None),
        ("top_path", "/b", 1, 2, None),
        ("total", "", None, 4, None),
    ]


def test_logs_with_multiline_values_are_counted_in_single_scan(spark, tmp_path):
    # Synthetic requests: a duplicate with a newline in its path, a blank line and empty fields.
    text = "line_no,ip,ts,path,status\n" + '7,x,2025-03-01T09:00:00,"/a\nb",503\n' * 2
    input_dir = write_files(tmp_path, log=text + "\n3,,,,\r\n,,,,\n")
    assert collect_tuples(logs.run_log_report(spark, input_dir)) == [
        ("error_5xx", "", None, 2, 50.0),
        ("hour", "", None, 2, None),
        ("hour", "09", None, 2, None),
        ("top_ip", "", 1, 2, None),
        ("top_ip", "x", 2, 2, None),
        ("top_path", "", 1, 2, None),
        ("top_path", "/a\nb", 2, 2, None),
        ("total", "", None, 4, None),
    ]
    assert (
        get_physical_plan(logs.read_logs(spark, input_dir)).count("FileScan text") == 1
    )


def test_empty_log_reports_zero_total_and_error_rate(spark, tmp_path):
    report_df = logs.run_log_report(
        spark, write_files(tmp_path, log="ip,ts,path,status\n")
    )
    assert collect_tuples(report_df) == [
        ("error_5xx", "", None, 0, 0.0),
        ("total", "", None, 0, None),
    ]


def test_event_summary_is_sorted_by_frequency(spark, tmp_path):
    summary_df = events.run_event_summary(
        spark, write_files(tmp_path, events=EVENTS_CSV)
    )
    assert summary_df.collect() == [
        ("paid", 2, 25.0, 1),
        ("refund", 1, 10.0, 2),
        (None, 1, 7.0, 3),
    ]


def test_event_summary_fails_if_sql_and_dataframe_results_differ(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        events, "SUMMARY_QUERY", events.SUMMARY_QUERY.replace("avg(", "max(")
    )
    with pytest.raises(InvariantError, match="forms_differ"):
        events.run_event_summary(spark, write_files(tmp_path, events=EVENTS_CSV))


def test_convert_events_preserves_values(spark, tmp_path, out):
    for _ in range(2):
        rows = collect_tuples(
            events.convert_events(
                spark, write_files(tmp_path / "in", a=EVENTS_CSV), out
            )
        )
    assert rows[:2] == [
        (1, 2**53 + 1, "refund", datetime(2025, 1, 1, 2, 3, 4), 10.0),
        (2, 1, "paid", datetime(2025, 1, 1, 2, 3, 4, 5), 30.0),
    ]
    assert rows[4:] == [(5, 1, "paid", None, None), (6, 1, None, None, 7.0)]


def test_top_users_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(events.top_users_by_amount(spark, awkward_dir))
    assert (
        "EqualTo(event_type,order_paid)" in plan and "GreaterThan(amount,0.0)" in plan
    )
    assert "ReadSchema: struct<user_id:bigint,event_type:string,amount:double>" in plan
    assert "TakeOrderedAndProject" in plan
