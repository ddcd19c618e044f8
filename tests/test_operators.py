import math

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from siftline.errors import DuplicateKeyError, InvariantError
from siftline.operators import joins
from siftline.operators.counting import count_dimensions
from siftline.operators.invariants import count_violations, enforce_invariants
from siftline.operators.joins import LookupTable, lookup_join
from siftline.operators.pivots import CrossTab
from siftline.operators.ranking import (
    arg_max,
    with_global_row_number,
    rank_top_n,
    rank_top_n_per_group,
)
from siftline.operators.reconciliation import reconcile
from tests.helpers import collect_column, get_physical_plan, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def create_skewed_df(spark):
    """Return 8,000 rows in 32 partitions, half of which share a single hot key."""
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    return spark.range(8000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize(
    ("limit", "strategy"),
    [(joins.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_lookup_join_broadcasts_only_small_tables(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.createDataFrame([("a",), ("a",), ("",), (None,), ("z",)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), (None, 2), ("b", 3)], "key string, found int"
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert collect_tuples(joined_df) == [
        (None, 2),
        ("", None),
        ("a", 1),
        ("a", 1),
        ("z", None),
    ]
    assert strategy in get_physical_plan(joined_df)


def test_lookup_size_includes_string_bytes(spark):
    lookup_df = spark.range(2).withColumn("text", repeat(lit("é"), 500_000))
    assert LookupTable(lookup_df, ["id"]).size_bytes > 2_000_000


def test_large_lookup_spreads_hot_key_across_partitions(spark, monkeypatch, set_conf):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    set_conf(NO_COALESCE_CONF)
    lookup_df = spark.range(-1, 8000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = LookupTable(lookup_df, ["key"]).attach(create_skewed_df(spark))
    assert (
        joined_df.filter(col("found") == -col("key")).count()
        == joined_df.count()
        == 8000
    )
    assert get_max_partition_size(joined_df) < 2500


def test_lookup_join_rejects_duplicate_keys(spark):
    lookup_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 2)], "key string, found int"
    )
    with pytest.raises(DuplicateKeyError, match="'b'"):
        lookup_join(lookup_df.select("key"), lookup_df, ["key"])


def test_global_row_number_is_contiguous_and_splits_duplicates_across_partitions(
    spark, set_conf
):
    set_conf(NO_COALESCE_CONF)
    numbered_df = with_global_row_number(create_skewed_df(spark), [desc("key")])
    assert collect_column(numbered_df, "place", "place") == list(range(1, 8001))
    assert collect_column(numbered_df, "key", "place") == [
        *range(7999, 0, -2),
        *[-1] * 4000,
    ]
    assert get_max_partition_size(numbered_df) < 2000


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = rank_top_n_per_group(df, ["key"], [desc("id")], 2)
    assert collect_tuples(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "2, Partial" in get_physical_plan(top_df)


def test_rejects_top_n_below_one(spark):
    with pytest.raises(ValueError, match="top_n"):
        rank_top_n(spark.range(3), ["id"], 0)


def test_arg_max_skips_null_labels_and_breaks_ties_by_code_point(spark):
    rows = [(None, 9.0), ("🐌", 5.0), ("ｚ", 5.0), ("a", None), ("b", -1.0)]
    df = spark.createDataFrame(rows, "label string, size double")
    assert df.agg(arg_max("label", "size")).first()[0] == "ｚ"


def test_count_dimensions_uses_one_scan_and_one_shuffle(spark):
    df = spark.range(9).selectExpr("string(id % 2) AS a", "string(id % 3) AS b")
    plan = get_physical_plan(count_dimensions(df, ["a", "b"]))
    assert (plan.count("Range"), plan.count("Exchange")) == (1, 1)


def test_wide_crosstab_resolves_case_insensitive_column_collisions(spark, out):
    rows = [
        ("n", "Toys", 1.0),
        ("n", "toys", 2.0),
        ("s", "a.`b", 3.0),
        ("s", "Row", None),
    ]
    df = spark.createDataFrame(
        rows + [("w", None, 9.0)], "row string, col string, x double"
    )
    CrossTab.of(df, "row", "col", "x").wide().write.parquet(out)
    wide_df = spark.read.parquet(out)
    assert wide_df.columns == ["row", "Row (2)", "Toys", "a.`b", "toys (2)"]
    assert collect_tuples(wide_df) == [
        ("n", 0.0, 1.0, 0.0, 2.0),
        ("s", 0.0, 0.0, 3.0, 0.0),
    ]


def test_top_n_per_group_uses_salting_for_large_n(spark):
    df = spark.range(50_000).withColumn("group", col("id") % 2)
    top_df = rank_top_n_per_group(df, ["group"], [desc("id")], 2000)
    assert collect_tuples(top_df) == [
        (n, n % 2, (50_001 - n) // 2) for n in range(46_000, 50_000)
    ]
    assert "_salt" in get_physical_plan(top_df)


def test_reconcile_reports_status_and_mismatched_columns(spark):
    schema = "key string, name string, x double"
    left = [
        ("close", "a", 100.001),
        ("far", "b", 100.002),
        ("gap", None, None),
        ("left", "", 0.0),
    ]
    right = [
        ("close", "a", 100.0),
        ("far", "B", 100.0),
        ("gap", None, 0.0),
        ("right", "", 0.0),
    ]
    left += [
        (None, None, math.inf),
        ("twice", "", 1.0),
        ("twice", "", 1.0),
        ("huge", "", 1.0),
    ]
    right += [(None, None, math.inf), ("twice", "", 2.0), ("huge", "", math.inf)]
    dfs = (spark.createDataFrame(rows, schema) for rows in (left, right))
    assert collect_tuples(reconcile(*dfs, ["key"], ["x", "name"])) == [
        (None, 1, 1, "match", ""),
        ("close", 1, 1, "match", ""),
        ("far", 1, 1, "differs", "name,x"),
        ("gap", 1, 1, "differs", "x"),
        ("huge", 1, 1, "differs", "x"),
        ("left", 1, 0, "only_left", ""),
        ("right", 0, 1, "only_right", ""),
        ("twice", 2, 1, "repeated", ""),
    ]


def test_enforce_invariants_reports_all_failed_checks(spark):
    violations = {"odd": col("id") % 2 == 1, "negative": col("id") < 0}
    checks = count_violations(
        spark.range(4), "raw", violations, same_size_as=spark.range(7)
    )
    with pytest.raises(InvariantError) as exc_info:
        enforce_invariants(checks)
    assert exc_info.value.violations == {"raw.odd": 2, "raw.row_count": 3}
