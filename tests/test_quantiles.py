import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from siftline.operators import joins, quantiles
from siftline.operators.groups import transform_by_group
from siftline.operators.quantiles import Distribution
from tests.helpers import collect_column, collect_tuples

PROBABILITIES = (0.0, 0.25, 0.5, 0.9, 1.0)


def generate_edge_case_groups():
    rng = random.Random(3)
    return {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-200, 200) for _ in range(300)],
        "narrow": [1e9 + rng.random() * 1e-3 for _ in range(300)],
        "neighbours": [1 + step * math.ulp(1.0) for step in range(100)],
        "ties": [rng.choice([-0.0, 0.0, 5.0, rng.random()]) for _ in range(300)],
        "pair": [1.0, 10.0],
        "one": [-7.0],
        None: [rng.random() for _ in range(101)],
    }


@pytest.fixture(params=["roomy", "crowded", "crowded without broadcast"])
def limits(request, monkeypatch):
    """Lower the size thresholds so that small groups exercise the large-group code paths."""
    if "crowded" in request.param:
        monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 20)
    if "without broadcast" in request.param:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def test_grouped_and_overall_quantiles_match_numpy(spark, limits):
    groups = generate_edge_case_groups()
    rows = [(key, value) for key, values in groups.items() for value in values]
    missing_value_rows = [("pair", None), ("pair", math.nan), ("nothing", None)]
    df = spark.createDataFrame(rows + missing_value_rows, "key string, x double")
    distribution = Distribution.of(df, ["x"], by=["key"])

    actual = {
        row.key: row.quantiles
        for row in distribution.quantiles(PROBABILITIES).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15, abs=0
        )

    expected = np.quantile([value for _, value in rows], PROBABILITIES)
    assert distribution.overall(PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-15, abs=0
    )


def test_range_narrowing_limits_final_sort_size(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 50)
    captured_dfs = []
    with_ranks = quantiles._with_ranks
    monkeypatch.setattr(
        quantiles,
        "_with_ranks",
        lambda df, keys: captured_dfs.append(df) or with_ranks(df, keys),
    )
    input_df = spark.range(20_001).select((col("id") + 1e6).alias("x"))
    assert Distribution.of(input_df, ["x"]).overall([0.5]) == {"x": [1_010_000.0]}
    assert captured_dfs[-1].count() <= 50


def test_group_columns_do_not_collide_with_internal_columns(spark):
    df = spark.range(4).selectExpr("id", "'XL' AS size", "id > 0 AS total")
    medians_df = Distribution.of(df, ["id"], by=["size", "total"]).quantiles([0.5])
    assert collect_tuples(medians_df) == [
        ("XL", False, "id", [0.0]),
        ("XL", True, "id", [2.0]),
    ]


def test_rejects_probability_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        Distribution.of(spark.range(3), ["id"]).quantiles([25])


def test_group_transform_can_combine_quantiles_and_aggregates(spark):
    rows = [(0, "a", 1.0), (1, "a", 2.0), (2, "a", 9.0), (3, "b", 4.0), (4, None, 5.0)]
    df = spark.createDataFrame(rows, "no int, key string, x double")

    def shift(value, group):
        return value - group.quantile(0.25) + group.aggregate(avg)

    shifted_df = transform_by_group(df, ["key"], "x", shift, "shifted")

    values = defaultdict(list)
    for _, key, value in rows:
        values[key].append(value)
    expected = [
        x - np.quantile(values[key], 0.25) + np.mean(values[key])
        for _, key, x in rows[:4]
    ]
    assert shifted_df.columns == ["no", "key", "x", "shifted"]
    assert collect_column(shifted_df, "shifted", "no") == [*expected, None]
