"""Check the documented error bounds of approximate queries against exact NumPy results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from siftline.operators.counting import find_heavy_hitters
from siftline.plans import events, logs, report
from siftline.plans.fragments_sql import parse_decimal_sql
from siftline.sources.tables import ACCESS_LOGS, SHOP_EVENTS
from tests.helpers import assert_same_rows, read_raw_rows, run_sql


def assert_within_rank_tolerance(estimate, values, probability):
    tolerance = 0.001 + 2 / len(values)
    lower, upper = np.quantile(
        values, np.clip([probability - tolerance, probability + tolerance], 0, 1)
    )
    assert lower <= estimate <= upper


def clip_to_iqr_bounds(value, q1, q3):
    return float(np.clip(value, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)))


def read_positive_amount_events(data_dir):
    return [
        event
        for event in read_raw_rows(data_dir, SHOP_EVENTS)
        if (event["amount"] or 0) > 0
    ]


def assert_heavy_hitters(actual, exact_counts):
    total = exact_counts.total()
    assert {item for item in exact_counts if exact_counts[item] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for item, estimate, reported_total in actual:
        assert exact_counts[item] >= 0.001 * total >= abs(estimate - exact_counts[item])
        assert reported_total == total


def test_finds_all_heavy_hitter_ip_addresses(spark, data_dir):
    exact_counts = Counter(
        row["ip"] or "" for row in read_raw_rows(data_dir, ACCESS_LOGS)
    )
    assert_heavy_hitters(
        logs.approx_heavy_addresses(spark, data_dir).collect(), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    injected_counts = {-1: 100_000, -2: 810, -3: 390}
    df = spark.range(300_000, numPartitions=5)
    for item, count in injected_counts.items():
        df = df.union(spark.range(count).select(lit(item)))
    actual = find_heavy_hitters(df.repartition(6), col("id"), 0.002).collect()
    assert_heavy_hitters(actual, Counter(range(300_000)) + Counter(injected_counts))


def test_approx_quartiles_per_event_type_are_within_tolerance(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for event in read_positive_amount_events(data_dir):
        amounts_by_type[event["event_type"] or None].append(event["amount"])
    actual = events.approx_event_quartiles(spark, data_dir).collect()
    assert Counter(row.event_type for row in actual) == Counter(list(amounts_by_type))
    for event_type, count, min_amount, *quartiles, max_amount in actual:
        values = amounts_by_type[event_type]
        assert (count, min_amount, max_amount) == (
            len(values),
            min(values),
            max(values),
        )
        assert quartiles == sorted(quartiles)
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_within_rank_tolerance(estimate, values, probability)


def test_approx_winsorize_clips_amounts_using_reported_quartiles(spark, data_dir):
    expected = [
        (event["event_id"], event["amount"])
        for event in read_positive_amount_events(data_dir)
    ]
    actual = events.approx_winsorize(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert len(estimates := {(row.q1, row.q3) for row in actual}) <= 1
    for quartiles in estimates:
        for estimate, probability in zip(quartiles, (0.25, 0.75)):
            assert_within_rank_tolerance(
                estimate, [amount for _, amount in expected], probability
            )
    assert all(
        row.capped == clip_to_iqr_bounds(row.amount, row.q1, row.q3) for row in actual
    )


def test_approx_sales_report_is_consistent_with_reported_quantiles(spark, data_dir):
    orders_sql = (
        f"SELECT category, quantity, {parse_decimal_sql('unit_price')} FROM order_feed"
    )
    _, orders = run_sql(orders_sql, data_dir)
    actual = {
        row.category: row
        for row in report.approx_sales_report(spark, data_dir).collect()
    }
    assert {name: row.order_count for name, row in actual.items()} == Counter(
        c for c, *_ in orders
    )
    imputed = [
        (c, q, actual[c].fill_price if price is None else price)
        for c, q, price in orders
    ]
    for category, row in actual.items():
        non_null_prices = [
            price for c, _, price in orders if c == category and price is not None
        ]
        assert_within_rank_tolerance(row.fill_price, non_null_prices, 0.5)
        for name, probability in (("q1", 0.25), ("q3", 0.75)):
            assert_within_rank_tolerance(
                row[f"price_{name}"], [price for *_, price in imputed], probability
            )
            assert_within_rank_tolerance(
                row[f"quantity_{name}"], [q for _, q, _ in imputed], probability
            )
        assert row.category_amount == pytest.approx(
            sum(
                clip_to_iqr_bounds(quantity, row.quantity_q1, row.quantity_q3)
                * clip_to_iqr_bounds(price, row.price_q1, row.price_q3)
                for c, quantity, price in imputed
                if c == category
            )
        )


def assert_close_aucs(estimated, exact):
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.005
    )
