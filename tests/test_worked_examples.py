"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from siftline.plans import (
    collection,
    logs,
    order_analysis,
    products,
    report,
    subscribers,
    users,
)
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
NOON = datetime(2026, 3, 2, 12)

# Quantity has Q1 = 1.75 and Q3 = 2, so the value 1 is clipped to the lower IQR bound of 1.375.
# The resulting amounts are 800,000, 1,200,000, 412,500 and 1,600,000.
ORDER_EXPORT_ROWS = [
    (1, "A", "2026-03-02", "Norvale", "Food", "2", "400000", "0"),
    (2, "B", "2026-03-02", "Norvale", "Toys", "2", "600000", "0"),
    (3, "C", "2026-03-02", "", "Toys", "1", "600000", "0.5"),
    (4, "D", "2026-03-02", "South", "Food", "2", "800000", "0"),
]


def make_account_json(user_id, age=30, score=10, active="true"):
    return (
        f'{{"id": {user_id}, "username": "u", "email": "u@example.org", "age": {age}, '
        f'"is_active": {active}, "signup_date": "2026-01-02", '
        f'"profile": {{"country": "NZ", "tier": "gold", "score": {score}}}}}'
    )


def product(price):
    return f'{{"id": 1, "name": "n", "category": " Book", "price": {price}}}'


def make_subscriber_row(subscriber_id, tenure, monthly_charges, contract, churn):
    return (
        subscriber_id,
        "F",
        "0",
        tenure,
        monthly_charges,
        "1",
        contract,
        "Card",
        "1",
        churn,
    )


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    accounts = [
        make_account_json(1),
        make_account_json(2, 41, 20, "false"),
        make_account_json(3, age=121),
        make_account_json(4, age=-1),
    ]
    requests = [
        ("a", "02", "/x"),
        ("b", "02", "/y"),
        ("b", "02", "/x"),
        ("a", "02", "/x"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        order_export=ORDER_EXPORT_ROWS[::-1],
        region_managers=[("Norvale", "Ada"), ("West", "Bo")],
        order_feed=[
            ("A", MONDAY, None, "Food", 1, "10", 0.5, TUESDAY),
            ("B", MONDAY, None, "Food", 2, None, None, MONDAY),
            ("C", TUESDAY, None, "Food", 3, "30", None, TUESDAY),
        ],
        access_logs=[
            (idx, ip, f"2026-03-{day}T10:00:00", "GET", path, "200", "1", "")
            for idx, (ip, day, path) in enumerate([*requests, ("c", "03", "/z")])
        ],
        product_requests=[(key, NOON) for key in (1, 1, 2, 3, 4)],
        product_replies=[
            (1, 1, 5, 200, product(10)),
            (2, 1, 3001, 200, product(1)),
            (2, 2, 5, 200, product(30)),
            (3, 1, 5, 200, product(0)),
        ],
        user_pages=[(1, NOON, f'{{"results": [{", ".join(accounts)}]}}')],
        subscribers=[
            make_subscriber_row("a", "2", "80", "Monthly", "1"),
            make_subscriber_row("b", "10", "20", "Monthly", "0"),
            make_subscriber_row("c", "20", "40", "Annual", "0"),
            make_subscriber_row("d", "31", "NA", "Annual", "0"),
        ],
    )


EXPECTED = {
    order_analysis.head_rows: ORDER_EXPORT_ROWS,
    order_analysis.manager_kpis: [
        ("Ada", 2, 2e6, 1e6, "Toys"),
        (None, 2, 2_012_500.0, 1_006_250.0, "Food"),
    ],
    order_analysis.lookup_unmatched: [("South", 1, 25.0), ("Unknown", 1, 25.0)],
    order_analysis.flag_high_value: [
        (1, "Norvale", 8e5, None, 8.8e5),
        (2, "Norvale", 1.2e6, "high_value", 1.32e6),
        (3, "Unknown", 412_500.0, None, 412_500.0),
        (4, "South", 1.6e6, "high_value", 1.6e6),
    ],
    report.daily_sales_kpis: [(MONDAY, 2, 50.0, 25.0), (TUESDAY, 1, 90.0, 90.0)],
    logs.log_daily_leaders: [
        ("2026-03-02", "ip", 1, "a", 2, 50.0),
        ("2026-03-02", "ip", 2, "b", 2, 50.0),
        ("2026-03-02", "path", 1, "/x", 3, 75.0),
        ("2026-03-02", "path", 2, "/y", 1, 25.0),
        ("2026-03-03", "ip", 1, "c", 1, 100.0),
        ("2026-03-03", "path", 1, "/z", 1, 100.0),
    ],
    collection.fetch_outcomes: [
        ("ok", 1, 2, 2, 50.0),
        ("ok", 2, 1, 2, 25.0),
        ("no_reply", 3, 1, 3, 25.0),
    ],
    products.product_category_summary: [("book", 2, 20.0, 20.0, 40.0)],
    users.validation_error_summary: [("age", "range", 2, 2, 50.0)],
    users.user_segment_profile: [("NZ", "gold", 2, 35.5, 15.0, 50.0)],
    subscribers.churn_class_profile: [
        (0, "Retained", 3, 75.0, 30.0, 20.33),
        (1, "Churned", 1, 25.0, 80.0, 2.0),
    ],
    subscribers.churn_rate_by_contract: [("Annual", 2, 0.0), ("Monthly", 2, 50.0)],
    subscribers.charges_box_stats: [
        ("Retained", 2, 20.0, 25.0, 30.0, 35.0, 40.0),
        ("Churned", 1, 80.0, 80.0, 80.0, 80.0, 80.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_same_rows(query(spark, worked_dir).collect(), EXPECTED[query])


def test_top_category_is_null_when_all_amounts_are_null(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, order_export=[(*row[:-1], None) for row in ORDER_EXPORT_ROWS]
    )
    assert order_analysis.manager_kpis(spark, input_dir).collect() == [
        (None, 4, None, None, None)
    ]
