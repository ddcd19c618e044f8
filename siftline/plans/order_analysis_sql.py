"""The order-analysis queries in DuckDB SQL."""

from siftline.plans.fragments_sql import (
    profile_columns_sql,
    parse_decimal_sql,
    round_half_even_sql,
)
from siftline.plans.order_cleaning_sql import CLEANED_ORDERS

_COLUMN_TYPES = {
    "order_id": "string",
    "order_date": "timestamp",
    "region": "string",
    "category": "string",
    "quantity": "double",
    "unit_price": "double",
    "discount": "double",
}

MANAGED_ORDERS = f"""{CLEANED_ORDERS},
managed AS (SELECT * FROM cleaned LEFT JOIN region_managers USING (region))"""

FIRST_ROWS = "SELECT * FROM order_export ORDER BY row_no LIMIT 5"

PROFILE = f"""
WITH {CLEANED_ORDERS}
{profile_columns_sql("typed", _COLUMN_TYPES, ("quantity", "unit_price", "discount"))}
"""

_AUDIT_METRICS = """
    count(*) AS n_rows, 2 * count(*) - count(region) - count(unit_price) AS n_missing,
    max(unit_price) AS max_unit_price, max(quantity) AS max_quantity"""

CLEANING_AUDIT = f"""
WITH {CLEANED_ORDERS}
SELECT 'before' AS stage, {_AUDIT_METRICS} FROM typed
UNION ALL
SELECT 'after', {_AUDIT_METRICS} FROM cleaned
"""

CATEGORY_SUMMARY = f"""
WITH {CLEANED_ORDERS},
categories AS (
    SELECT category, count(amount) AS cnt, {round_half_even_sql("avg(amount)", 1)} AS avg_amount,
        {round_half_even_sql("median(amount)", 1)} AS median_amount,
        {round_half_even_sql("coalesce(sum(amount), 0)", 1)} AS total_amount
    FROM cleaned
    WHERE category IS NOT NULL
    GROUP BY category
)
SELECT *, (row_number() OVER (ORDER BY total_amount DESC, category))::INT AS place FROM categories
"""

REGION_CATEGORY_CELLS = f"""
WITH {CLEANED_ORDERS},
sums AS (
    SELECT region, category, sum(amount) AS total
    FROM cleaned
    WHERE category IS NOT NULL
    GROUP BY region, category
),
cells AS (
    SELECT region, unnest((SELECT list(DISTINCT category) FROM sums)) AS category
    FROM (SELECT DISTINCT region FROM sums)
)
SELECT region, category, coalesce(total, 0) AS total_amount
FROM cells LEFT JOIN sums USING (region, category)
"""

FLAGGED_ORDERS = f"""
WITH {CLEANED_ORDERS}
SELECT row_no, region, amount, CASE WHEN amount > 1000000 THEN 'high_value' END AS flag,
    if(region = 'Norvale', amount * 1.1, amount) AS scaled_amount
FROM cleaned
"""

ORDERS_WITH_MANAGERS = f"""
WITH {MANAGED_ORDERS}
SELECT row_no, order_id, region, amount, manager FROM managed
"""

UNMATCHED_REGIONS = f"""
WITH {MANAGED_ORDERS}
SELECT region, count(*) AS cnt, 100 * count(*) / (SELECT count(*) FROM order_export) AS pct
FROM managed
WHERE manager IS NULL
GROUP BY region
"""

MANAGER_KPIS = f"""
WITH {MANAGED_ORDERS}
SELECT manager, count(*) AS order_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
    first(category ORDER BY category_amount DESC NULLS LAST, category)
        FILTER (category IS NOT NULL AND category_amount IS NOT NULL) AS top_category
FROM (SELECT *, sum(amount) OVER (PARTITION BY manager, category) AS category_amount FROM managed)
GROUP BY manager
"""


def _mismatch_sql(column: str) -> str:
    within_tolerance = f"abs(e.{column} - f.{column}) <= 1e-6 + 1e-5 * abs(f.{column})"
    return (
        f"NOT coalesce({within_tolerance}, e.{column} IS NULL AND f.{column} IS NULL)"
    )


RECONCILED_ORDERS = f"""
WITH e AS (
    SELECT order_id, count(*) AS n, min(nullif(category, '')) AS category,
        min({parse_decimal_sql("quantity")}) AS quantity, min({parse_decimal_sql("unit_price")}) AS unit_price
    FROM order_export
    GROUP BY order_id
),
f AS (
    SELECT order_id, count(*) AS n, min(nullif(category, '')) AS category,
        min(quantity)::DOUBLE AS quantity, min({parse_decimal_sql("unit_price")}) AS unit_price
    FROM order_feed
    GROUP BY order_id
),
compared AS (
    SELECT coalesce(e.order_id, f.order_id) AS order_id, coalesce(e.n, 0) AS n_export,
        coalesce(f.n, 0) AS n_feed,
        CASE WHEN e.n = 1 AND f.n = 1 THEN concat_ws(',',
            CASE WHEN e.category IS DISTINCT FROM f.category THEN 'category' END,
            CASE WHEN {_mismatch_sql("quantity")} THEN 'quantity' END,
            CASE WHEN {_mismatch_sql("unit_price")} THEN 'unit_price' END
        ) ELSE '' END AS differing
    FROM e FULL JOIN f ON e.order_id IS NOT DISTINCT FROM f.order_id
)
SELECT order_id, n_export, n_feed, CASE
    WHEN n_feed = 0 THEN 'only_export'
    WHEN n_export = 0 THEN 'only_feed'
    WHEN n_export > 1 OR n_feed > 1 THEN 'repeated'
    WHEN differing <> '' THEN 'differs'
    ELSE 'match' END AS verdict, differing
FROM compared
"""
