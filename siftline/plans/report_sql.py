"""The sales-report queries in DuckDB SQL."""

from siftline.plans.fragments_sql import (
    parse_decimal_sql,
    round_half_even_sql,
    winsorize_sql,
)
from siftline.plans.order_cleaning_sql import impute_category_median_sql

REPORT_RUNS = f"""
delivered AS (
    SELECT as_of, order_id, order_date, delivered_on, category, quantity::DOUBLE AS quantity,
        {parse_decimal_sql("unit_price")} AS unit_price
    FROM order_feed
    JOIN (SELECT DISTINCT delivered_on AS as_of FROM order_feed) ON delivered_on <= as_of
),
filled AS (
    SELECT * REPLACE ({impute_category_median_sql("unit_price", "PARTITION BY as_of, category")} AS unit_price)
    FROM delivered
),
clipped AS (
    SELECT * REPLACE (
        {winsorize_sql("quantity", "PARTITION BY as_of")} AS quantity,
        {winsorize_sql("unit_price", "PARTITION BY as_of")} AS unit_price
    )
    FROM filled
),
valued AS (SELECT *, quantity * unit_price AS amount FROM clipped),
latest AS (SELECT * FROM valued WHERE as_of = (SELECT max(delivered_on) FROM order_feed)),
kpis AS (
    SELECT as_of, {round_half_even_sql("fsum(amount)")} AS total_amount, count(*) AS order_count,
        {round_half_even_sql("fsum(amount) / count(*)", 1)} AS avg_order_amount
    FROM valued
    GROUP BY as_of
    HAVING bool_and(amount IS NOT NULL AND category <> '')
),
leaders AS (
    SELECT as_of,
        (row_number() OVER (PARTITION BY as_of ORDER BY fsum(amount) DESC, category))::INT AS place,
        category, fsum(amount) AS category_amount
    FROM valued
    GROUP BY as_of, category
    QUALIFY place <= 10
),
snapshots AS (SELECT * FROM leaders JOIN kpis USING (as_of))"""

REPORT_ROWS = f"""
WITH {REPORT_RUNS}
SELECT order_id, delivered_on, category, quantity, unit_price, amount FROM latest
"""

DAILY_KPIS = f"""
WITH {REPORT_RUNS}
SELECT order_date, count(*) AS order_count, sum(amount) AS total_amount,
    avg(amount) AS avg_order_amount
FROM latest
GROUP BY order_date
"""

HISTORY_WITHOUT_STAMPS = f"WITH {REPORT_RUNS} SELECT * FROM snapshots"

DISPLAYED_REPORT = f"""
WITH {REPORT_RUNS}
SELECT 'Daily sales report' AS title, place, category,
    format('{{:,.1f}}', category_amount) AS category_amount_text,
    format('{{:,}}', total_amount::BIGINT) AS total_amount_text,
    format('{{:,}}', order_count) AS order_count_text,
    format('{{:,.1f}}', avg_order_amount) AS avg_order_amount_text
FROM snapshots
WHERE as_of = (SELECT max(delivered_on) FROM order_feed)
"""
