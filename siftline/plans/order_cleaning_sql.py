"""The order-cleaning queries in DuckDB SQL."""

from siftline.plans.fragments_sql import (
    parse_date_sql,
    parse_decimal_sql,
    round_half_even_sql,
    winsorize_sql,
)


def impute_category_median_sql(
    column: str, window: str = "PARTITION BY category"
) -> str:
    """Return a SQL expression that imputes nulls in ``column`` with the category median."""
    return f"coalesce({column}, if(category <> '', median({column}) OVER ({window}), NULL))"


CLEANED_ORDERS = f"""
typed AS (
    SELECT row_no, nullif(order_id, '') AS order_id,
        ({parse_date_sql("order_date")})::TIMESTAMP AS order_date, nullif(region, '') AS region,
        nullif(category, '') AS category, {parse_decimal_sql("quantity")} AS quantity,
        {parse_decimal_sql("unit_price")} AS unit_price, {parse_decimal_sql("discount")} AS discount
    FROM order_export
),
group_filled AS (
    SELECT * REPLACE (
        {impute_category_median_sql("quantity")} AS quantity,
        {impute_category_median_sql("unit_price")} AS unit_price,
        {impute_category_median_sql("discount")} AS discount
    )
    FROM typed
),
filled AS (
    SELECT * REPLACE (
        coalesce(region, 'Unknown') AS region,
        coalesce(order_date, median(order_date) OVER ()) AS order_date,
        coalesce(quantity, median(quantity) OVER ()) AS quantity,
        coalesce(unit_price, median(unit_price) OVER ()) AS unit_price,
        coalesce(discount, median(discount) OVER ()) AS discount
    )
    FROM group_filled
),
clipped AS (
    SELECT * REPLACE (
        {winsorize_sql("quantity")} AS quantity, {winsorize_sql("unit_price")} AS unit_price
    )
    FROM filled
),
cleaned AS (
    SELECT *, {round_half_even_sql("quantity * unit_price * (1 - discount)")} AS amount
    FROM (SELECT * REPLACE (if(unit_price < 0, 0, unit_price) AS unit_price) FROM clipped)
)"""

TYPED_ORDERS = f"WITH {CLEANED_ORDERS} SELECT * FROM typed"

CLEAN_SALES = f"WITH {CLEANED_ORDERS} SELECT * FROM cleaned"

IMPUTED_NUMBERS = (
    f"WITH {CLEANED_ORDERS} SELECT row_no, quantity, unit_price, discount FROM filled"
)

FILLED_REGIONS_AND_DATES = f"""
WITH {CLEANED_ORDERS}
SELECT row_no, filled.region, filled.order_date, typed.order_date IS NULL AS date_filled
FROM filled JOIN typed USING (row_no)
"""

REPAIRED_PRICES = f"""
WITH {CLEANED_ORDERS},
good AS (SELECT row_no, category, if(unit_price > 0, unit_price, NULL) AS price FROM typed),
partly AS (SELECT row_no, {impute_category_median_sql("price")} AS patched, price IS NULL AS repaired FROM good)
SELECT row_no, coalesce(patched, median(patched) OVER ()) AS unit_price, repaired FROM partly
"""

CAPPED_OUTLIERS = f"""
WITH {CLEANED_ORDERS},
capped AS (
    SELECT row_no, {winsorize_sql("quantity")} AS units, {winsorize_sql("unit_price")} AS price FROM typed
)
SELECT row_no, ({round_half_even_sql("units")})::BIGINT AS quantity, if(price < 0, 0, price) AS unit_price
FROM capped
"""

_VIOLATIONS = """
    count(*) - count(region) AS missing_region,
    count(*) - count(category) AS missing_category,
    count(*) - count(quantity) AS missing_quantity,
    count(*) - count(unit_price) AS missing_unit_price,
    count(*) FILTER (unit_price < 0) AS negative_price,
    abs(count(*) - (SELECT count(*) FROM order_export)) AS row_count"""

INVARIANT_CHECKS = f"""
WITH {CLEANED_ORDERS},
stages AS (
    SELECT 'typed' AS stage, {_VIOLATIONS} FROM typed
    UNION ALL
    SELECT 'cleaned', {_VIOLATIONS} FROM cleaned
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE stage) INTO NAME check_name VALUE violations)
"""

ROW_VALIDATION_RESULTS = f"""
WITH verdicts AS (
    SELECT row_no, concat_ws(',',
        CASE WHEN coalesce(category, '') = '' THEN 'category:missing' END,
        CASE WHEN coalesce(order_id, '') = '' THEN 'order_id:missing' END,
        CASE WHEN coalesce(quantity, '') = '' THEN 'quantity:missing'
            WHEN ({parse_decimal_sql("quantity")}) % 1 IS DISTINCT FROM 0 THEN 'quantity:type' END,
        CASE WHEN coalesce(unit_price, '') = '' THEN 'unit_price:missing'
            WHEN ({parse_decimal_sql("unit_price")}) IS NULL THEN 'unit_price:type'
            WHEN ({parse_decimal_sql("unit_price")}) <= 0 THEN 'unit_price:range' END
    ) AS errors
    FROM order_export
)
SELECT row_no, errors = '' AS is_valid, errors FROM verdicts
"""
