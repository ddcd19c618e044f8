"""The product queries in DuckDB SQL."""

from siftline.plans.collection_sql import OUTCOMES
from siftline.plans.fragments_sql import WHITESPACE, parse_decimal_sql, parse_bigint_sql

VALIDATED_PRODUCTS = f"""{OUTCOMES},
parsed AS (
    SELECT product_id, success_no, success_body AS body,
        {parse_bigint_sql("(success_body ->> '$.id')")} AS id,
        if(json_type(success_body, '$.name') = 'VARCHAR', success_body ->> '$.name', NULL) AS name,
        CASE WHEN json_type(success_body, '$.category') = 'VARCHAR' THEN lower(regexp_replace(
            success_body ->> '$.category', '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g'
        )) END AS category,
        {parse_decimal_sql("(success_body ->> '$.price')")} AS price
    FROM first_successes
    WHERE success_no IS NOT NULL
),
cells AS (
    SELECT product_id, success_no, body, price,
        unnest(['id', 'name', 'category', 'price']) AS field,
        unnest([id IS NULL, name IS NULL, category IS NULL, price IS NULL]) AS unreadable
    FROM parsed
    WHERE json_type(body) = 'OBJECT'
),
errors AS (
    SELECT product_id, success_no, field, CASE
        WHEN json_type(body, '$.' || field) IS NULL THEN 'missing'
        WHEN unreadable THEN 'type'
        WHEN field = 'price' AND price <= 0 THEN 'range' END AS kind, body
    FROM cells
    WHERE kind IS NOT NULL
    UNION ALL
    SELECT product_id, success_no, '$', 'type', body FROM parsed WHERE json_type(body) <> 'OBJECT'
),
passed AS (SELECT * FROM parsed ANTI JOIN errors USING (product_id)),
catalog AS (SELECT product_id, id, name, category, price FROM passed WHERE success_no <= 3)"""

CATALOG = f"WITH {VALIDATED_PRODUCTS} SELECT * FROM catalog"

RUN_COUNTS = f"""
WITH {VALIDATED_PRODUCTS}
SELECT count(*) AS requested, count(*) FILTER (NOT ok) AS fetch_failed,
    count(*) FILTER (ok) AS total, count(price) AS valid, total - valid AS invalid,
    valid AS rows_saved
FROM outcomes LEFT JOIN catalog USING (product_id)
"""

REJECTED_FIELDS = f"""
WITH {VALIDATED_PRODUCTS}
SELECT product_id, field, kind, body FROM errors WHERE success_no <= 3
"""

CATEGORY_SUMMARY = f"""
WITH {VALIDATED_PRODUCTS}
SELECT category, count(*) AS cnt, avg(price) AS avg_price, median(price) AS median_price,
    sum(price) AS total_price
FROM catalog
GROUP BY category
"""

REPLAYED_KEYS = f"""
WITH {VALIDATED_PRODUCTS},
due AS (SELECT product_id, (success_no + 2) // 3 AS pass_no, success_no FROM first_successes),
last_pass AS (
    SELECT min(pass_no + 1) AS last_no
    FROM (SELECT pass_no FROM due UNION SELECT 1)
    WHERE pass_no + 1 NOT IN (SELECT pass_no FROM due WHERE pass_no IS NOT NULL)
),
reached AS (
    SELECT *, coalesce(pass_no < last_no, false) AS fetched
    FROM (SELECT *, (SELECT last_no FROM last_pass) AS last_no FROM due)
)
SELECT product_id,
    CASE WHEN NOT fetched THEN 'dead' WHEN passed.price IS NULL THEN 'rejected' ELSE 'saved' END
        AS outcome,
    if(fetched, pass_no, last_no)::INT AS rounds,
    if(fetched, reached.success_no, 3 * last_no)::INT AS calls,
    if(fetched, passed.price, NULL) AS price
FROM reached LEFT JOIN passed USING (product_id)
"""
