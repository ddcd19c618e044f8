"""The collection queries in DuckDB SQL, computed directly from the recorded responses."""

from siftline.plans.fragments_sql import parse_strict_json_sql

OUTCOMES = f"""
replies AS (
    SELECT product_id, call_no, body, {parse_strict_json_sql("body")} AS document, CASE
        WHEN latency_ms > 3000 THEN 'timeout'
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'bad_status'
        WHEN document IS NULL THEN 'bad_json'
        ELSE 'ok' END AS result
    FROM product_replies
    WHERE call_no >= 1
),
first_successes AS (
    SELECT product_id, min(call_no) AS success_no, arg_min(body, call_no) AS success_body
    FROM (SELECT DISTINCT product_id FROM product_requests)
    LEFT JOIN (SELECT * FROM replies WHERE result = 'ok') USING (product_id)
    GROUP BY product_id
),
outcomes AS (
    SELECT product_id, coalesce(success_no <= 3, false) AS ok,
        least(success_no, 3)::INT AS attempts, if(ok, success_body, NULL) AS body,
        if(ok, NULL, coalesce(result, 'no_reply')) AS error,
        [0, 0.2, 0.6][attempts]::DOUBLE AS backoff_s
    FROM first_successes
    LEFT JOIN (SELECT product_id, result FROM replies WHERE call_no = 3) USING (product_id)
)"""

KEY_OUTCOMES = f"WITH {OUTCOMES} SELECT * FROM outcomes"

OUTCOME_COUNTS = f"""
WITH {OUTCOMES}
SELECT coalesce(error, 'ok') AS outcome, attempts, count(*) AS n_keys,
    count(*) * attempts AS n_calls, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM outcomes
GROUP BY 1, 2
"""

DEAD_LETTERS = f"""
WITH {OUTCOMES}
SELECT product_id AS id, ok, error, attempts FROM outcomes WHERE NOT ok
"""

REQUESTS_WITH_NAMES = f"""
WITH {OUTCOMES},
names AS (
    SELECT product_id, min(call_no) AS success_no, arg_min(document ->> 'name', call_no) AS name
    FROM replies
    WHERE result = 'ok' AND call_no <= 2 AND json_type(document, '$.name') = 'VARCHAR'
    GROUP BY product_id
)
SELECT product_id, requested_at, success_no IS NOT NULL AS ok,
    coalesce(success_no, 2)::INT AS attempts, name
FROM product_requests LEFT JOIN names USING (product_id)
"""

INCREMENTAL_COLLECTION = f"""
WITH {OUTCOMES},
request_days AS (
    SELECT product_id, list_sort(list(DISTINCT requested_at::DATE)) AS days
    FROM product_requests
    GROUP BY product_id
)
SELECT product_id, coalesce(success_no <= 3 * len(days), false) AS ok,
    if(ok, (success_no + 2) // 3, len(days))::INT AS runs,
    if(ok, success_no, 3 * len(days))::INT AS calls, days[runs] AS last_run_on,
    if(ok, success_body, NULL) AS body
FROM request_days JOIN first_successes USING (product_id)
"""
