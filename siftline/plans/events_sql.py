"""The event queries in DuckDB SQL."""

from siftline.plans.fragments_sql import five_number_summary_sql, winsorize_sql

POSITIVE_AMOUNT_EVENTS = """
known_events AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM shop_events
),
money_events AS (
    SELECT * REPLACE (nullif(event_type, '') AS event_type) FROM known_events WHERE amount > 0
)"""

SUMMARY_BY_TYPE = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT event_type, count(*) AS cnt, avg(amount) AS avg_amount FROM money_events GROUP BY ALL
"""

SUMMARY_BY_USER = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT user_id, event_type, count(*) AS cnt, avg(amount) AS avg_amount
FROM money_events
GROUP BY ALL
"""

TOP_USERS = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, user_id))::INT AS place, user_id,
    sum(amount) AS total_amount, count(*) AS cnt
FROM money_events
WHERE event_type = 'order_paid' AND user_id IS NOT NULL
GROUP BY user_id
QUALIFY place <= 10
"""

AMOUNT_PROFILE = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT event_type, count(*) AS cnt, avg(amount) AS mean, stddev_samp(amount) AS std,
    {five_number_summary_sql("amount")}
FROM money_events
GROUP BY event_type
"""

WINSORIZED_AMOUNTS = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT event_id, amount, {winsorize_sql("amount")} AS capped FROM money_events
"""

EVENTS_WITH_USER_MEDIAN = f"""
WITH {POSITIVE_AMOUNT_EVENTS},
medians AS (SELECT user_id, median(amount) AS user_median FROM money_events GROUP BY user_id)
SELECT event_id, user_id, amount, user_median FROM known_events LEFT JOIN medians USING (user_id)
"""

SORTED_EVENTS = f"""
WITH {POSITIVE_AMOUNT_EVENTS}
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, event_id) AS place,
    event_id, user_id, event_type, amount
FROM known_events
"""
