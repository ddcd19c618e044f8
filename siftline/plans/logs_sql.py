"""The log queries in DuckDB SQL."""

from siftline.plans.fragments_sql import parse_decimal_sql

LOG_ITEMS = """
log_keys AS (
    SELECT line_no, coalesce(status, '') AS status, coalesce(path, '') AS path,
        coalesce(ip, '') AS ip, coalesce(ts[1:10], '') AS log_day, coalesce(ts[12:13], '') AS hour
    FROM access_logs
),
log_items AS (
    SELECT * FROM log_keys UNPIVOT (item FOR dimension IN (status, path, ip, hour))
)"""

MULTI_COUNTS = f"""
WITH {LOG_ITEMS}
SELECT dimension, item, count(*) AS cnt FROM log_items GROUP BY ALL
UNION ALL
SELECT 'total', '', count(*) FROM access_logs
"""

PATH_ERROR_RATES = f"""
WITH {LOG_ITEMS}
SELECT path, count(*) AS cnt, count(*) FILTER (status LIKE '5%') AS errors_5xx,
    100 * errors_5xx / cnt AS error_pct
FROM log_keys
GROUP BY path
"""

DAILY_TOP_N = f"""
WITH {LOG_ITEMS}
SELECT log_day, dimension,
    (row_number() OVER (PARTITION BY log_day, dimension ORDER BY count(*) DESC, min(line_no)))::INT
        AS place,
    item, count(*) AS cnt,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY log_day, dimension) AS pct
FROM log_items
WHERE dimension IN ('path', 'ip')
GROUP BY log_day, dimension, item
QUALIFY place <= 5
"""

FILLED_RESPONSE_SIZES = f"""
WITH sizes AS (SELECT line_no, path, {parse_decimal_sql("bytes")} AS size FROM access_logs)
SELECT line_no,
    coalesce(size, CASE WHEN path <> '' THEN median(size) OVER (PARTITION BY path) END)
        AS filled_bytes
FROM sizes
"""

EXPORTED_LOGS = """
SELECT line_no, nullif(ip, '') AS ip, nullif(ts, '') AS ts, nullif(http_method, '') AS http_method,
    nullif(path, '') AS path, nullif(status, '') AS status, nullif(bytes, '') AS bytes,
    nullif(user_agent, '') AS user_agent
FROM access_logs
"""
