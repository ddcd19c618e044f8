"""The user queries in DuckDB SQL."""

from siftline.plans.fragments_sql import (
    WHITESPACE,
    parse_date_sql,
    parse_decimal_sql,
    parse_strict_json_sql,
)

_EMAIL_PART_PATTERN = f"[^@{WHITESPACE}]+"

VALIDATED_USERS = rf"""
parsed_pages AS (SELECT page_id, {parse_strict_json_sql("body")} AS document FROM user_pages),
page_verdicts AS (
    SELECT page_id, document, CASE
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(document, '$.results') = 'ARRAY' THEN 'ok'
        ELSE 'no_results' END AS verdict
    FROM parsed_pages
),
records AS (
    SELECT page_id, generate_subscripts(items, 1)::INT - 1 AS idx, unnest(items) AS record
    FROM (SELECT *, document -> '$.results[*]' AS items FROM page_verdicts WHERE verdict = 'ok')
),
rules (field, expected) AS (
    VALUES ('id', 'integer'), ('username', 'VARCHAR'), ('email', 'VARCHAR'), ('age', 'integer'),
        ('is_active', 'BOOLEAN'), ('signup_date', 'date'), ('profile', 'OBJECT'),
        ('profile.country', 'VARCHAR'), ('profile.tier', 'VARCHAR'), ('profile.score', 'number'),
        ('tags', 'ARRAY')
),
cells AS (
    SELECT page_id, idx, field, expected, '/' || replace(field, '.', '/') AS pointer,
        json_type(record, pointer) AS found, record ->> pointer AS text
    FROM (
        SELECT *, unnest((SELECT list(rules) FROM rules), recursive := true) FROM records
        UNION ALL
        SELECT *, 'tags.' || unnest(range(json_array_length(record, '$.tags')::BIGINT)), 'VARCHAR'
        FROM records
    )
    WHERE json_type(record) = 'OBJECT'
        AND (field NOT LIKE 'profile.%' OR json_type(record, '$.profile') = 'OBJECT')
),
errors AS (
    SELECT page_id, idx, field, CASE
        WHEN found IS NULL THEN CASE WHEN field <> 'tags' THEN 'missing' END
        WHEN NOT CASE expected
            WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT')
            WHEN 'date' THEN ({parse_date_sql("text")}) IS NOT NULL
            WHEN 'number' THEN ({parse_decimal_sql("text")}) IS NOT NULL
            ELSE found = expected END THEN 'type'
        WHEN field = 'age' AND ({parse_decimal_sql("text")}) NOT BETWEEN 0 AND 120 THEN 'range'
        WHEN field = 'profile.score' AND ({parse_decimal_sql("text")}) NOT BETWEEN 0 AND 100 THEN 'range'
        WHEN field = 'email'
            AND NOT regexp_full_match(text, '{_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN}\.{_EMAIL_PART_PATTERN}')
            THEN 'pattern'
        END AS kind
    FROM cells
    WHERE kind IS NOT NULL
    UNION ALL
    SELECT page_id, idx, '$', 'type' FROM records WHERE json_type(record) <> 'OBJECT'
),
passed AS MATERIALIZED (SELECT * FROM records ANTI JOIN errors USING (page_id, idx)),
valid_users AS (
    SELECT page_id, idx, (record ->> 'id')::BIGINT AS id, record ->> 'username' AS username,
        record ->> 'email' AS email, (record ->> 'age')::INT AS age,
        (record ->> 'is_active')::BOOLEAN AS is_active,
        (record ->> 'signup_date')::DATE AS signup_date,
        record ->> '$.profile.country' AS country, record ->> '$.profile.tier' AS tier,
        trim(record ->> '$.profile.score')::DOUBLE AS score, record ->> '$.tags[*]' AS tags
    FROM passed
)"""

VALIDATION_RESULTS = f"""
WITH {VALIDATED_USERS}
SELECT page_id, idx, count(field) = 0 AS is_valid,
    coalesce(string_agg(field, ',' ORDER BY field), '') AS bad_fields
FROM records LEFT JOIN errors USING (page_id, idx)
GROUP BY page_id, idx
"""

VALID_USERS = f"WITH {VALIDATED_USERS} SELECT * FROM valid_users"

VALIDATION_ERRORS = f"WITH {VALIDATED_USERS} SELECT * FROM errors"

PAGE_AUDIT = f"""
WITH {VALIDATED_USERS}
SELECT page_id, verdict, count(records.idx) AS n_records, count(passed.idx) AS n_valid,
    n_records - n_valid AS n_invalid
FROM page_verdicts LEFT JOIN records USING (page_id) LEFT JOIN passed USING (page_id, idx)
GROUP BY page_id, verdict
"""

ERROR_SUMMARY = f"""
WITH {VALIDATED_USERS}
SELECT if(field LIKE 'tags.%', 'tags.*', field) AS field, kind, count(*) AS n_errors,
    count(DISTINCT (page_id, idx)) AS n_records,
    100 * n_records / (SELECT count(*) FROM records) AS pct
FROM errors
GROUP BY 1, 2
"""

SEGMENT_PROFILE = f"""
WITH {VALIDATED_USERS}
SELECT country, tier, count(*) AS cnt, avg(age) AS avg_age, avg(score) AS avg_score,
    100 * avg(is_active::INT) AS active_pct
FROM valid_users
GROUP BY country, tier
"""

ACCOUNT_QUALITY_RESULTS = f"""
WITH {VALIDATED_USERS},
all_errors AS (
    SELECT page_id, idx, field FROM errors
    UNION ALL
    SELECT page_id, idx, field FROM cells
    WHERE field = 'username' AND found = 'VARCHAR' AND regexp_full_match(text, '[{WHITESPACE}]*')
)
SELECT page_id, idx, count(field) = 0 AS is_valid,
    coalesce(string_agg(field, ',' ORDER BY field), '') AS bad_fields,
    CASE WHEN is_valid THEN lower(regexp_replace(
        any_value(record ->> '$.profile.tier'), '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g'
    )) END AS tier
FROM records LEFT JOIN all_errors USING (page_id, idx)
GROUP BY page_id, idx
"""
