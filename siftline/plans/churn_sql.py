"""The feature and metric queries in DuckDB SQL."""

from siftline.plans.subscribers_sql import (
    NUMERIC_FEATURES,
    SUBSCRIBER_VALUES,
    TYPED_FEATURES,
)

_PREPROCESSING_CTES = f"""{SUBSCRIBER_VALUES},
filled_numbers AS (
    SELECT feature, median(value) OVER (PARTITION BY feature) AS fill_number,
        coalesce(value, fill_number) AS filled
    FROM numbers
),
numeric_fits AS (
    SELECT feature, fill_number, avg(filled) AS center,
        if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM filled_numbers
    GROUP BY feature, fill_number
),
slots AS (
    SELECT feature, category, count(*) AS cnt,
        (row_number() OVER (ORDER BY position, category) - 1)::INT AS slot
    FROM labels JOIN categorical_features USING (feature)
    GROUP BY position, feature, category
),
categorical_fits AS (
    SELECT feature, first(category ORDER BY cnt DESC, category) AS fill_text,
        count(*)::INT AS n_categories
    FROM slots
    GROUP BY feature
),
newcomers AS (SELECT {TYPED_FEATURES} FROM new_subscribers),
new_labels AS (
    SELECT customer_id, feature, coalesce(given, fill_text) AS category
    FROM (
        SELECT * FROM newcomers
        UNPIVOT INCLUDE NULLS (given FOR feature IN (gender, contract, payment_method))
    )
    LEFT JOIN categorical_fits USING (feature)
),
encoded AS (
    SELECT customer_id, feature, category, slot
    FROM new_labels LEFT JOIN slots USING (feature, category)
)"""


def _standardize_sql(name: str) -> str:
    z_score = f"(coalesce({name}, fill_number) - center) / scale"
    return f"(SELECT {z_score} FROM numeric_fits WHERE feature = '{name}') AS {name}"


LEARNED_STATISTICS = f"""
WITH {_PREPROCESSING_CTES}
SELECT * FROM numeric_features LEFT JOIN numeric_fits USING (feature)
UNION ALL BY NAME
SELECT * EXCLUDE (position) FROM categorical_features LEFT JOIN categorical_fits USING (feature)
"""

INDICATOR_SLOTS = f"WITH {_PREPROCESSING_CTES} SELECT * FROM encoded"

FEATURE_MATRIX = f"""
WITH {_PREPROCESSING_CTES},
set_slots AS (
    SELECT customer_id, list(slot) AS is_set, (SELECT count(*) FROM slots) AS width
    FROM encoded
    GROUP BY customer_id
)
SELECT customer_id, {", ".join(map(_standardize_sql, NUMERIC_FEATURES))},
    [list_contains(is_set, slot)::INT FOR slot IN range(width)] AS indicators
FROM newcomers JOIN set_slots USING (customer_id)
"""

FEATURE_AUCS = f"""
WITH {SUBSCRIBER_VALUES},
ranked AS (
    SELECT feature, churn, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM numbers
    WHERE value IS NOT NULL
)
SELECT feature, count(*) FILTER (churn = 1) AS n_pos, count(*) FILTER (churn = 0) AS n_neg,
    (sum(mid_rank) FILTER (churn = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM numeric_features LEFT JOIN ranked USING (feature)
GROUP BY feature
"""

BASELINE_METRICS = f"""
WITH {SUBSCRIBER_VALUES},
guesses AS (SELECT churn, (contract IS NOT DISTINCT FROM 'Monthly')::BIGINT AS guess FROM labelled),
classes AS (
    SELECT class,
        coalesce(avg((churn = guess)::INT) FILTER (guess = class), 0) AS p,
        coalesce(avg((churn = guess)::INT) FILTER (churn = class), 0) AS r,
        if(p + r > 0, 2 * p * r / (p + r), 0) AS f,
        count(*) FILTER (churn = class) AS n
    FROM (SELECT *, unnest(list_distinct([churn, guess])) AS class FROM guesses)
    GROUP BY class
),
scopes (scope, precision_score, recall_score, f1_score, support) AS (
    SELECT class::VARCHAR, p, r, f, n FROM classes
    UNION ALL
    SELECT 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes HAVING count(*) > 0
    UNION ALL
    SELECT 'weighted', wavg(p, n), wavg(r, n), wavg(f, n), sum(n)::BIGINT FROM classes
    HAVING count(*) > 0
)
SELECT *, (SELECT avg((churn = guess)::INT) FROM guesses) AS accuracy FROM scopes
"""
