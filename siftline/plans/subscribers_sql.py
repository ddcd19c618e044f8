"""The subscriber queries in DuckDB SQL. DuckDB has no functions for computing p-values."""

from siftline.plans.fragments_sql import (
    profile_columns_sql,
    parse_decimal_sql,
    five_number_summary_sql,
    round_half_even_sql,
    parse_bigint_sql,
)

NUMERIC_FEATURES = (
    "senior",
    "tenure_months",
    "monthly_charges",
    "total_charges",
    "num_services",
)

_COLUMN_TYPES = {
    "customer_id": "string",
    "gender": "string",
    "senior": "bigint",
    "tenure_months": "bigint",
    "monthly_charges": "double",
    "total_charges": "double",
    "contract": "string",
    "payment_method": "string",
    "num_services": "bigint",
    "churn": "bigint",
}


def _tokens_to_null_sql(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('', ' ', 'NA', 'N/A', 'null') THEN {column} END"


TYPED_FEATURES = f"""
    customer_id, {_tokens_to_null_sql("gender")} AS gender, {parse_bigint_sql("senior")} AS senior,
    {parse_bigint_sql("tenure_months")} AS tenure_months, {parse_decimal_sql("monthly_charges")} AS monthly_charges,
    {parse_decimal_sql("total_charges")} AS total_charges, {_tokens_to_null_sql("contract")} AS contract,
    {_tokens_to_null_sql("payment_method")} AS payment_method, {parse_bigint_sql("num_services")} AS num_services"""

SUBSCRIBER_VALUES = f"""
typed AS (SELECT {TYPED_FEATURES}, {parse_bigint_sql("churn")} AS churn FROM subscribers),
labelled AS (SELECT * FROM typed WHERE churn IN (0, 1)),
numeric_features AS (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature),
categorical_features AS (
    SELECT unnest(['gender', 'contract', 'payment_method']) AS feature,
        unnest([1, 2, 3]) AS position
),
numbers AS (
    SELECT churn, unnest({list(NUMERIC_FEATURES)}) AS feature,
        unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS value
    FROM labelled
),
labels AS (
    SELECT churn, feature, category
    FROM labelled UNPIVOT (category FOR feature IN (gender, contract, payment_method))
)"""

_CHURN_LABEL = (
    "CASE churn WHEN 0 THEN 'Retained' WHEN 1 THEN 'Churned' END AS churn_label"
)

PROFILE = f"WITH {SUBSCRIBER_VALUES} {profile_columns_sql('typed', _COLUMN_TYPES, NUMERIC_FEATURES)}"

CLASS_PROFILE = f"""
WITH {SUBSCRIBER_VALUES}
SELECT churn, {_CHURN_LABEL}, count(*) AS customers,
    {round_half_even_sql("100 * count(*) / sum(count(*)) OVER ()", 2)} AS ratio_pct,
    {round_half_even_sql("avg(monthly_charges)", 2)} AS avg_monthly_charges,
    {round_half_even_sql("avg(tenure_months)", 2)} AS avg_tenure_months
FROM typed
GROUP BY churn
"""

RATES_BY_CONTRACT = f"""
WITH {SUBSCRIBER_VALUES}
SELECT contract, count(*) FILTER (churn IN (0, 1)) AS labelled,
    100 * avg(churn) FILTER (churn IN (0, 1)) AS churn_rate
FROM typed
WHERE contract IS NOT NULL
GROUP BY contract
"""

CONTINGENCY = f"""
WITH {SUBSCRIBER_VALUES}
SELECT contract, count(*) FILTER (churn = 0) AS retained, count(*) FILTER (churn = 1) AS churned
FROM labelled
WHERE contract IS NOT NULL
GROUP BY contract
"""

CHARGES_BOX_STATS = f"""
WITH {SUBSCRIBER_VALUES}
SELECT {_CHURN_LABEL}, count(*) AS cnt, {five_number_summary_sql("monthly_charges")}
FROM labelled
WHERE monthly_charges IS NOT NULL
GROUP BY churn
"""

_TEST_STATISTICS = f"""{SUBSCRIBER_VALUES},
moments AS (
    SELECT feature, count(value) FILTER (churn = 1) AS n1, count(value) FILTER (churn = 0) AS n0,
        avg(value) FILTER (churn = 1) AS mean1, avg(value) FILTER (churn = 0) AS mean0,
        var_samp(value) FILTER (churn = 1) / n1 AS a, var_samp(value) FILTER (churn = 0) / n0 AS b
    FROM numeric_features LEFT JOIN numbers USING (feature)
    GROUP BY feature
),
welch AS (
    SELECT *, if(a + b > 0, (mean1 - mean0) / sqrt(a + b), NULL) AS statistic,
        if(a + b > 0, (a + b) ** 2 / (a ** 2 / (n1 - 1) + b ** 2 / (n0 - 1)), NULL) AS dof
    FROM moments
),
observed AS (
    SELECT feature, category, unnest([0, 1]) AS class,
        unnest([count(*) FILTER (churn = 0), count(*) FILTER (churn = 1)]) AS cnt
    FROM labels
    GROUP BY feature, category
),
cells AS (
    SELECT *, sum(cnt) OVER (PARTITION BY feature, category)
        * sum(cnt) OVER (PARTITION BY feature, class) / sum(cnt) OVER (PARTITION BY feature)
        AS expected
    FROM observed
    QUALIFY expected > 0
),
chi_square AS (
    SELECT feature, coalesce(sum(cnt), 0)::BIGINT AS n_rows,
        if(n_rows > 0, (count(DISTINCT category) - 1) * (count(DISTINCT class) - 1), NULL) AS dof,
        CASE dof
            WHEN 0 THEN 0
            WHEN 1 THEN sum(greatest(abs(cnt - expected) - 0.5, 0) ** 2 / expected)
            ELSE sum((cnt - expected) ** 2 / expected) END AS statistic
    FROM categorical_features LEFT JOIN cells USING (feature)
    GROUP BY feature
)"""

CHARGES_T_STATISTIC = f"""
WITH {_TEST_STATISTICS}
SELECT n1 AS n_churned, n0 AS n_retained, mean1 AS mean_churned, mean0 AS mean_retained,
    statistic AS t_stat, dof
FROM welch
WHERE feature = 'monthly_charges'
"""

CONTRACT_CHI_SQUARE_STATISTIC = f"""
WITH {_TEST_STATISTICS}
SELECT n_rows, statistic AS chi2, dof FROM chi_square WHERE feature = 'contract'
"""

SCREENING_STATISTICS = f"""
WITH {_TEST_STATISTICS}
SELECT feature, 'welch' AS test, n0 + n1 AS n_rows, statistic, dof FROM welch
UNION ALL
SELECT feature, 'chi_square', n_rows, statistic, dof FROM chi_square
"""
