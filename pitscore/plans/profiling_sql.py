"""DuckDB reference queries used to test the feature profiling jobs."""

from pitscore.lending.features import FEATURES
from pitscore.plans.shared_sql import (
    AVERAGE_PRECISION_EXPR,
    COHORT_FEATURES_CTE,
    pr_curve_sql,
    stability_index_sql,
)

_FEATURE_VALUES_CTE = f"""{COHORT_FEATURES_CTE}, feature_values AS (
    SELECT *, coalesce(raw, 0) AS x FROM (
        SELECT user_id, underwritten_at, label, unnest({list(FEATURES)}) AS feature,
            unnest(range(1, {len(FEATURES) + 1})) AS place,
            unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS raw
        FROM cohort JOIN unfilled USING (user_id, underwritten_at)))"""

FEATURE_PROFILE_SQL = f"""
WITH {_FEATURE_VALUES_CTE}
SELECT feature, label, count(*) AS users, count(*) - count(raw) AS zero_filled,
    count(*) FILTER (WHERE raw = 0) AS true_zeros, min(x) AS lowest, max(x) AS highest,
    avg(x) AS mean, stddev_samp(x) AS spread
FROM feature_values GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {_FEATURE_VALUES_CTE}, cells AS (
    SELECT user_id, feature, place, x FROM feature_values
    UNION ALL SELECT user_id, 'label', 0, label FROM cohort),
names AS (
    SELECT unnest({["label", *FEATURES]}) AS name, unnest(range({len(FEATURES) + 1})) AS place),
measured AS (
    SELECT a.feature AS column_a, b.feature AS column_b, corr(a.x, b.x) AS correlation
    FROM cells a JOIN cells b USING (user_id)
    GROUP BY a.feature, b.feature HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a JOIN names b ON a.place < b.place)
LEFT JOIN measured USING (column_a, column_b)
"""

FEATURE_DECILE_REPAYMENT_SQL = f"""
WITH {_FEATURE_VALUES_CTE}, placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
        // count(*) OVER (PARTITION BY feature) AS decile
    FROM feature_values)
SELECT feature, decile::INTEGER AS decile, count(*) AS users, min(x) AS lowest, max(x) AS highest,
    sum(label) / count(*) AS repaid_share
FROM placed GROUP BY ALL
"""

SINGLE_FEATURE_PRECISION_SQL = f"""
WITH {_FEATURE_VALUES_CTE}, scored AS (
    SELECT feature, label, unnest(['high', 'low']) AS direction, unnest([x, -x]) AS score
    FROM feature_values)
SELECT feature, direction, {AVERAGE_PRECISION_EXPR} AS average_precision, sum(positives) / sum(cases) AS repaid_share
FROM ({pr_curve_sql("scored", "feature, direction")}) GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH {_FEATURE_VALUES_CTE}, dated AS (
    SELECT feature, x, CASE WHEN underwritten_at >= TIMESTAMP '2024-01-01'
        THEN date_trunc('quarter', underwritten_at)::DATE END AS period
    FROM feature_values)
SELECT feature, period AS quarter_start, n AS users, stability_index
FROM ({stability_index_sql("dated", "feature")})
"""
