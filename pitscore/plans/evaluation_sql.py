"""DuckDB reference queries used to test the score evaluation jobs."""

from pitscore.plans.shared_sql import (
    AMOUNTS_CTE,
    AVERAGE_PRECISION_EXPR,
    SCORED_CASES_CTE,
    PRIOR_TRANSACTIONS_CTE,
    pr_curve_sql,
    stability_index_sql,
)

_CURVES_CTE = f"{SCORED_CASES_CTE}, curves AS ({pr_curve_sql('scored', 'model_name')})"

_RANKS_CTE = f"""{SCORED_CASES_CTE}, ranks AS (
    SELECT *, count(*) OVER (PARTITION BY model_name) AS n,
        row_number() OVER (PARTITION BY model_name ORDER BY score DESC, advance_id) AS score_rank
    FROM scored)"""

_TOP_K_CTE = f"""{_RANKS_CTE}, tops AS (
    SELECT *, score_rank <= floor(n * (k_percent / 100::DOUBLE)) AS inside
    FROM (SELECT *, unnest(range(10, 95, 5))::INTEGER AS k_percent FROM ranks))"""

CASES_SQL = (
    f"WITH {SCORED_CASES_CTE} SELECT model_name, advance_id, score, label FROM scored"
)

AVERAGE_PRECISION_SQL = f"""
WITH {_CURVES_CTE}
SELECT model_name, sum(cases)::BIGINT AS cases, sum(positives)::BIGINT AS positives,
    {AVERAGE_PRECISION_EXPR} AS average_precision
FROM curves GROUP BY model_name
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_CURVES_CTE}
SELECT model_name, score AS threshold, approved, approved_positives,
    approved_positives / approved AS curve_precision,
    coalesce(approved_positives / nullif(all_positives, 0), 0) AS curve_recall
FROM curves
"""

THRESHOLD_FOR_PRECISION_SQL = f"""
WITH {_CURVES_CTE}, candidates AS (
    SELECT *, 100 * approved_positives >= target_percent * approved AS meets
    FROM (SELECT *, unnest([80, 85, 90, 95]) AS target_percent FROM curves))
SELECT model_name, target_percent, min(score) FILTER (WHERE meets) AS threshold,
    coalesce(arg_min(approved, score) FILTER (WHERE meets), 0) AS approved,
    coalesce(arg_min(approved_positives, score) FILTER (WHERE meets), 0) AS approved_positives
FROM candidates GROUP BY model_name, target_percent
"""

ROC_SEPARATION_SQL = f"""
WITH {_CURVES_CTE}, sides AS (
    SELECT *, cases - positives AS tied, approved - approved_positives AS approved_negatives,
        nullif(all_positives, 0) AS p, nullif(all_cases - all_positives, 0) AS n
    FROM curves)
SELECT model_name, sum(positives)::BIGINT AS positives, sum(tied)::BIGINT AS negatives,
    sum(positives * (n - approved_negatives + tied / 2)) / max(p * n) AS roc_area,
    max(abs(approved_positives / p - approved_negatives / n)) AS largest_gap
FROM sides GROUP BY model_name
"""

CLASS_REPORT_SQL = f"""
WITH {SCORED_CASES_CTE}, counts AS (
    SELECT model_name, c, count(*) AS n, count(*) FILTER (WHERE label = c) AS members,
        count(*) FILTER (WHERE (score > 0.5)::INTEGER = c) AS predicted,
        count(*) FILTER (WHERE (score > 0.5)::INTEGER = c AND label = c) AS correct
    FROM (SELECT *, unnest([0, 1]) AS c FROM scored) GROUP BY ALL),
classes AS (
    SELECT *, coalesce(correct / nullif(predicted, 0), 0) AS p,
        coalesce(correct / nullif(members, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
        sum(correct) OVER (PARTITION BY model_name) / n AS accuracy
    FROM counts)
SELECT model_name, c::VARCHAR AS class_name, p AS class_precision, r AS class_recall, f AS f1,
    members AS support, accuracy
FROM classes
UNION ALL SELECT model_name, 'macro', avg(p), avg(r), avg(f), n, accuracy FROM classes GROUP BY ALL
UNION ALL SELECT model_name, 'weighted', sum(p * members / n), sum(r * members / n),
    sum(f * members / n), n, accuracy
FROM classes GROUP BY ALL
"""

TOP_FRACTION_SQL = f"""
WITH {_RANKS_CTE}
SELECT model_name, advance_id, score, score_rank, label FROM ranks
WHERE score_rank <= floor(n * 0.7::DOUBLE)
"""

PRECISION_AT_K_SQL = f"""
WITH {_TOP_K_CTE}
SELECT model_name, k_percent, 'Precision @ Top ' || k_percent || '%' AS caption,
    count(*) FILTER (WHERE inside) AS top_cases,
    count(*) FILTER (WHERE inside AND label = 1) AS top_positives,
    top_positives / nullif(top_cases, 0) AS top_precision
FROM tops GROUP BY model_name, k_percent
"""

APPROVAL_EXPOSURE_SQL = f"""
WITH {_TOP_K_CTE}, {AMOUNTS_CTE}
SELECT model_name, k_percent, count(*) FILTER (WHERE inside) AS top_cases,
    coalesce(sum(amount) FILTER (WHERE inside), 0) AS lent,
    coalesce(sum(amount) FILTER (WHERE inside AND label = 0), 0) AS unpaid,
    count(*) FILTER (WHERE inside AND amount IS NULL) AS unpriced
FROM tops LEFT JOIN amounts ON request_id = advance_id GROUP BY model_name, k_percent
"""

MONTHLY_SCORE_QUALITY_SQL = f"""
WITH {SCORED_CASES_CTE},
monthly AS (SELECT *, coalesce(strftime(scored_at, '%Y-%m'), 'unknown') AS score_month FROM scored)
SELECT model_name, score_month, sum(cases)::BIGINT AS cases,
    sum(positives) / sum(cases) AS repaid_share, sum(score * cases) / sum(cases) AS mean_score,
    {AVERAGE_PRECISION_EXPR} AS average_precision,
    sum(CASE WHEN score > 0.5 THEN positives ELSE cases - positives END) / sum(cases) AS accuracy
FROM ({pr_curve_sql("monthly", "model_name, score_month")}) GROUP BY model_name, score_month
"""

SCORE_DRIFT_SQL = f"""
WITH dated AS (
    SELECT model_name, score AS x,
        CASE WHEN date_diff('month', min(scored_at) OVER (PARTITION BY model_name), scored_at) >= 3
            THEN strftime(scored_at, '%Y-%m') END AS period
    FROM (SELECT DISTINCT * FROM score_log)
    WHERE scored_at IS NOT NULL AND score >= 0 AND score <= 1 AND NOT isnan(score))
SELECT model_name, period AS score_month, n AS scores, stability_index
FROM ({stability_index_sql("dated", "model_name")})
"""

THIN_FILE_SCORE_QUALITY_SQL = f"""
WITH {SCORED_CASES_CTE}, {PRIOR_TRANSACTIONS_CTE}, segments AS (
    SELECT advance_id, CASE WHEN count(txn_date) = 0 THEN 'none'
        WHEN count(txn_date) <= 9 THEN 'thin' ELSE 'full' END AS segment
    FROM cohort LEFT JOIN prior_txns USING (user_id) GROUP BY advance_id)
SELECT model_name, segment, sum(cases)::BIGINT AS cases,
    sum(positives) / sum(cases) AS repaid_share, sum(score * cases) / sum(cases) AS mean_score,
    {AVERAGE_PRECISION_EXPR} AS average_precision
FROM ({pr_curve_sql("scored JOIN segments USING (advance_id)", "model_name, segment")})
GROUP BY model_name, segment
"""

MODEL_COMPARISON_SQL = f"""
WITH {SCORED_CASES_CTE}, shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.label,
        sum(a.label) OVER by_a / count(*) OVER by_a AS precision_a,
        sum(a.label) OVER by_b / count(*) OVER by_b AS precision_b,
        row_number() OVER (pair ORDER BY a.score DESC, advance_id) <= count(*) OVER pair // 2
            AS in_a,
        row_number() OVER (pair ORDER BY b.score DESC, advance_id) <= count(*) OVER pair // 2
            AS in_b
    FROM scored a JOIN scored b USING (advance_id) WHERE a.model_name < b.model_name
    WINDOW pair AS (PARTITION BY a.model_name, b.model_name),
        by_a AS (PARTITION BY a.model_name, b.model_name ORDER BY a.score DESC),
        by_b AS (PARTITION BY a.model_name, b.model_name ORDER BY b.score DESC))
SELECT model_a, model_b, count(*) AS shared_cases,
    coalesce(avg(precision_a) FILTER (WHERE label = 1), 0) AS ap_a,
    coalesce(avg(precision_b) FILTER (WHERE label = 1), 0) AS ap_b,
    count(*) FILTER (WHERE in_a AND NOT in_b) AS swapped,
    count(*) FILTER (WHERE in_a AND NOT in_b AND label = 1) AS repaid_only_a,
    count(*) FILTER (WHERE in_b AND NOT in_a AND label = 1) AS repaid_only_b
FROM shared GROUP BY model_a, model_b
"""

SCORE_CALIBRATION_SQL = f"""
WITH {SCORED_CASES_CTE}
SELECT model_name, least(floor(score * 10), 9)::INTEGER AS band, count(*) AS cases,
    avg(score) AS mean_score, sum(label) / count(*) AS repaid_share,
    avg(pow(score - label, 2)) AS brier
FROM scored GROUP BY ALL
"""

APPROVAL_POLICY_REPLAY_SQL = """
WITH decided AS (
    SELECT model_name, scored_at, labelled_at, score, repaid_full_30d::INTEGER AS label,
        date_trunc('month', scored_at) AS month
    FROM (SELECT DISTINCT * FROM score_log) LEFT JOIN (SELECT DISTINCT * FROM loan_labels)
        USING (advance_id)
    WHERE score >= 0 AND score <= 1 AND NOT isnan(score) AND scored_at IS NOT NULL),
known AS (
    SELECT model_name, months.month, score, count(*) OVER whole AS known_cases,
        row_number() OVER (whole ORDER BY score DESC) AS place,
        avg(label) OVER (whole ORDER BY score DESC) AS expected_precision
    FROM (SELECT DISTINCT model_name, month FROM decided) months JOIN decided USING (model_name)
    WHERE scored_at < months.month AND labelled_at < months.month
    WINDOW whole AS (PARTITION BY model_name, months.month)),
policies AS (
    SELECT model_name, month, k_percent, known_cases, score AS threshold, expected_precision
    FROM (SELECT *, unnest(range(10, 95, 5))::INTEGER AS k_percent FROM known)
    WHERE place = floor(known_cases * (k_percent / 100::DOUBLE)))
SELECT model_name, strftime(month, '%Y-%m') AS score_month, k_percent, known_cases, threshold,
    expected_precision, count(*) AS decisions,
    count(*) FILTER (WHERE score >= threshold) AS approved,
    count(label) FILTER (WHERE score >= threshold) AS approved_labelled,
    avg(label) FILTER (WHERE score >= threshold) AS realised_precision
FROM policies JOIN decided USING (model_name, month) GROUP BY ALL
"""
