"""DuckDB reference queries that define the expected output of the advance jobs in tests."""

from pitscore.plans.shared_sql import (
    AMOUNTS_CTE,
    COHORT_CTE,
    DECISIONS_CTE,
    age_days_sql,
)

FIRST_ADVANCE_COHORT_SQL = f"WITH {COHORT_CTE} SELECT * EXCLUDE (label) FROM cohort"

LABELLED_ADVANCES_SQL = f"""
WITH {COHORT_CTE}
SELECT advance_id, repaid_full_30d, user_id, underwritten_at,
    CASE WHEN request_id IS NULL THEN 'no_advance'
        WHEN user_id IS NULL THEN 'no_user'
        WHEN underwritten_at IS NULL THEN 'no_cutoff'
        WHEN advance_id IN (SELECT advance_id FROM cohort) THEN 'first'
        ELSE 'later' END AS status
FROM (SELECT DISTINCT * FROM loan_labels)
LEFT JOIN (SELECT DISTINCT * FROM advances) ON request_id = advance_id
"""

CLEAN_ADVANCE_AMOUNTS_SQL = f"WITH {AMOUNTS_CTE} SELECT * FROM amounts"

PARSE_DISBURSEMENT_TIMES_SQL = r"""
WITH texts AS (
    SELECT DISTINCT request_id, underwritten_at, trim(disbursed_at, ' ') AS typed FROM advances),
parsed AS (
    SELECT *, CASE WHEN typed NOT LIKE '0000%' AND regexp_full_match(
            typed, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
        THEN try_cast(typed AS TIMESTAMP) END AS disbursed_at
    FROM texts)
SELECT request_id,
    CASE WHEN coalesce(typed, '') = '' THEN 'missing'
        WHEN disbursed_at IS NULL THEN 'malformed' ELSE 'ok' END AS status,
    disbursed_at,
    date_diff('day', underwritten_at::DATE, disbursed_at::DATE)
        - (disbursed_at::TIME < underwritten_at::TIME)::BIGINT AS wait_days
FROM parsed
"""

REPAYMENT_BY_VINTAGE_SQL = f"""
WITH {COHORT_CTE}, {AMOUNTS_CTE}
SELECT date_trunc('month', underwritten_at)::DATE AS vintage, count(*) AS users,
    sum(label)::BIGINT AS repaid, sum(label) / count(*) AS repaid_share,
    coalesce(sum(amounts.amount), 0) AS lent,
    coalesce(sum(amounts.amount) FILTER (WHERE label = 0), 0) AS unpaid
FROM cohort JOIN amounts ON request_id = advance_id GROUP BY ALL
"""

PRIOR_REPAYMENT_HISTORY_SQL = f"""
WITH {DECISIONS_CTE}, outcomes AS (SELECT DISTINCT * FROM loan_labels)
SELECT own.advance_id, own.user_id, count(earlier.advance_id) AS earlier_advances,
    min({age_days_sql("earlier.underwritten_at", "own.underwritten_at")}) AS days_since_last_advance,
    count(*) FILTER (WHERE labelled_at < own.underwritten_at) AS known_outcomes,
    count(*) FILTER (WHERE labelled_at < own.underwritten_at AND repaid_full_30d) AS repaid_outcomes
FROM decisions own
LEFT JOIN decisions earlier
    ON earlier.user_id = own.user_id AND earlier.underwritten_at < own.underwritten_at
LEFT JOIN outcomes ON outcomes.advance_id = earlier.advance_id
GROUP BY ALL
"""

OUTCOME_COVERAGE_SQL = f"""
WITH {COHORT_CTE}, {DECISIONS_CTE}, marked AS (
    SELECT *, advance_id IN (SELECT advance_id FROM cohort) AS enters,
        underwritten_at > min(underwritten_at) OVER (PARTITION BY user_id) AS has_borrowed,
        date_diff('day', underwritten_at::DATE, labelled_at::DATE)
            - (labelled_at::TIME < underwritten_at::TIME)::BIGINT AS delay
    FROM decisions LEFT JOIN (SELECT DISTINCT * FROM loan_labels) USING (advance_id))
SELECT date_trunc('month', underwritten_at)::DATE AS vintage, count(*) AS advances,
    count(repaid_full_30d) AS labelled, avg(delay) AS mean_delay_days,
    max(delay) AS longest_delay_days, count(*) FILTER (WHERE enters) AS cohort_users,
    count(*) FILTER (WHERE enters AND has_borrowed) AS repeat_borrowers
FROM marked GROUP BY vintage
"""
