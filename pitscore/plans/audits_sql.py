"""DuckDB reference queries that define the expected output of the audit jobs in tests."""

from pitscore.plans.shared_sql import (
    COHORT_CTE,
    PRIOR_TRANSACTIONS_CTE,
    TRANSACTIONS_CTE,
    age_days_sql,
    money_sum_sql,
)

_EVENTS_CTE = f"""{COHORT_CTE}, {TRANSACTIONS_CTE}, placed AS (
    SELECT history, user_id, event_time, underwritten_at, true AS found
    FROM (
        SELECT 'applications' AS history, user_id, created_at AS event_time FROM applications
        UNION ALL SELECT 'balances', user_id, updated_at FROM balances
        UNION ALL SELECT 'transactions', user_id, txn_date FROM transactions)
    LEFT JOIN cohort USING (user_id))"""

LEAKAGE_AUDIT_SQL = f"""
WITH {_EVENTS_CTE}
SELECT history, count(found) FILTER (WHERE underwritten_at IS NULL) AS outside_rows,
    count(underwritten_at) FILTER (WHERE event_time IS NULL) AS undated_rows,
    count(*) FILTER (WHERE event_time < underwritten_at) AS prior_rows,
    count(*) FILTER (WHERE event_time = underwritten_at) AS at_cutoff_rows,
    count(*) FILTER (WHERE event_time > underwritten_at) AS later_rows,
    count(DISTINCT user_id) FILTER (WHERE event_time >= underwritten_at) AS leaking_users
FROM (SELECT unnest(['applications', 'balances', 'transactions']) AS history)
LEFT JOIN placed USING (history) GROUP BY history
"""

HISTORY_COVERAGE_SQL = f"""
WITH {_EVENTS_CTE}, usable AS (
    SELECT unnest([history, 'any']) AS history, user_id FROM placed
    WHERE event_time < underwritten_at)
SELECT history, count(user_id) AS prior_rows, count(DISTINCT user_id) AS covered_users,
    (SELECT count(*) FROM cohort) AS cohort_users,
    count(DISTINCT user_id) / (SELECT nullif(count(*), 0) FROM cohort) AS covered_share
FROM (SELECT unnest(['applications', 'balances', 'transactions', 'any']) AS history)
LEFT JOIN usable USING (history) GROUP BY history
"""

EXACT_MONTHLY_COVERAGE_SQL = f"""
WITH {_EVENTS_CTE}, usable AS (
    SELECT history, user_id, unnest([strftime(event_time, '%Y-%m'), 'all']) AS event_month
    FROM placed WHERE event_time < underwritten_at)
SELECT history, event_month, count(*) AS prior_rows, count(DISTINCT user_id) AS users
FROM usable GROUP BY ALL
"""

SAME_DAY_LEAKAGE_SQL = f"""
WITH {PRIOR_TRANSACTIONS_CTE},
marked AS (SELECT *, txn_date = underwritten_at::DATE::TIMESTAMP AS suspect FROM prior_txns)
SELECT user_id, count(*) FILTER (WHERE suspect) AS suspect_rows,
    count(*) FILTER (WHERE NOT suspect) AS safe_rows, {money_sum_sql("amount")} AS net_sum,
    {money_sum_sql("amount", "NOT suspect")} AS safe_net_sum,
    min({age_days_sql("txn_date")}) FILTER (WHERE NOT suspect) AS safe_days_since_last
FROM marked GROUP BY user_id HAVING bool_or(suspect)
"""

LATE_ARRIVAL_LEAKAGE_SQL = f"""
WITH {PRIOR_TRANSACTIONS_CTE},
marked AS (SELECT *, received_at < underwritten_at AS known FROM prior_txns)
SELECT user_id, count(*) AS prior_rows, count(*) FILTER (WHERE known) AS known_rows,
    {money_sum_sql("amount")} AS net_sum, {money_sum_sql("amount", "known")} AS known_net_sum,
    min({age_days_sql("txn_date")}) AS days_since_last,
    min({age_days_sql("txn_date")}) FILTER (WHERE known) AS known_days_since_last
FROM marked GROUP BY user_id
"""

REPEATED_TRANSACTION_IMPACT_SQL = f"""
WITH {PRIOR_TRANSACTIONS_CTE}, extra AS (
    SELECT * FROM prior_txns WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, user_id, txn_date, amount) > 1)
SELECT user_id, count(*) AS extra_rows, {money_sum_sql("-amount", "amount < 0")} AS extra_inflow,
    {money_sum_sql("amount", "amount > 0")} AS extra_outflow
FROM extra GROUP BY user_id
"""
