"""DuckDB reference queries used to test the feature jobs."""

from pitscore.plans.shared_sql import (
    COHORT_FEATURES_CTE,
    DECISIONS_CTE,
    POINT_IN_TIME_FEATURES_CTE,
    FEATURE_MATRIX_CTE,
    PRIOR_TRANSACTIONS_CTE,
    SNAPSHOTS_CTE,
    age_days_sql,
    money_sum_sql,
)

_USER_FEATURES_TEMPLATE = f"""
WITH {COHORT_FEATURES_CTE}
SELECT * EXCLUDE (underwritten_at) FROM moments LEFT JOIN {{}} USING (user_id, underwritten_at)
"""

APPLICATION_FEATURES_SQL = _USER_FEATURES_TEMPLATE.format("application_block")
BALANCE_FEATURES_SQL = _USER_FEATURES_TEMPLATE.format("balance_block")
TRANSACTION_FEATURES_SQL = _USER_FEATURES_TEMPLATE.format("transaction_block")
FEATURE_MATRIX_SQL = f"WITH {FEATURE_MATRIX_CTE} SELECT * FROM matrix"

PRIOR_TRANSACTIONS_SQL = f"""
WITH {PRIOR_TRANSACTIONS_CTE}
SELECT id, user_id, txn_date, amount, underwritten_at, {age_days_sql("txn_date")} AS age_days,
    CASE WHEN amount < 0 THEN -amount ELSE 0 END AS inflow,
    CASE WHEN amount > 0 THEN amount ELSE 0 END AS outflow
FROM prior_txns
"""

EVERY_ADVANCE_FEATURES_SQL = f"""
WITH {DECISIONS_CTE}, moments AS (SELECT DISTINCT user_id, underwritten_at FROM decisions),
    {POINT_IN_TIME_FEATURES_CTE}
SELECT * FROM decisions JOIN filled USING (user_id, underwritten_at)
"""

ADVANCE_BALANCE_ASOF_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT request_id AS advance_id, own.user_id, snapshot_id, updated_at, available_balance,
    current_balance, {age_days_sql("updated_at")} AS stale_days
FROM (SELECT DISTINCT * FROM advances) own
LEFT JOIN snapshots ON snapshots.user_id = own.user_id AND updated_at < underwritten_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC, snapshot_id DESC) = 1
"""

LOOKBACK_CASH_FLOW_SQL = f"""
WITH {PRIOR_TRANSACTIONS_CTE},
spans AS (SELECT user_id, unnest([7, 30, 90]) AS lookback_days FROM cohort)
SELECT spans.user_id, lookback_days, count(id) AS txn_count,
    {money_sum_sql("-amount", "amount < 0")} AS inflow_sum, {money_sum_sql("amount", "amount > 0")} AS outflow_sum,
    count(DISTINCT txn_date::DATE) AS active_days
FROM spans
LEFT JOIN prior_txns ON prior_txns.user_id = spans.user_id AND {age_days_sql("txn_date")} < lookback_days
GROUP BY ALL
"""
