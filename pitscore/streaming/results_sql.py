"""DuckDB reference queries for the tests: each stream's expected output after processing all files."""

from pitscore.plans.shared_sql import (
    SCORED_CASES_CTE,
    COHORT_CTE,
    COHORT_FEATURES_CTE,
    SNAPSHOTS_CTE,
    TRANSACTIONS_CTE,
    money_sum_sql,
)

SHARD_INGEST_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT CASE WHEN user_id IS NULL OR txn_date IS NULL THEN 'quarantine'
        ELSE strftime(txn_date, '%Y-%m') END AS destination,
    count(*) AS row_count, count(DISTINCT user_id) AS users, {money_sum_sql("amount")} AS net_sum
FROM transactions GROUP BY ALL
"""

DAILY_CASH_FLOW_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT txn_date::DATE AS txn_day, count(*) AS txn_rows, count(*) - count(amount) AS missing_amounts,
    {money_sum_sql("-amount", "amount < 0")} AS inflow_sum, {money_sum_sql("amount", "amount > 0")} AS outflow_sum
FROM transactions WHERE txn_date IS NOT NULL GROUP BY ALL
"""

CASH_FLOW_FEATURES_SQL = f"WITH {COHORT_FEATURES_CTE} SELECT * EXCLUDE (underwritten_at) FROM transaction_block"

LATEST_BALANCE_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT * FROM snapshots WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, snapshot_id DESC) = 1
"""

LIVE_COHORT_SQL = f"WITH {COHORT_CTE} SELECT * EXCLUDE (amount, label) FROM cohort"

OUTCOME_COUNTS_SQL = f"""
WITH {SCORED_CASES_CTE}
SELECT model_name, coalesce(strftime(labelled_at, '%Y-%m'), 'unknown') AS outcome_month,
    count(*) FILTER (WHERE score > 0.5 AND label = 1) AS approved_repaid,
    count(*) FILTER (WHERE score > 0.5 AND label = 0) AS approved_unpaid,
    count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS declined_repaid,
    count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS declined_unpaid
FROM scored GROUP BY ALL
"""
