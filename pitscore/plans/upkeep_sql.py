"""DuckDB reference queries for the expected output of the table maintenance jobs, used in tests."""

from pitscore.plans.shared_sql import (
    COHORT_CTE,
    DECISIONS_CTE,
    POINT_IN_TIME_FEATURES_CTE,
    FEATURE_MATRIX_CTE,
    TRANSACTIONS_CTE,
)

MONTHLY_FEATURE_BACKFILL_SQL = f"""
WITH first_seen AS (
    SELECT user_id, min(event_time) AS since FROM (
        SELECT user_id, created_at AS event_time FROM applications
        UNION ALL SELECT user_id, updated_at FROM balances
        UNION ALL SELECT user_id, txn_date FROM bank_transactions
        UNION ALL SELECT user_id, txn_date FROM bank_transactions_2)
    WHERE user_id IS NOT NULL GROUP BY user_id),
moments AS (
    SELECT user_id, underwritten_at FROM (
        SELECT *, unnest(generate_series(
            TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS underwritten_at
        FROM first_seen)
    WHERE since < underwritten_at),
{POINT_IN_TIME_FEATURES_CTE}
SELECT underwritten_at::DATE AS as_of, * EXCLUDE (underwritten_at) FROM filled
"""

FEATURE_TABLE_REFRESH_SQL = f"""
WITH {FEATURE_MATRIX_CTE}
SELECT *, user_id IN (
    SELECT user_id FROM cohort JOIN bank_transactions_2 USING (user_id)
    WHERE txn_date < underwritten_at) AS refreshed
FROM matrix
"""

COHORT_UPSERT_SQL = f"""
WITH {COHORT_CTE}, {DECISIONS_CTE}, known AS (
    SELECT DISTINCT advance_id, unnest(range(
        CASE WHEN labelled_at < TIMESTAMP '2024-01-01' THEN 1
            WHEN labelled_at < TIMESTAMP '2024-07-01' THEN 2 ELSE 3 END, 4)) AS delivery
    FROM loan_labels),
held AS (
    SELECT user_id, advance_id FROM decisions JOIN known USING (advance_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, delivery ORDER BY underwritten_at, advance_id) = 1)
SELECT user_id, cohort.advance_id, underwritten_at, repaid_full_30d,
    count(DISTINCT held.advance_id)::INTEGER AS revisions
FROM cohort JOIN held USING (user_id) GROUP BY ALL
"""

MERGE_TRANSACTION_SHARDS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT id, user_id, txn_date, amount, received_at, shard FROM transactions WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC NULLS LAST, shard DESC, amount DESC NULLS LAST,
        txn_date DESC NULLS LAST, user_id DESC NULLS LAST) = 1
"""
