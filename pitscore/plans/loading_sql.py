"""DuckDB reference queries used to test the loading jobs."""

_TIME_COLUMN_BY_TABLE = {
    "advances": "underwritten_at",
    "applications": "created_at",
    "balances": "updated_at",
    "bank_transactions": "txn_date",
    "bank_transactions_2": "txn_date",
}

LOAD_SOURCES_SQL = """
SELECT 'loan_labels' AS source_name, 'loaded' AS status, count(*) AS row_count,
    NULL::BIGINT AS users
FROM loan_labels
UNION ALL SELECT 'bank_transactions_3', 'skipped', 0, NULL
UNION ALL SELECT 'bank_transactions_4', 'skipped', 0, NULL
UNION ALL SELECT 'all_transactions', 'loaded', count(*), count(DISTINCT user_id)
FROM (SELECT user_id FROM bank_transactions UNION ALL SELECT user_id FROM bank_transactions_2)
""" + "\n".join(
    f"UNION ALL SELECT '{table}', 'loaded', count(*), count(DISTINCT user_id) FROM {table}"
    for table in _TIME_COLUMN_BY_TABLE
)

TRANSACTION_SHARD_UNION_SQL = """
SELECT shard, id, user_id, txn_date, amount, received_at, description, category
FROM (
    SELECT 'bank_transactions' AS shard, * FROM bank_transactions
    UNION ALL BY NAME SELECT 'bank_transactions_2' AS shard, * FROM bank_transactions_2)
"""

SOURCE_QUALITY_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(*) - count(user_id) AS null_user_rows, count(*) - count({time_col}) AS null_time_rows,
        (SELECT coalesce(max(n), 0) FROM (SELECT count(user_id) AS n FROM {table} GROUP BY user_id))
            AS largest_user_rows,
        min({time_col}) AS first_time, max({time_col}) AS last_time
    FROM {table}
    """ for table, time_col in _TIME_COLUMN_BY_TABLE.items())
