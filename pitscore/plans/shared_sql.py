"""Shared CTEs and expressions for the reference queries that define each job's expected output.

The queries favour simplicity and run on DuckDB, against views named after the exports. The jobs
never execute them; the tests compare job output with their results.
"""


def age_days_sql(event_time_col: str, cutoff_col: str = "underwritten_at") -> str:
    """Return SQL for the number of full 24-hour periods between an event and a later cutoff."""
    return f"(date_diff('microsecond', {event_time_col}, {cutoff_col}) // 86400000000)"


def money_sum_sql(amount_expr: str, condition: str = "true") -> str:
    """Return SQL for a filtered sum rounded to cents, defaulting to 0 instead of null."""
    return f"round(coalesce(sum({amount_expr}) FILTER (WHERE {condition}), 0), 2)"


def pr_curve_sql(relation: str, group_cols: str) -> str:
    """Return SQL for each group's case and positive counts at or above each distinct score."""
    return f"""
        SELECT {group_cols}, score, count(*) AS cases, sum(label)::BIGINT AS positives,
            (sum(count(*)) OVER from_top)::BIGINT AS approved,
            (sum(sum(label)) OVER from_top)::BIGINT AS approved_positives,
            sum(count(*)) OVER whole AS all_cases, sum(sum(label)) OVER whole AS all_positives
        FROM {relation} GROUP BY {group_cols}, score
        WINDOW whole AS (PARTITION BY {group_cols}),
            from_top AS (PARTITION BY {group_cols} ORDER BY score DESC)"""


def stability_index_sql(relation: str, group_col: str) -> str:
    """Return SQL for the population stability index (PSI) of ``x`` per group and period.

    Rows with a null ``period`` form the baseline.
    """
    return f"""
        WITH baseline AS (
            SELECT {group_col}, list(x ORDER BY x) AS rising FROM {relation}
            WHERE period IS NULL GROUP BY {group_col}),
        edges AS (
            SELECT {group_col}, [rising[(j * len(rising) + 9) // 10] FOR j IN range(1, 10)] AS nine
            FROM baseline),
        binned AS (
            SELECT {group_col}, period, len([edge FOR edge IN nine IF edge < x]) AS own_bin,
                unnest(range(10)) AS bin
            FROM {relation} JOIN edges USING ({group_col})),
        shares AS (
            SELECT {group_col}, period, bin, count(*) AS n,
                (count(*) FILTER (WHERE own_bin = bin) + 0.5::DOUBLE) / (count(*) + 5) AS part
            FROM binned GROUP BY ALL)
        SELECT {group_col}, q.period, q.n,
            sum((q.part - p.part) * ln(q.part / p.part)) AS stability_index
        FROM shares q JOIN shares p USING ({group_col}, bin)
        WHERE q.period IS NOT NULL AND p.period IS NULL GROUP BY ALL"""


AVERAGE_PRECISION_EXPR = "coalesce(sum(positives * approved_positives / approved) / nullif(sum(positives), 0), 0)"

AMOUNTS_CTE = """amounts AS (
    SELECT request_id, amount_text, CASE WHEN isfinite(number) THEN number END AS amount
    FROM (
        SELECT DISTINCT request_id, amount AS amount_text,
            try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DOUBLE) AS number
        FROM advances))"""

COHORT_CTE = """cohort AS (
    SELECT user_id, advance_id, underwritten_at, amount, repaid_full_30d,
        repaid_full_30d::INTEGER AS label
    FROM (SELECT DISTINCT advance_id, repaid_full_30d FROM loan_labels)
    JOIN (SELECT DISTINCT * FROM advances) ON request_id = advance_id
    WHERE user_id IS NOT NULL AND underwritten_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY underwritten_at, advance_id) = 1)"""

DECISIONS_CTE = """decisions AS (
    SELECT DISTINCT request_id AS advance_id, user_id, underwritten_at FROM advances
    WHERE user_id IS NOT NULL AND underwritten_at IS NOT NULL)"""

TRANSACTIONS_CTE = """transactions AS (
    SELECT shard, id, user_id, txn_date, received_at,
        CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM (
        SELECT 1 AS shard, * FROM bank_transactions
        UNION ALL BY NAME SELECT 2 AS shard, * FROM bank_transactions_2))"""

PRIOR_TRANSACTIONS_CTE = f"""{COHORT_CTE}, {TRANSACTIONS_CTE}, prior_txns AS (
    SELECT transactions.*, underwritten_at FROM transactions JOIN cohort USING (user_id)
    WHERE txn_date < underwritten_at)"""

SNAPSHOTS_CTE = """snapshots AS (
    SELECT user_id, snapshot_id, updated_at,
        CASE WHEN isfinite(available_balance) THEN available_balance END AS available_balance,
        CASE WHEN isfinite(current_balance) THEN current_balance END AS current_balance
    FROM balances)"""

SCORED_CASES_CTE = """scored AS (
    SELECT DISTINCT model_name, advance_id, scored_at, labelled_at, score,
        repaid_full_30d::INTEGER AS label
    FROM (SELECT DISTINCT * FROM score_log) JOIN (SELECT DISTINCT * FROM loan_labels)
        USING (advance_id)
    WHERE score >= 0 AND score <= 1 AND NOT isnan(score))"""

# Computes features for each distinct (user_id, underwritten_at) in a relation named `moments`.
# `unfilled` leaves missing values as null; `filled` imputes them with zero.
POINT_IN_TIME_FEATURES_CTE = f"""{TRANSACTIONS_CTE}, {SNAPSHOTS_CTE},
application_block AS (
    SELECT user_id, underwritten_at, count(*) AS pre_app_count,
        max({age_days_sql("created_at")}) AS days_since_first_pre_app,
        min({age_days_sql("created_at")}) AS days_since_last_pre_app
    FROM moments JOIN applications USING (user_id) WHERE created_at < underwritten_at
    GROUP BY ALL),
balance_block AS (
    SELECT user_id, underwritten_at, available_balance AS last_available_balance,
        current_balance AS last_current_balance, {age_days_sql("updated_at")} AS days_since_last_balance
    FROM moments JOIN snapshots USING (user_id) WHERE updated_at < underwritten_at
    QUALIFY row_number() OVER (
        PARTITION BY user_id, underwritten_at ORDER BY updated_at DESC, snapshot_id DESC) = 1),
transaction_block AS (
    SELECT user_id, underwritten_at, count(id) AS pre_txn_count,
        {money_sum_sql("amount")} AS pre_txn_net_sum,
        {money_sum_sql("-amount", "amount < 0")} AS pre_txn_inflow_sum,
        {money_sum_sql("amount", "amount > 0")} AS pre_txn_outflow_sum,
        max({age_days_sql("txn_date")}) AS pre_txn_user_history_days,
        min({age_days_sql("txn_date")}) AS pre_txn_days_since_last
    FROM moments JOIN transactions USING (user_id) WHERE txn_date < underwritten_at
    GROUP BY ALL),
unfilled AS (
    SELECT *,
        last_available_balance / nullif(last_current_balance + 1e-6, 0) AS balance_ratio,
        pre_txn_inflow_sum / (pre_txn_inflow_sum + pre_txn_outflow_sum + 1e-6)
            AS pre_txn_inflow_ratio_sum,
        pre_txn_count / (pre_txn_user_history_days + 1e-6) AS pre_txn_avg_txns_per_day,
        pre_txn_net_sum / (pre_txn_user_history_days + 1e-6) AS pre_txn_avg_net_flow_per_day
    FROM moments
    LEFT JOIN application_block USING (user_id, underwritten_at)
    LEFT JOIN balance_block USING (user_id, underwritten_at)
    LEFT JOIN transaction_block USING (user_id, underwritten_at)),
filled AS (
    SELECT user_id, underwritten_at, coalesce(COLUMNS(* EXCLUDE (user_id, underwritten_at)), 0)
    FROM unfilled)"""

COHORT_FEATURES_CTE = f"{COHORT_CTE}, moments AS (SELECT user_id, underwritten_at FROM cohort), {POINT_IN_TIME_FEATURES_CTE}"

FEATURE_MATRIX_CTE = f"""{COHORT_FEATURES_CTE}, matrix AS (
    SELECT user_id, advance_id, label, filled.* EXCLUDE (user_id, underwritten_at)
    FROM cohort JOIN filled USING (user_id))"""
