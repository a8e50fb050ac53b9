"""Jobs that compute point-in-time features from the history before a lending decision."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, struct

from pitscore.functions.money import inflow, money_sum, outflow
from pitscore.functions.times import age_days
from pitscore.lending.cohort import (
    ADVANCE_COL,
    CUTOFF_COL,
    USER_COL,
    get_underwritten_advances,
    deduplicate_advances,
    load_cohort,
)
from pitscore.lending.features import (
    MATRIX_COLUMNS,
    build_advance_features,
    build_cohort_features,
    aggregate_cohort_histories,
    load_history_events,
)
from pitscore.lending.histories import (
    APPLICATIONS,
    BALANCES,
    EVENT_TIME_COL,
    TRANSACTIONS,
    EventHistory,
    select_cash_flow_rows,
)
from pitscore.operators.point_in_time import aggregate_before_cutoffs
from pitscore.runtime import resolve_output_dir
from pitscore.sources.exports import Exports, Source
from pitscore.sources.tables import StoredTable

LOOKBACK_DAYS = (7, 30, 90)


def feature_matrix(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the feature matrix: each user's first labelled advance, its label and 16 features.

    Any extra features configured in the layout are appended. The result overwrites the
    ``feature_matrix`` table in the output directory.
    """
    exports = Exports(spark, source)
    matrix_df = build_cohort_features(exports).select(
        *MATRIX_COLUMNS, *exports.layout.extra_features
    )
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/feature_matrix")
    return table.replace(matrix_df).read()


def application_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cohort user's prior application count, tenure and recency; null if none."""
    return _build_history_features(Exports(spark, source), APPLICATIONS)


def balance_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cohort user's latest pre-decision balance snapshot and its age; null if none."""
    return _build_history_features(Exports(spark, source), BALANCES)


def transaction_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cohort user's pre-decision cash flow; null if there are no transactions."""
    return _build_history_features(Exports(spark, source), TRANSACTIONS)


def _build_history_features(exports: Exports, history: EventHistory) -> DataFrame:
    exports.checked("advances", "labels", history.name)
    aggregates_df = aggregate_cohort_histories(exports, load_cohort(exports), [history])
    return history.with_features(aggregates_df).select(USER_COL, *history.feature_names)


def prior_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions dated before their user's cutoff, with age, inflow and outflow."""
    exports = Exports(spark, source)
    transactions_df = select_cash_flow_rows(exports.transactions, "id")
    return TRANSACTIONS.prior(transactions_df, load_cohort(exports)).select(
        "id",
        USER_COL,
        "txn_date",
        "amount",
        CUTOFF_COL,
        age_days(col("txn_date"), col(CUTOFF_COL)).alias("age_days"),
        inflow(col("amount")).alias("inflow"),
        outflow(col("amount")).alias("outflow"),
    )


def every_advance_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 16 features as of each decision, including unlabelled and repeat advances."""
    exports = Exports(spark, source).checked(
        "advances", "applications", "balances", "transactions"
    )
    return build_advance_features(
        load_history_events(exports), get_underwritten_advances(exports.advances)
    )


def advance_balance_asof(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each advance to the latest balance snapshot before it, with staleness in days."""
    exports = Exports(spark, source)
    matched_df = aggregate_before_cutoffs(
        deduplicate_advances(exports.advances, [USER_COL, CUTOFF_COL]),
        BALANCES.events(exports),
        BALANCES.totals,
        key=USER_COL,
        probe_id=ADVANCE_COL,
        cutoff=CUTOFF_COL,
        time=EVENT_TIME_COL,
    )
    stale_days = age_days(col(BALANCES.newest), col(CUTOFF_COL)).alias("stale_days")
    fields = ("snapshot_id", "updated_at", "available_balance", "current_balance")
    return matched_df.select(
        ADVANCE_COL, USER_COL, *(f"snapshot.{name}" for name in fields), stale_days
    )


def lookback_cash_flow(
    spark: SparkSession, source: Source, lookbacks: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Compute each cohort user's cash flow and active days per pre-decision lookback window."""
    exports = Exports(spark, source)
    cohort = load_cohort(exports)
    prior_txns_df = TRANSACTIONS.prior(TRANSACTIONS.rows(exports), cohort).withColumns(
        {
            "age": age_days(col("txn_date"), col(CUTOFF_COL)),
            "days_back": datediff(CUTOFF_COL, "txn_date"),
            "inflow": inflow(col("amount")),
            "outflow": outflow(col("amount")),
        }
    )
    aggregates_df = (
        prior_txns_df.filter(col("age") < max(lookbacks))
        .groupBy(USER_COL)
        .agg(
            *(
                _aggregate_lookback_window(days).alias(f"last_{days}")
                for days in lookbacks
            )
        )
    )
    stack_args = ", ".join(f"{days}, last_{days}" for days in lookbacks)
    totals_df = (
        cohort.rows.join(aggregates_df.hint("merge"), USER_COL, "left")
        .selectExpr(
            USER_COL,
            f"stack({len(lookbacks)}, {stack_args}) AS (lookback_days, totals)",
        )
        .select(USER_COL, "lookback_days", "totals.*")
    )
    return totals_df.fillna(0)


def _aggregate_lookback_window(days: int) -> Column:
    # Count distinct days with a bitmap (one bit per calendar day) to avoid an extra shuffle.
    in_window = f"age < {days}"
    active_days_expr = " + ".join(
        f"bit_count(bit_or(if({in_window} AND days_back div 64 = {word_index},"
        " shiftleft(1L, days_back % 64), 0L)))"
        for word_index in range(days // 64 + 1)
    )
    return struct(
        expr(f"count_if(has_id AND {in_window}) AS txn_count"),
        money_sum(expr(f"if({in_window}, inflow, 0)")).alias("inflow_sum"),
        money_sum(expr(f"if({in_window}, outflow, 0)")).alias("outflow_sum"),
        expr(f"bigint({active_days_expr}) AS active_days"),
    )
