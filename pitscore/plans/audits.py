"""Jobs that audit the feature inputs for history coverage, data leakage and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pitscore.errors import LeakageError
from pitscore.functions.money import inflow, money_sum, outflow
from pitscore.functions.times import age_days, format_year_month, period_start
from pitscore.lending.cohort import CUTOFF_COL, USER_COL, load_cohort
from pitscore.lending.histories import (
    EVENT_TIME_COL,
    HISTORIES,
    TRANSACTIONS,
    select_cash_flow_rows,
)
from pitscore.operators.point_in_time import join_prior_events
from pitscore.operators.rows import union_by_name
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports, Source

# HyperLogLog sketches of 2 ** 14 buckets count distinct users with a standard error below 1%.
SKETCH_BITS = 14
# Classify history rows relative to the cohort cutoff; each row matches exactly one condition.
TIMING_CONDITIONS = {
    "outside_rows": f"{CUTOFF_COL} IS NULL",
    "undated_rows": f"{CUTOFF_COL} IS NOT NULL AND {EVENT_TIME_COL} IS NULL",
    "prior_rows": f"{EVENT_TIME_COL} < {CUTOFF_COL}",
    "at_cutoff_rows": f"{EVENT_TIME_COL} = {CUTOFF_COL}",
    "later_rows": f"{EVENT_TIME_COL} > {CUTOFF_COL}",
}


def _union_event_times(exports: Exports) -> DataFrame:
    """Union the user and event time of all history rows; ``feed`` is the index in ``HISTORIES``."""
    return union_by_name(
        history.rows(exports).selectExpr(
            USER_COL, f"{history.time} AS {EVENT_TIME_COL}", f"{feed_index} AS feed"
        )
        for feed_index, history in enumerate(HISTORIES)
    )


def _build_summary_report(
    per_user: DataFrame, aggs_by_history: dict[str, list[str]]
) -> DataFrame:
    """Return one row of aggregates per ``aggs_by_history`` entry, even if ``per_user`` is empty."""
    row_structs = (
        struct(lit(name).alias("history"), *map(expr, agg_exprs))
        for name, agg_exprs in aggs_by_history.items()
    )
    return per_user.agg(array(*row_structs).alias("lines")).select(inline("lines"))


def leakage_audit(
    spark: SparkSession, source: Source, enforce: bool = False
) -> DataFrame:
    """Count the rows of each raw history that are point-in-time safe or would leak future data.

    With ``enforce``, any row at or after its cutoff raises ``LeakageError``. Use it for exports
    that should end before the underwriting decision.
    """
    exports = Exports(spark, source).checked()
    events_with_cutoff = load_cohort(exports).attach(
        _union_event_times(exports), "left"
    )
    # Only users with leakage need their own group; all other rows share one group per history.
    leaking_user = expr(
        f"if({EVENT_TIME_COL} >= {CUTOFF_COL}, {USER_COL}, NULL) AS leaking_user"
    )
    per_user = events_with_cutoff.groupBy("feed", leaking_user).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in TIMING_CONDITIONS.items()
        )
    )
    aggs_by_history = {
        history.name: [
            *(
                f"coalesce(sum({name}) FILTER (WHERE feed = {feed_index}), 0) AS {name}"
                for name in TIMING_CONDITIONS
            ),
            f"count(leaking_user) FILTER (WHERE feed = {feed_index}) AS leaking_users",
        ]
        for feed_index, history in enumerate(HISTORIES)
    }
    audit = _build_summary_report(per_user, aggs_by_history)
    if enforce:
        audit = materialize(audit)
        leaking_histories = [
            row.history for row in audit.filter("leaking_users > 0").collect()
        ]
        if leaking_histories:
            raise LeakageError(
                f"Rows at or after their cutoff in {', '.join(leaking_histories)}"
            )
    return audit


def history_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each history's pre-cutoff rows and the cohort users they cover."""
    exports = Exports(spark, source).checked()
    cohort = load_cohort(exports)
    prior_events = join_prior_events(
        _union_event_times(exports), cohort, EVENT_TIME_COL, CUTOFF_COL
    )
    count_exprs = {
        h.name: f"count_if(feed = {feed_index})"
        for feed_index, h in enumerate(HISTORIES)
    }
    count_exprs["any"] = "count(*)"
    per_user = prior_events.groupBy(USER_COL).agg(
        *(
            expr(f"{count_expr} AS {name}_rows")
            for name, count_expr in count_exprs.items()
        )
    )
    aggs_by_history = {
        name: [
            f"coalesce(sum({name}_rows), 0) AS prior_rows",
            f"count_if({name}_rows > 0) AS covered_users",
            f"{cohort.count}L AS cohort_users",
        ]
        for name in count_exprs
    }
    covered_share = try_divide("covered_users", "cohort_users")
    return _build_summary_report(per_user, aggs_by_history).withColumn(
        "covered_share", covered_share
    )


def approx_history_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count pre-cutoff rows and approximate distinct users per history, by month and overall.

    Only HyperLogLog sketches are shuffled, and the monthly sketches are merged for the total.
    """
    exports = Exports(spark, source).checked()
    prior_events = join_prior_events(
        _union_event_times(exports), load_cohort(exports), EVENT_TIME_COL, CUTOFF_COL
    )
    monthly_sketches = prior_events.groupBy(
        "feed", period_start(col(EVENT_TIME_COL), "month").alias("month")
    ).agg(
        count("*").alias("prior_rows"),
        hll_sketch_agg(USER_COL, SKETCH_BITS).alias("users"),
    )
    period_sketches = monthly_sketches.select(
        lit([history.name for history in HISTORIES])[col("feed")].alias("history"),
        explode(array(format_year_month(col("month")), lit("all"))).alias(
            "event_month"
        ),
        "prior_rows",
        "users",
    )
    return period_sketches.groupBy("history", "event_month").agg(
        F.sum("prior_rows").alias("prior_rows"),
        hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
    )


def _load_prior_transactions(
    spark: SparkSession, source: Source, *extra: str
) -> DataFrame:
    exports = Exports(spark, source)
    transactions = select_cash_flow_rows(exports.transactions, *extra)
    return TRANSACTIONS.prior(transactions, load_cohort(exports))


def _days_since_last_txn(condition: Column) -> Column:
    return age_days(F.max(when(condition, col("txn_date"))), F.max(CUTOFF_COL))


def same_day_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Report users with date-only transactions on the cutoff day and their cash flow without them.

    These rows are stored as midnight, so they count as pre-cutoff but may have occurred later.
    """
    is_suspect = col("txn_date") == col(CUTOFF_COL).cast("date").cast("timestamp_ntz")
    per_user = _load_prior_transactions(spark, source).groupBy(USER_COL)
    return per_user.agg(
        count_if(is_suspect).alias("suspect_rows"),
        count_if(~is_suspect).alias("safe_rows"),
        money_sum(col("amount")).alias("net_sum"),
        money_sum(when(~is_suspect, col("amount"))).alias("safe_net_sum"),
        _days_since_last_txn(~is_suspect).alias("safe_days_since_last"),
    ).filter("suspect_rows > 0")


def late_arrival_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each user's cash flow in the training data with the subset received before cutoff."""
    received_before_cutoff = col("received_at") < col(CUTOFF_COL)
    per_user = _load_prior_transactions(spark, source, "received_at").groupBy(USER_COL)
    return per_user.agg(
        count("*").alias("prior_rows"),
        count_if(received_before_cutoff).alias("known_rows"),
        money_sum(col("amount")).alias("net_sum"),
        money_sum(when(received_before_cutoff, col("amount"))).alias("known_net_sum"),
        _days_since_last_txn(lit(True)).alias("days_since_last"),
        _days_since_last_txn(received_before_cutoff).alias("known_days_since_last"),
    )


def repeated_transaction_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much duplicate transactions inflate each user's inflow and outflow.

    The features do not deduplicate transactions, so every re-sent copy is counted.
    """
    txns_with_id = _load_prior_transactions(spark, source, "id").filter(
        "id IS NOT NULL"
    )
    duplicate_counts = txns_with_id.groupBy("id", USER_COL, "txn_date", "amount").agg(
        expr("count(*) - 1 AS extra")
    )
    num_duplicates = col("extra")
    amount = col("amount")
    return (
        duplicate_counts.filter(num_duplicates > 0)
        .groupBy(USER_COL)
        .agg(
            F.sum(num_duplicates).alias("extra_rows"),
            money_sum(num_duplicates * inflow(amount)).alias("extra_inflow"),
            money_sum(num_duplicates * outflow(amount)).alias("extra_outflow"),
        )
    )
