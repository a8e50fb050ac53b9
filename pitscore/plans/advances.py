"""Jobs that analyze advances and their repayment outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    trim,
    when,
)

from pitscore.functions.money import amount_as_number
from pitscore.functions.times import (
    age_days,
    elapsed_days,
    parse_timestamp,
    period_start,
)
from pitscore.lending.cohort import (
    ADVANCE_COL,
    CUTOFF_COL,
    REPAID_COL,
    USER_COL,
    get_underwritten_advances,
    deduplicate_advances,
    deduplicate_labels,
    get_earliest_per_user,
    get_first_labelled_advances,
)
from pitscore.operators.point_in_time import aggregate_before_cutoffs
from pitscore.operators.rows import fail_where, union_by_name
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports, Source


def first_advance_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's first labelled advance, which defines their label and cutoff time."""
    exports = Exports(spark, source)
    cohort = get_first_labelled_advances(exports.advances, exports.labels, ["amount"])
    return cohort.select(USER_COL, ADVANCE_COL, CUTOFF_COL, "amount", REPAID_COL)


def labelled_advances(spark: SparkSession, source: Source) -> DataFrame:
    """Join each label to its advance, with a ``status`` explaining cohort inclusion or exclusion."""
    exports = Exports(spark, source)
    advances = deduplicate_advances(
        exports.advances, [USER_COL, CUTOFF_COL]
    ).withColumn("_found", lit(True))
    joined = materialize(
        deduplicate_labels(exports.labels).join(advances, ADVANCE_COL, "left")
    )
    first_advances = get_earliest_per_user(
        joined.select(USER_COL, CUTOFF_COL, ADVANCE_COL).dropna()
    )
    status = (
        when(col("_found").isNull(), "no_advance")
        .when(col(USER_COL).isNull(), "no_user")
        .when(col(CUTOFF_COL).isNull(), "no_cutoff")
        .when(col("_first"), "first")
        .otherwise("later")
    )
    flagged = joined.join(
        first_advances.select(ADVANCE_COL, lit(True).alias("_first")),
        ADVANCE_COL,
        "left",
    )
    return flagged.select(
        ADVANCE_COL, REPAID_COL, USER_COL, CUTOFF_COL, status.alias("status")
    )


def clean_advance_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each advance's raw amount text and its numeric value, or null if unparseable."""
    advances = deduplicate_advances(Exports(spark, source).advances, ["amount"])
    return advances.select(
        col(ADVANCE_COL).alias("request_id"),
        col("amount").cast("string").alias("amount_text"),
        amount_as_number(advances, "amount").alias("amount"),
    )


def parse_disbursement_times(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return each advance's disbursement time, parse status and days from underwriting to payout.

    With ``strict``, a malformed timestamp fails the query instead of being reported in ``status``.
    """
    trimmed = trim(col("disbursed_at").cast("string")).alias("text")
    advances = deduplicate_advances(
        Exports(spark, source).advances, [CUTOFF_COL, trimmed]
    )
    status = (
        when(col("disbursed_at").isNotNull(), "ok")
        .when(col("text") != "", "malformed")
        .otherwise("missing")
    )
    parsed = advances.withColumn("disbursed_at", parse_timestamp(col("text")))
    if strict:
        message = format_string(
            "Malformed payout time of advance %s: %s", ADVANCE_COL, "text"
        )
        parsed = fail_where(parsed, status == "malformed", message)
    return parsed.select(
        col(ADVANCE_COL).alias("request_id"),
        status.alias("status"),
        "disbursed_at",
        elapsed_days(col(CUTOFF_COL), col("disbursed_at")).alias("wait_days"),
    )


def repayment_by_vintage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the repayment rate and lent and unpaid amounts of first advances by month.

    The repayment rate is the baseline that a model must beat.
    """
    exports = Exports(spark, source)
    amount = amount_as_number(exports.advances, "amount").alias("amount")
    cohort = get_first_labelled_advances(exports.advances, exports.labels, [amount])
    return cohort.groupBy(period_start(col(CUTOFF_COL), "month").alias("vintage")).agg(
        count("*").alias("users"),
        count_if(REPAID_COL).alias("repaid"),
        expr(f"count_if({REPAID_COL}) / count(*) AS repaid_share"),
        expr("coalesce(sum(amount), 0) AS lent"),
        expr(f"coalesce(sum(amount) FILTER (WHERE NOT {REPAID_COL}), 0) AS unpaid"),
    )


def prior_repayment_history(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the borrower's prior advances and known outcomes as of each advance's cutoff."""
    advances = _advances_with_outcomes(Exports(spark, source))
    decision_events = advances.selectExpr(
        USER_COL,
        f"{CUTOFF_COL} AS known_at",
        "1L AS earlier_advances",
        f"{CUTOFF_COL} AS last_advance_at",
    )
    # An outcome is available only after both its underwriting time and its label time.
    outcome_events = advances.filter("labelled_at IS NOT NULL").selectExpr(
        USER_COL,
        f"greatest({CUTOFF_COL}, labelled_at) AS known_at",
        "1L AS known_outcomes",
        f"bigint({REPAID_COL}) AS repaid_outcomes",
    )
    count_cols = ["earlier_advances", "known_outcomes", "repaid_outcomes"]
    history = aggregate_before_cutoffs(
        advances.select(ADVANCE_COL, USER_COL, CUTOFF_COL),
        union_by_name([decision_events, outcome_events]),
        {**dict.fromkeys(count_cols, F.sum), "last_advance_at": F.max},
        key=USER_COL,
        probe_id=ADVANCE_COL,
        cutoff=CUTOFF_COL,
        time="known_at",
    )
    return history.fillna(0, count_cols).select(
        ADVANCE_COL,
        USER_COL,
        "earlier_advances",
        age_days(col("last_advance_at"), col(CUTOFF_COL)).alias(
            "days_since_last_advance"
        ),
        "known_outcomes",
        "repaid_outcomes",
    )


def outcome_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report label coverage and label delay by underwriting month.

    ``repeat_borrowers`` counts the cohort users whose actual first advance is unlabelled. The model
    treats them as new borrowers although they have borrowed before.
    """
    advances = _advances_with_outcomes(Exports(spark, source))
    label_delay = elapsed_days(col(CUTOFF_COL), col("labelled_at"))
    label_stats = advances.groupBy(
        period_start(col(CUTOFF_COL), "month").alias("vintage")
    ).agg(
        count("*").alias("advances"),
        count(REPAID_COL).alias("labelled"),
        avg(label_delay).alias("mean_delay_days"),
        F.max(label_delay).alias("longest_delay_days"),
    )
    first_advance_times = advances.groupBy(USER_COL).agg(
        F.min(CUTOFF_COL).alias("first_advance_at"),
        expr(f"min({CUTOFF_COL}) FILTER (WHERE {REPAID_COL} IS NOT NULL) AS cutoff"),
    )
    cohort_counts = first_advance_times.groupBy(
        period_start(col("cutoff"), "month").alias("vintage")
    ).agg(
        count("*").alias("cohort_users"),
        expr("count_if(first_advance_at < cutoff) AS repeat_borrowers"),
    )
    return label_stats.join(cohort_counts, "vintage", "left").fillna(
        0, cohort_counts.columns[1:]
    )


def _advances_with_outcomes(exports: Exports) -> DataFrame:
    """Left join underwritten advances to their labels and label timestamps."""
    labels = deduplicate_labels(exports.dated_labels)
    return materialize(
        get_underwritten_advances(exports.advances).join(labels, ADVANCE_COL, "left")
    )
