"""Jobs that evaluate production models using their logged scores.

A case is one model's valid score for a labelled advance. The positive class is a repaid
advance, so a high score means low risk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, greatest, when

from pitscore.functions.money import amount_as_number
from pitscore.functions.times import format_year_month, period_start
from pitscore.lending.cohort import (
    ADVANCE_COL,
    REPAID_COL,
    USER_COL,
    deduplicate_advances,
    label,
    load_cohort,
)
from pitscore.lending.histories import TRANSACTIONS
from pitscore.lending.scores import (
    MODEL_COL,
    compare_models_pairwise,
    load_labelled_scores,
    join_scores_with_outcomes,
    get_valid_scores,
)
from pitscore.operators import (
    calibration,
    distributions,
    estimates,
    metrics,
    replay,
    top,
)
from pitscore.operators.skew import LookupTable
from pitscore.operators.top import APPROVAL_PERCENTS
from pitscore.runtime import materialize
from pitscore.sources.exports import Exports, Source

TARGET_PRECISION_PERCENTS = (80, 85, 90, 95)
# Minimum number of prior transactions for a full-file user; users with fewer are thin-file.
THIN_FILE_THRESHOLD = 10
# Length of the drift baseline in calendar months, starting from the month of a model's first score.
BASELINE_MONTHS = 3


def _load_scored_cases(spark: SparkSession, source: Source, *extra: str) -> DataFrame:
    return load_labelled_scores(Exports(spark, source), *extra)


def average_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's exact step-wise area under the precision-recall curve."""
    score_metrics = metrics.compute_score_metrics(
        _load_scored_cases(spark, source), [MODEL_COL]
    )
    return score_metrics.select(MODEL_COL, "cases", "positives", "average_precision")


def approx_average_precision(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's average precision to within 0.005, usually in a single pass."""
    return estimates.binned_average_precision(
        _load_scored_cases(spark, source), MODEL_COL
    )


def average_precision_interval(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's average precision.

    Use it to distinguish real improvements from sampling noise.
    """
    return estimates.bootstrap_average_precision(
        _load_scored_cases(spark, source), MODEL_COL
    )


def precision_recall_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's precision and recall at every distinct score threshold."""
    return metrics.precision_recall_points(
        _load_scored_cases(spark, source), [MODEL_COL]
    )


def class_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus averages and accuracy."""
    return metrics.compute_classification_report(
        _load_scored_cases(spark, source), [MODEL_COL]
    )


def roc_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's ROC AUC and KS statistic, which are independent of the repayment rate."""
    return metrics.compute_auc_and_ks(_load_scored_cases(spark, source), [MODEL_COL])


def threshold_for_precision(
    spark: SparkSession,
    source: Source,
    target_percents: Sequence[int] = TARGET_PRECISION_PERCENTS,
) -> DataFrame:
    """Find the threshold that approves the most advances while meeting each target repayment rate."""
    return metrics.find_precision_thresholds(
        _load_scored_cases(spark, source), [MODEL_COL], target_percents
    )


def top_fraction(
    spark: SparkSession, source: Source, fraction: float = 0.7
) -> DataFrame:
    """Return the highest-scoring ``fraction`` of each model's cases, with their exact ranks."""
    return top.select_top_fraction(
        _load_scored_cases(spark, source), [MODEL_COL], ADVANCE_COL, fraction
    ).selectExpr(MODEL_COL, ADVANCE_COL, "score", "rank AS score_rank", "label")


def precision_at_k(
    spark: SparkSession, source: Source, percents: Sequence[int] = APPROVAL_PERCENTS
) -> DataFrame:
    """Compute the repayment rate of each model's top K% of cases (default 10%, 15%, ..., 90%)."""
    return top.top_precision(
        _load_scored_cases(spark, source), [MODEL_COL], ADVANCE_COL, percents
    )


def approx_approval_thresholds(
    spark: SparkSession, source: Source, percents: Sequence[int] = APPROVAL_PERCENTS
) -> DataFrame:
    """Estimate each model's score threshold per approval rate and report the resulting outcomes."""
    return estimates.approval_thresholds(
        _load_scored_cases(spark, source), MODEL_COL, percents
    )


def approval_exposure(
    spark: SparkSession, source: Source, percents: Sequence[int] = APPROVAL_PERCENTS
) -> DataFrame:
    """Sum the amount each model would lend at each approval rate, and the amount left unpaid."""
    exports = Exports(spark, source)
    amounts = deduplicate_advances(
        exports.advances, [amount_as_number(exports.advances, "amount").alias("lent")]
    )
    cases_with_amounts = (
        load_labelled_scores(exports)
        .join(amounts, ADVANCE_COL, "left")
        .selectExpr(
            "*", "if(label = 0, lent, NULL) AS unpaid", "int(lent IS NULL) AS unpriced"
        )
    )
    return top.aggregate_top_k(
        cases_with_amounts,
        [MODEL_COL],
        ADVANCE_COL,
        ["lent", "unpaid", "unpriced"],
        percents,
    )


def approval_policy_replay(
    spark: SparkSession, source: Source, percents: Sequence[int] = APPROVAL_PERCENTS
) -> DataFrame:
    """Backtest monthly top-K thresholds chosen from the labels known before each month.

    Precision at K picks its threshold with hindsight. This job compares the repayment rate
    expected at the start of each month with the actual rate of that month's approvals.
    """
    exports = Exports(spark, source).checked("scores", "dated_labels")
    dated_scores = exports.scores.dropna(subset="scored_at")
    known_at = when(
        col("labelled_at").isNotNull(), greatest("scored_at", "labelled_at")
    )
    decisions = join_scores_with_outcomes(
        dated_scores, exports.dated_labels, ["scored_at"], "left"
    ).select(
        MODEL_COL,
        "score",
        col(REPAID_COL).cast("int").alias("label"),
        period_start(col("scored_at"), "month").alias("period"),
        period_start(known_at, "month").alias("known_after"),
    )
    backtest = replay.backtest_top_k_thresholds(decisions, MODEL_COL, percents)
    month = format_year_month(col("period"))
    return backtest.withColumn("period", month).withColumnRenamed(
        "period", "score_month"
    )


def monthly_score_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's metrics by scoring month to monitor performance degradation."""
    month = period_start(col("scored_at"), "month")
    cases = _load_scored_cases(spark, source, "scored_at").withColumn("month", month)
    return metrics.compute_score_metrics(cases, [MODEL_COL, "month"]).select(
        MODEL_COL,
        format_year_month(col("month")).alias("score_month"),
        "cases",
        col("positive_share").alias("repaid_share"),
        "mean_score",
        "average_precision",
        "accuracy",
    )


def score_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's monthly population stability index (PSI) against its first three months.

    PSI needs no labels, so it gives a warning a month or more before the performance metrics can.
    """
    dated_scores = get_valid_scores(
        Exports(spark, source).scores.dropna(subset="scored_at")
    )
    month = period_start(col("scored_at"), "month").alias("month")
    scores = materialize(
        dated_scores.select(MODEL_COL, month, col("score").alias("value"))
    )
    baseline_end = add_months(F.min("month"), BASELINE_MONTHS).alias("settled")
    baselines = LookupTable(scores.groupBy(MODEL_COL).agg(baseline_end), MODEL_COL)
    psi_input = baselines.attach(scores).selectExpr(
        MODEL_COL, "if(month >= settled, month, NULL) AS month", "value"
    )
    return distributions.compute_psi(psi_input, MODEL_COL, "month").select(
        MODEL_COL,
        format_year_month(col("month")).alias("score_month"),
        col("rows").alias("scores"),
        "stability_index",
    )


def thin_file_score_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's metrics on first advances of no-file, thin-file and full-file users."""
    exports = Exports(spark, source)
    cohort = load_cohort(exports)
    txn_times = exports.transactions.select(USER_COL, TRANSACTIONS.time)
    txn_counts = (
        TRANSACTIONS.prior(txn_times, cohort)
        .groupBy(USER_COL)
        .agg(count("*").alias("prior_rows"))
    )
    segment = (
        when(col("prior_rows").isNull(), "none")
        .when(col("prior_rows") < THIN_FILE_THRESHOLD, "thin")
        .otherwise("full")
    )
    segments = cohort.rows.join(txn_counts.hint("merge"), USER_COL, "left").select(
        ADVANCE_COL, label(), segment.alias("segment")
    )
    cases = get_valid_scores(exports.scores).join(segments, ADVANCE_COL)
    return metrics.compute_score_metrics(cases, [MODEL_COL, "segment"]).selectExpr(
        MODEL_COL,
        "segment",
        "cases",
        "positive_share AS repaid_share",
        "mean_score",
        "average_precision",
    )


def model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare model pairs on their shared advances by ranking quality and swap-set outcomes."""
    return compare_models_pairwise(_load_scored_cases(spark, source))


def score_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and actual repayment rates in ten score bins per model."""
    bins = calibration.compute_calibration_bins(
        _load_scored_cases(spark, source), [MODEL_COL]
    )
    return bins.withColumnRenamed("positive_share", "repaid_share")


def monotone_score_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Fit an isotonic regression from score to repayment probability for each model."""
    return calibration.fit_isotonic(_load_scored_cases(spark, source), [MODEL_COL])
