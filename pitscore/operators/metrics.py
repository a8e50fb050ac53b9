"""Exact binary classification metrics, computed for any number of groups at once.

Each metric takes ``cases``, with a ``score`` and a 0/1 ``label`` in every row, and the columns to
group by, such as the model name. Cases with equal scores are aggregated into one curve step before
sorting, so frequent ties reduce the work instead of causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pitscore.operators.running import with_running_totals

STEP_AGGREGATES = {"cases": F.sum, "positives": F.sum}
# A case is predicted positive if its score is strictly above this.
DECISION_THRESHOLD = 0.5


def predicted_class() -> Column:
    """Return 1 if ``score`` is above the decision threshold, otherwise 0."""
    return (col("score") > DECISION_THRESHOLD).cast("int")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_by_score(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``cases`` and ``positives`` per group and distinct score."""
    return cases.groupBy(*group_cols, "score").agg(
        count("*").alias("cases"), F.sum("label").alias("positives")
    )


def score_curve(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return per-score counts with ``_so_far`` totals by descending score and ``_overall`` totals."""
    return with_running_totals(
        count_by_score(cases, group_cols), group_cols, [desc("score")], STEP_AGGREGATES
    )


def mean_over_positives(precision: Column) -> Column:
    """Aggregate curve steps into the mean ``precision`` over positives, or 0 if there are none.

    Summing decimals makes the result bit-for-bit independent of partitioning, so identical
    rankings compare as equal.
    """
    total = F.sum((col("positives") * precision).cast("decimal(38, 20)"))
    return safe_divide(total.cast("double"), F.sum("positives"))


def average_precision_agg() -> Column:
    """Return the aggregate expression for the step-wise average precision of a score curve."""
    return mean_over_positives(expr("positives_so_far / cases_so_far"))


def compute_score_metrics(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, ``positive_share``, ``mean_score``, average precision and accuracy per group."""
    correct_count = when(predicted_class() == 1, col("positives")).otherwise(
        expr("cases - positives")
    )
    return (
        score_curve(cases, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("positives").alias("positives"),
            expr("sum(positives) / sum(cases) AS positive_share"),
            expr("sum(score * cases) / sum(cases) AS mean_score"),
            average_precision_agg().alias("average_precision"),
            (F.sum(correct_count) / F.sum("cases")).alias("accuracy"),
        )
    )


def precision_recall_points(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive approval threshold."""
    return score_curve(cases, group_cols).select(
        *group_cols,
        col("score").alias("threshold"),
        col("cases_so_far").alias("approved"),
        col("positives_so_far").alias("approved_positives"),
        safe_divide("positives_so_far", "cases_so_far").alias("curve_precision"),
        safe_divide("positives_so_far", "positives_overall").alias("curve_recall"),
    )


def find_precision_thresholds(
    cases: DataFrame, group_cols: Sequence[str], target_percents: Sequence[int]
) -> DataFrame:
    """Find the lowest threshold that meets each target precision, or null if none does."""
    points = precision_recall_points(cases, group_cols).withColumn(
        "target_percent", explode(lit(list(target_percents)))
    )
    target_filter = (
        "FILTER (WHERE 100 * approved_positives >= target_percent * approved)"
    )
    return points.groupBy(*group_cols, "target_percent").agg(
        expr(f"min(threshold) {target_filter} AS threshold"),
        expr(f"coalesce(max(approved) {target_filter}, 0) AS approved"),
        expr(
            f"coalesce(max(approved_positives) {target_filter}, 0) AS approved_positives"
        ),
    )


def compute_auc_and_ks(cases: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and the Kolmogorov-Smirnov statistic; null unless both classes are present."""
    total_negatives = "cases_overall - positives_overall"
    rates = score_curve(cases, group_cols).selectExpr(
        *group_cols,
        "positives",
        "cases - positives AS negatives",
        "try_divide(positives_so_far, positives_overall) AS hit_rate",
        f"try_divide(cases_so_far - positives_so_far, {total_negatives}) AS false_rate",
        f"try_divide(cases - positives, {total_negatives}) AS tied_rate",
    )
    return rates.groupBy(*group_cols).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        expr(
            "try_divide(sum(positives * (1 - false_rate + tied_rate / 2)), sum(positives))"
        ).alias("roc_area"),
        expr("max(abs(hit_rate - false_rate))").alias("largest_gap"),
    )


def compute_classification_report(
    cases: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro/weighted averages, and accuracy."""
    predictions = cases.withColumn("prediction", predicted_class())
    counts = predictions.groupBy(*group_cols).agg(
        count("*").alias("cases"),
        *(
            expr(f"count_if(label = {c} AND prediction = {c}) AS correct_{c}")
            for c in (0, 1)
        ),
        *(expr(f"count_if(prediction = {c}) AS predicted_{c}") for c in (0, 1)),
        *(expr(f"count_if(label = {c}) AS support_{c}") for c in (0, 1)),
    )
    negative_metrics, positive_metrics = (
        {
            "class_precision": safe_divide(f"correct_{c}", f"predicted_{c}"),
            "class_recall": safe_divide(f"correct_{c}", f"support_{c}"),
            "f1": safe_divide(
                expr(f"2 * correct_{c}"), expr(f"predicted_{c} + support_{c}")
            ),
        }
        for c in (0, 1)
    )
    macro_avg = {
        name: (negative_metrics[name] + positive_metrics[name]) / 2
        for name in positive_metrics
    }
    weighted_avg = {
        name: (
            negative_metrics[name] * col("support_0")
            + positive_metrics[name] * col("support_1")
        )
        / col("cases")
        for name in positive_metrics
    }

    def build_report_row(
        name: str, metrics: dict[str, Column], support_col: str
    ) -> Column:
        metric_cols = (value.alias(metric) for metric, value in metrics.items())
        return struct(
            lit(name).alias("class_name"),
            *metric_cols,
            col(support_col).alias("support"),
        )

    report_rows = array(
        build_report_row("0", negative_metrics, "support_0"),
        build_report_row("1", positive_metrics, "support_1"),
        build_report_row("macro", macro_avg, "cases"),
        build_report_row("weighted", weighted_avg, "cases"),
    )
    accuracy = expr("(correct_0 + correct_1) / cases AS accuracy")
    return counts.select(*group_cols, inline(report_rows), accuracy)
