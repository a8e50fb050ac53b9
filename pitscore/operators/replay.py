"""Walk-forward backtesting of top-K approval, using only the outcomes known in each period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from pitscore.operators.metrics import STEP_AGGREGATES
from pitscore.operators.rows import merge_aggregates
from pitscore.operators.running import (
    SLICE_COL,
    assign_range_slices,
    cumulative_window,
    aggregate_over_window,
)
from pitscore.operators.skew import LookupTable
from pitscore.operators.top import top_count_sql
from pitscore.runtime import materialize


def backtest_top_k_thresholds(
    decisions: DataFrame, group: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the threshold and its expected and realised precision per group, period and ``k_percent``.

    Each decision has a ``score`` and a ``period``. Decisions with an outcome also have a ``label``,
    which is treated as known in all periods later than ``known_after``.
    """
    counts = materialize(
        decisions.groupBy(group, "period", "known_after", "score").agg(
            count("*").alias("decisions"),
            count("label").alias("cases"),
            F.sum("label").alias("positives"),
        )
    )
    policy = struct("k_percent", "known_cases", "threshold", "expected_precision")
    join_key = struct(group, "period").alias("scope")
    policies = _compute_thresholds(counts, group, percents).groupBy(join_key)
    policy_lookup = LookupTable(
        policies.agg(collect_list(policy).alias("policies")), "scope"
    )
    approved_filter = "FILTER (WHERE score >= threshold)"
    return (
        policy_lookup.attach(counts.select("*", join_key))
        .select(*counts.columns, inline("policies"))
        .groupBy(
            group,
            "period",
            "k_percent",
            "known_cases",
            "threshold",
            "expected_precision",
        )
        .agg(
            F.sum("decisions").alias("decisions"),
            expr(f"coalesce(sum(decisions) {approved_filter}, 0) AS approved"),
            expr(f"coalesce(sum(cases) {approved_filter}, 0) AS approved_labelled"),
            expr(
                f"try_divide(sum(positives) {approved_filter}, sum(cases) {approved_filter})"
            ).alias("realised_precision"),
        )
    )


def _compute_thresholds(
    counts: DataFrame, group: str, percents: Sequence[int]
) -> DataFrame:
    """Find the score at each target rank among the cases whose outcome is known in each period.

    Scores are range-partitioned into slices once for all periods. Per-slice totals identify the
    slice that contains a target rank, and only that slice is ranked for that period.
    """
    labelled_counts = counts.dropna(subset="known_after").select(
        group, "known_after", "score", *STEP_AGGREGATES
    )
    sliced, _ = assign_range_slices(labelled_counts, [group], [desc("score")])

    def explode_known_periods(
        periods: DataFrame, df: DataFrame, *join_cols: str
    ) -> DataFrame:
        """Repeat each row for every period, matched on ``join_cols``, in which its outcome is known."""
        join_key = struct(*join_cols).alias("scope")
        period_lookup = LookupTable(
            periods.groupBy(join_key).agg(collect_set("period").alias("all")), "scope"
        )
        exploded = period_lookup.attach(df.select("*", join_key)).withColumn(
            "period", explode("all")
        )
        return exploded.filter("known_after < period")

    slice_keys = [group, "period", SLICE_COL]
    slice_totals = merge_aggregates(
        sliced, [group, "known_after", SLICE_COL], STEP_AGGREGATES
    )
    preceding_slices = cumulative_window([group, "period"], [SLICE_COL]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    target_slices = materialize(
        merge_aggregates(
            explode_known_periods(counts, slice_totals, group),
            slice_keys,
            STEP_AGGREGATES,
        )
        .withColumn(
            "rows_overall", F.sum("cases").over(Window.partitionBy(group, "period"))
        )
        .withColumns(aggregate_over_window(preceding_slices, STEP_AGGREGATES, "_above"))
        .fillna(0, ["cases_above", "positives_above"])
        .withColumn("k_percent", explode(lit(list(percents))))
        .withColumn("rank", expr(f"{top_count_sql('k_percent / 100')} - cases_above"))
        .filter("rank BETWEEN 1 AND cases")
        .drop(*STEP_AGGREGATES)
    )
    return (
        merge_aggregates(
            explode_known_periods(target_slices, sliced, group, SLICE_COL),
            [*slice_keys, "score"],
            STEP_AGGREGATES,
        )
        .withColumns(
            aggregate_over_window(
                cumulative_window(slice_keys, [desc("score")]),
                STEP_AGGREGATES,
                "_so_far",
            )
        )
        .join(target_slices, slice_keys)
        .filter("rank > cases_so_far - cases AND rank <= cases_so_far")
        .selectExpr(
            group,
            "period",
            "k_percent",
            "rows_overall AS known_cases",
            "score AS threshold",
            "(positives_above + positives_so_far) / (cases_above + cases_so_far)"
            " AS expected_precision",
        )
    )
