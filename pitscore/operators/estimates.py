"""Approximate metrics with bounded error that avoid a full sort, and bootstrap confidence intervals.

The input is ``cases`` with a ``score`` from 0 to 1 and a 0/1 ``label``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, floor, lit

from pitscore.operators.metrics import STEP_AGGREGATES, mean_over_positives, score_curve
from pitscore.operators.running import cumulative_window, aggregate_over_window
from pitscore.operators.skew import LookupTable
from pitscore.operators.top import APPROVAL_PERCENTS
from pitscore.runtime import materialize_with_metrics

# Scores are binned by log-odds to preserve resolution near 0 and 1. With the margin that keeps
# the odds finite, a group has at most 170,000 bins.
BINS_PER_LOG_ODDS = 4096
ODDS_MARGIN = 1e-9
# Curve resolution for resampling: cells per unit of log-odds of each class's cumulative fraction.
CELLS_PER_LOG_ODDS = 8


def approval_thresholds(
    cases: DataFrame,
    group: str,
    percents: Sequence[int] = APPROVAL_PERCENTS,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return a score threshold per percentage, with its approved count and precision.

    The threshold's relative rank is within ``tolerance`` of the requested percentage.
    """

    def select_thresholds(curve: DataFrame) -> DataFrame:
        target_rank = "k_percent * cases_overall / 100"
        threshold_rows = curve.withColumn(
            "k_percent", explode(lit(list(percents)))
        ).where(
            f"cases_so_far - cases < {target_rank} AND {target_rank} <= cases_so_far"
        )
        return threshold_rows.selectExpr(
            group,
            "k_percent",
            "cases_overall AS cases",
            "score AS threshold",
            "cases_so_far AS approved",
            "positives_so_far / cases_so_far AS approved_precision",
            f"tied OR cases_so_far - 1 <= {target_rank} + {tolerance} * cases_overall AS sure",
        )

    return _summarise_binned_curve(cases, group, select_thresholds)


def binned_average_precision(
    cases: DataFrame, group: str, tolerance: float = 0.005
) -> DataFrame:
    """Return an ``estimate`` of average precision with an absolute error of at most ``tolerance``.

    The estimate is the midpoint of two bounds, which rank each bin's positives all before or all
    after its negatives.
    """

    def estimate_average_precision(curve: DataFrame) -> DataFrame:
        negatives = "if(tied, 0, cases - positives)"
        other_positives = "if(tied, 0, positives - 1)"
        max_precision = expr(
            f"try_divide(positives_so_far, cases_so_far - {negatives})"
        )
        min_precision = expr(
            f"(positives_so_far - {other_positives}) / (cases_so_far - {other_positives})"
        )
        upper_bound = mean_over_positives(max_precision)
        lower_bound = mean_over_positives(min_precision)
        return curve.groupBy(group).agg(
            F.sum("cases").alias("cases"),
            F.sum("positives").alias("positives"),
            ((upper_bound + lower_bound) / 2).alias("estimate"),
            ((upper_bound - lower_bound) / 2 < tolerance).alias("sure"),
        )

    return _summarise_binned_curve(cases, group, estimate_average_precision)


def _summarise_binned_curve(
    cases: DataFrame, group: str, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Summarise a binned score curve, which takes one pass and shuffles only per-bin counts.

    Each bin is represented by its minimum ``score`` and is ``tied`` if all its scores are equal.
    ``summarise`` must return a ``sure`` column indicating whether the result is within tolerance.
    Groups whose scores are too tightly clustered for that fall back to the exact curve.
    """
    log_odds = expr(f"ln((score + {ODDS_MARGIN}) / (1 - score + {ODDS_MARGIN}))")
    bins = cases.groupBy(group, floor(log_odds * BINS_PER_LOG_ODDS).alias("bin")).agg(
        F.min("score").alias("score"),
        (F.min("score") == F.max("score")).alias("tied"),
        F.count("*").alias("cases"),
        F.sum("label").alias("positives"),
    )
    curve = bins.withColumns(
        aggregate_over_window(
            cumulative_window([group], [desc("score")]), STEP_AGGREGATES, "_so_far"
        )
        | aggregate_over_window(Window.partitionBy(group), STEP_AGGREGATES, "_overall")
    )
    summary, metrics = materialize_with_metrics(
        summarise(curve), unsure=expr("any(NOT sure)")
    )
    if metrics["unsure"]:
        fallback_groups = LookupTable(
            summary.where("NOT sure").select(group).distinct(), group
        )
        exact_curve = score_curve(
            fallback_groups.attach(cases.select(group, "score", "label")), [group]
        )
        summary = summary.join(fallback_groups.rows, group, "left_anti").unionByName(
            summarise(exact_curve.withColumn("tied", lit(True)))
        )
    return summary.drop("sure")


def bootstrap_average_precision(
    cases: DataFrame,
    group: str,
    confidence_level: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Return exact average precision with a percentile bootstrap interval (``ap_low``, ``ap_high``).

    Sampling cases with replacement only changes how many fall into each segment of the curve.
    Spark therefore compresses the exact curve to a few hundred segments, and their counts are
    resampled instead of the cases, so the resampling cost is independent of the data size.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(segments: pd.DataFrame) -> pd.DataFrame:
        def compute_ap(counts: np.ndarray) -> np.ndarray:
            positives, negatives = np.split(counts, 2, axis=-1)
            true_positives = positives.cumsum(axis=-1)
            precision = true_positives / np.maximum(
                true_positives + negatives.cumsum(axis=-1), 1
            )
            return (positives * precision).sum(axis=-1) / np.maximum(
                true_positives[..., -1], 1
            )

        segments = segments.sort_values("stretch")
        observed = np.concatenate([segments["positives"], segments["negatives"]])
        num_cases = observed.sum()
        resampled = np.random.default_rng(seed).multinomial(
            num_cases, observed / num_cases, num_resamples
        )
        exact_ap = float(segments["gain"].sum()) / max(segments["positives"].sum(), 1)
        low, high = np.clip(
            np.quantile(compute_ap(resampled), quantiles)
            + exact_ap
            - compute_ap(observed),
            0,
            1,
        )
        metrics = {
            "cases": num_cases,
            "average_precision": exact_ap,
            "ap_low": low,
            "ap_high": high,
        }
        return segments[[group]].head(1).assign(**metrics)

    schema = cases.select(group).schema.toDDL()
    schema += ", cases bigint, average_precision double, ap_low double, ap_high double"
    return (
        _compress_curve(cases, group)
        .groupBy(group)
        .applyInPandas(compute_interval, schema)
    )


def _compress_curve(cases: DataFrame, group: str) -> DataFrame:
    """Merge adjacent curve steps into segments while both classes stay in the same log-odds cell.

    Cells are narrowest at both tails of a class, where individual cases affect the metric most.
    Their number grows logarithmically with the case count: under 2,000 for a trillion cases.
    """

    def cell_index_sql(step_count: str, cumulative_count: str, total_count: str) -> str:
        return " + ".join(
            f"floor({CELLS_PER_LOG_ODDS} * ln(({count} + 0.5D) / ({total_count} - ({count}) + 0.5D)))"
            for count in (f"{cumulative_count} - ({step_count})", cumulative_count)
        )

    positive_cells = cell_index_sql(
        "positives", "positives_so_far", "positives_overall"
    )
    negative_cells = cell_index_sql(
        "cases - positives",
        "cases_so_far - positives_so_far",
        "cases_overall - positives_overall",
    )
    segment_id = expr(f"{positive_cells} + {negative_cells}").alias("stretch")
    weighted_precision = expr("positives * (positives_so_far / cases_so_far)").cast(
        "decimal(38, 20)"
    )
    return (
        score_curve(cases, [group])
        .groupBy(group, segment_id)
        .agg(
            F.sum("positives").alias("positives"),
            expr("sum(cases - positives) AS negatives"),
            F.sum(weighted_precision).alias("gain"),
        )
    )
