"""Probability calibration metrics and distributed isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, floor, least, lit

from pitscore.operators.metrics import count_by_score
from pitscore.operators.rows import union_by_name
from pitscore.operators.running import SLICE_COL, assign_range_slices

# Number of adjacent runs of pooled blocks that one task merges in each round.
POOLING_FAN_IN = 32


def compute_calibration_bins(
    df: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, positive rate and Brier score in equal-width bins over [0, 1]."""
    bin_index = least(floor(col("score") * num_bins), lit(num_bins - 1)).cast("int")
    return df.groupBy(*group_cols, bin_index.alias("band")).agg(
        count("*").alias("cases"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_share"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


def fit_isotonic(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an exact isotonic regression and return the ``calibrated`` value of each distinct score.

    Adjacent scores are pooled into blocks until the positive rate is strictly increasing. Pooling
    order does not matter, so each range slice is pooled independently and only the few remaining
    blocks are merged across slices. Their rates are distinct fractions, so a pooled run of n cases
    has at most about n ** (2 / 3) blocks, and typically n ** (1 / 3).
    """
    counts_df, num_slices = assign_range_slices(
        count_by_score(df, group_cols), group_cols, ["score"]
    )
    blocks_df = counts_df.withColumns(
        {"first_slice": col(SLICE_COL), "last_slice": col(SLICE_COL)}
    )
    blocks_df = _pool_adjacent_violators(
        blocks_df.drop(SLICE_COL), group_cols, slices_per_task=1
    )
    slices_per_task = 1
    while slices_per_task < num_slices:
        slices_per_task *= POOLING_FAN_IN
        blocks_df = _pool_adjacent_violators(blocks_df, group_cols, slices_per_task)

    block_starts_df = blocks_df.selectExpr(
        *group_cols,
        "score",
        "positives / cases AS calibrated",
        f"explode(sequence(first_slice, last_slice)) AS {SLICE_COL}",
    )
    score_window = Window.partitionBy(*group_cols, SLICE_COL).orderBy("score")
    fitted_df = union_by_name([counts_df, block_starts_df]).withColumn(
        "calibrated", F.max("calibrated").over(score_window)
    )
    return fitted_df.where("cases IS NOT NULL").select(
        *group_cols, "score", "cases", "calibrated"
    )


def _pool_adjacent_violators(
    blocks_df: DataFrame, group_cols: Sequence[str], slices_per_task: int
) -> DataFrame:
    """Run the pool adjacent violators algorithm (PAVA). Blocks are keyed by their lowest ``score``."""

    def pool_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("score", ignore_index=True)
        cum_cases, cum_positives = (
            np.append(0, pdf[name].cumsum()) for name in ("cases", "positives")
        )
        # Each pass removes every block edge where the positive rate does not increase.
        edges = np.arange(len(cum_cases))
        prev_num_edges = 0
        while len(edges) != prev_num_edges:
            positive_rates = np.diff(cum_positives[edges]) / np.diff(cum_cases[edges])
            edges, prev_num_edges = edges[
                np.r_[True, np.diff(positive_rates) > 0, True]
            ], len(edges)
        return pdf.iloc[edges[:-1]].assign(
            cases=np.diff(cum_cases[edges]),
            positives=np.diff(cum_positives[edges]),
            last_slice=pdf["last_slice"].to_numpy()[edges[1:] - 1],
        )

    tasks_df = blocks_df.withColumn("task", expr(f"first_slice div {slices_per_task}"))
    return tasks_df.groupBy(*group_cols, "task").applyInPandas(
        pool_blocks, tasks_df.schema
    )
