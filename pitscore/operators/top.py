"""Exact top-K selection and metrics per group, ranked by score descending, then key ascending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    format_string,
    lit,
    try_divide,
)

from pitscore.operators.running import SortOrder, with_rank

# The approval rates at which precision is reported: 10%, 15%, ..., 90%.
APPROVAL_PERCENTS = tuple(range(10, 95, 5))


def top_count_sql(fraction: str | float) -> str:
    """Return SQL for the number of rows in the top ``fraction`` of a ranked group.

    The product is computed in double precision and rounded down, so 70% of 90 rows is 62.
    """
    return f"floor(rows_overall * double({fraction}))"


def ranking_order(key: str) -> SortOrder:
    """Return the sort order for ranking: score descending, with ``key`` as the tiebreaker."""
    return [desc("score"), key]


def select_top_fraction(
    cases: DataFrame, group_cols: Sequence[str], key: str, fraction: float
) -> DataFrame:
    """Return the rows in the top ``fraction`` of their group, with their ``rank``."""
    return with_rank(cases, group_cols, ranking_order(key)).filter(
        f"rank <= {top_count_sql(fraction)}"
    )


def aggregate_top_k(
    cases: DataFrame,
    group_cols: Sequence[str],
    key: str,
    sum_cols: Sequence[str],
    percents: Sequence[int] = APPROVAL_PERCENTS,
) -> DataFrame:
    """Count the ``top_cases`` and sum their ``sum_cols`` per group and ``k_percent``.

    The cases are ranked once, and each percentage takes the running totals at its last row. A
    percentage that selects no cases uses the first row as a placeholder, so it is still reported.
    """
    boundary_ranks = [
        f"greatest({top_count_sql(percent / 100)}, 1)" for percent in percents
    ]
    projected = cases.select(*group_cols, key, "score", *sum_cols)
    boundary_rows = (
        with_rank(projected, group_cols, ranking_order(key), sum_cols, boundary_ranks)
        .withColumn("k_percent", explode(lit(list(percents))))
        .withColumn("top_cases", expr(top_count_sql("k_percent / 100")))
        .filter("rank = greatest(top_cases, 1)")
    )
    sum_exprs = (
        f"if(top_cases > 0, coalesce({name}_so_far, 0), 0) AS {name}"
        for name in sum_cols
    )
    return boundary_rows.selectExpr(*group_cols, "k_percent", "top_cases", *sum_exprs)


def top_precision(
    cases: DataFrame,
    group_cols: Sequence[str],
    key: str,
    percents: Sequence[int] = APPROVAL_PERCENTS,
) -> DataFrame:
    """Compute precision at each top percentage, or null if that percentage selects no cases."""
    return aggregate_top_k(cases, group_cols, key, ["label"], percents).select(
        *group_cols,
        "k_percent",
        format_string("Precision @ Top %d%%", "k_percent").alias("caption"),
        "top_cases",
        col("label").alias("top_positives"),
        try_divide("label", "top_cases").alias("top_precision"),
    )
