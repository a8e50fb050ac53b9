"""Exact running totals and ranks within groups of any size.

A plain window sorts a whole group in one task. These operators instead range-partition the rows
into slices of similar size along the sort order. Each slice is aggregated independently, starting
from an offset row that holds the totals of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc_nulls_last,
    expr,
    first,
    lit,
    spark_partition_id,
)

from pitscore.operators.rows import Aggregates, merge_aggregates, union_by_name
from pitscore.runtime import materialize_with_metrics

SLICE_COL = "_slice"
SortOrder = Sequence[Column | str]


def cumulative_window(group_cols: SortOrder, order_by: SortOrder) -> WindowSpec:
    """Return a window from the group's first row through the current row."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def aggregate_over_window(
    window: WindowSpec, aggregates: Aggregates, suffix: str = ""
) -> dict[str, Column]:
    """Return each aggregate applied over ``window``, keyed by its column name plus ``suffix``."""
    return {
        name + suffix: agg_fn(name).over(window) for name, agg_fn in aggregates.items()
    }


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> tuple[DataFrame, int]:
    """Range-partition ``df`` and return it with a slice ID column, along with the slice count.

    Within a group, slice IDs increase with the sort order. The result is materialized because
    Spark resamples the range boundaries each time it runs the plan.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE_COL, spark_partition_id()
    )
    sliced, metrics = materialize_with_metrics(partitioned, last=F.max(SLICE_COL))
    return sliced, (metrics["last"] or 0) + 1


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregates: Aggregates,
    needed: Column | None = None,
) -> DataFrame:
    """Add the inclusive running total ``NAME_so_far`` and the group total ``NAME_overall``.

    ``order_by`` must be unique within each group: aggregate ties first, or end it with a unique key.

    Callers that keep only a few rows can pass ``needed``, a predicate that selects slices. It can
    reference the slice's own total ``NAME``, ``NAME_overall`` and ``NAME_before``, which is null in
    a group's first slice. Rows in other slices may then be pruned.
    """
    sliced, num_slices = assign_range_slices(df, group_cols, order_by)
    group_totals = aggregate_over_window(
        Window.partitionBy(*group_cols), aggregates, "_overall"
    )
    if num_slices == 1:
        group_window = cumulative_window(group_cols, order_by)
        return sliced.withColumns(
            aggregate_over_window(group_window, aggregates, "_so_far") | group_totals
        )

    preceding_slices = cumulative_window(group_cols, [SLICE_COL]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = merge_aggregates(
        sliced, [*group_cols, SLICE_COL], aggregates
    ).withColumns(
        aggregate_over_window(preceding_slices, aggregates, "_before") | group_totals
    )
    if needed is not None:
        # Safe to broadcast: there is at most one slice ID per shuffle partition.
        slice_ids = slice_totals.filter(needed).select(SLICE_COL).distinct()
        sliced = sliced.join(broadcast(slice_ids), SLICE_COL, "left_semi")
    offset_rows = slice_totals.selectExpr(
        *group_cols,
        SLICE_COL,
        "true AS _opening",
        *(f"{n}_before AS {n}" for n in aggregates),
        *group_totals,
    )
    slice_window = cumulative_window(
        [*group_cols, SLICE_COL], [desc_nulls_last("_opening"), *order_by]
    )
    with_totals = union_by_name([sliced, offset_rows]).withColumns(
        aggregate_over_window(slice_window, aggregates, "_so_far")
        | {n: first(n).over(slice_window) for n in group_totals}
    )
    return with_totals.filter("_opening IS NULL").drop("_opening", SLICE_COL)


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sum_cols: Sequence[str] = (),
    only: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank``, the group size ``rows_overall`` and running totals of ``sum_cols``.

    ``only`` restricts the output to specific ranks, given as SQL expressions over ``rows_overall``.
    Slices that contain none of those ranks are not sorted.
    """
    slice_predicate = " OR ".join(
        f"{rank} - coalesce(rows_before, 0) BETWEEN 1 AND rows" for rank in only
    )
    with_totals = with_running_totals(
        df.withColumn("rows", lit(1).cast("bigint")),
        group_cols,
        order_by,
        dict.fromkeys(["rows", *sum_cols], F.sum),
        needed=expr(slice_predicate) if only else None,
    )
    ranked = with_totals.withColumnRenamed("rows_so_far", "rank").drop("rows")
    return ranked.filter(f"rank IN ({', '.join(only)})") if only else ranked
