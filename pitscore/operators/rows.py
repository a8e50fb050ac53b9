"""Helpers to union, validate, aggregate and deduplicate DataFrames.

Every per-key reduction uses an aggregate rather than a window, so map-side partial aggregation
reduces a skewed key to one row per task before the shuffle.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, raise_error, struct, when

# Maps each column to an aggregate function that works on both raw values and partial results:
# ``F.sum``, ``F.min`` or ``F.max``.
Aggregates = Mapping[str, Callable[[Column | str], Column]]


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fail_where(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Fail the query if any row meets the condition.

    The check is a filter, so that column pruning cannot remove it.
    """
    return df.filter(when(condition, raise_error(message)).otherwise(True))


def merge_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Group by ``keys`` and apply each column's aggregate, preserving the column names."""
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )


def combine_partials(
    agg_fn: Callable[[Column | str], Column], left: Column, right: Column
) -> Column:
    """Combine two partial results of the same aggregate; either may be null."""
    if agg_fn is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_fn](left, right)


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order_by``. Nulls sort first."""
    return _pick_row_per_key(df, key, order_by, F.min)


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row by ``order_by``. Nulls sort first."""
    return _pick_row_per_key(df, key, order_by, F.max)


def _pick_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    # The remaining columns break ties, so the result does not depend on the input row order.
    tiebreak_cols = [
        name for name in df.columns if name != key and name not in order_by
    ]
    deduplicated = df.groupBy(key).agg(
        agg_fn(struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return deduplicated.select(
        *(name if name == key else f"_row.{name}" for name in df.columns)
    )
