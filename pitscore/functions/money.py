"""Column expressions for money. Bank amounts are signed: negative is inflow, positive outflow."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    regexp_replace,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

# Added to the denominator of every ratio feature.
RATIO_EPSILON = 1e-6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null so they do not propagate through sums."""
    return when(F.abs(value) < math.inf, value)


def inflow(amount: Column) -> Column:
    """Return the absolute value of a negative amount, or 0 otherwise (including null)."""
    return greatest(lit(0.0), -amount)


def outflow(amount: Column) -> Column:
    """Return the amount if it is positive, or 0 otherwise (including null)."""
    return greatest(lit(0.0), amount)


def round_to_cents(total: Column | str) -> Column:
    """Round to cents, which also removes floating-point noise caused by summation order."""
    return F.round(total, 2)


def split_dollars_and_cents(amount: Column) -> tuple[Column, Column]:
    """Split an amount into the nearest whole dollars and the fractional remainder.

    Summing the parts separately preserves cent precision in any order: integer-valued doubles add
    exactly up to 2**53, and the remainders are never added to a value large enough to absorb them.
    """
    return rint(amount), amount - rint(amount)


def money_sum(amount: Column) -> Column:
    """Aggregate amounts into a sum rounded to cents, or 0 if all amounts are null."""
    dollars, remainder = split_dollars_and_cents(amount)
    return round_to_cents(coalesce(F.sum(dollars) + F.sum(remainder), lit(0.0)))


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + epsilon)``; null for a null operand or zero divisor."""
    return try_divide(numerator, denominator + RATIO_EPSILON)


def parse_amount(text: Column) -> Column:
    """Parse a free-text dollar amount using only its ASCII digits and dots; null if invalid."""
    return finite_or_null(regexp_replace(text, "[^0-9.]+", "").try_cast("double"))


def amount_as_number(df: DataFrame, col_name: str) -> Column:
    """Convert a string or numeric amount column to double."""
    if isinstance(df.schema[col_name].dataType, StringType):
        return parse_amount(col(col_name))
    return finite_or_null(col(col_name).cast("double"))
