"""Arithmetic on monetary amounts and counts, with results independent of row order."""

from numbers import Number

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

# Data type for sums of monetary amounts.
MONEY_TYPE = "decimal(22,2)"


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def average_ticket(monetary: Column, frequency: Column) -> Column:
    """Return decimal spend per purchase, rounded half-even to cents, or 0 with no purchases."""
    return coalesce(bround(try_divide(monetary, frequency), 2), lit(0)).cast(MONEY_TYPE)


def exact_percent(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return an integer ratio as a percentage, rounded half-even without floating-point error."""
    return bround(numerator.cast("decimal(19,0)") * 100 / denominator, scale).cast(
        "double"
    )


def clip(value: Column, low: Number, high: Number) -> Column:
    """Clamp ``value`` to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, replacing NaN and infinities with null."""
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value)
