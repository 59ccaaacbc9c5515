"""Arithmetic on monetary values and percentages. Division by zero returns null, never an error or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def round_half_away(value: ColumnOrName, scale: int = 2) -> Column:
    """Round the decimal representation half away from zero (1.005 becomes 1.01) and normalize negative zero."""
    return F.round(value, scale) + 0.0


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Compute the fractional return `new / old - 1`."""
    return F.try_divide(new, old) - 1


def percent_difference(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `value - base` as a percentage of `base`."""
    return percent_of(as_column(value) - as_column(base), base)


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    return F.try_divide(part, total) * 100


def billions(value: ColumnOrName) -> Column:
    return as_column(value) / 1e9


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null, since Spark sorts NaN and infinity above every finite number."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp `value` to the range `[low, high]`, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate function: check whether the group has more than one distinct value.

    Variance is unreliable for this because rounding error can make it nonzero for constant values.
    """
    return F.min(value) < F.max(value)


def stable_mean(value: ColumnOrName) -> Column:
    """Aggregate function: return the mean, or the exact value when all values are equal.

    A floating-point mean of equal prices can be off in its last digit, which would make a constant
    price appear above or below its own average.
    """
    return F.when(has_multiple_values(value), F.avg(value)).otherwise(F.min(value))
