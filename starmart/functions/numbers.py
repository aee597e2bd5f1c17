"""Ratios, rounding and scaling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
    zip_with,
)

# The last digits of a floating-point sum depend on summation order. Comparing at this precision
# keeps ranks and flags deterministic regardless of partitioning.
COMPARISON_DECIMALS = 6

_HALF_TOLERANCE = 1e-9


def round_for_comparison(value: Column) -> Column:
    """Round off the digits that depend on summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(value > 0, value)


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if both operands are positive, otherwise null."""
    return positive_or_null(numerator) / positive_or_null(denominator)


def percentage(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    return try_divide(100.0 * part, whole)


def rounded_percentage(part: Column, whole: Column) -> Column:
    """Return a percentage rounded to two decimals, with ties rounded away from zero.

    Values just short of a tie due to floating-point error are treated as ties.
    """
    unrounded = percentage(part, whole)
    return F.round(unrounded + signum(unrounded) * _HALF_TOLERANCE, 2)


def fraction_of_peak(value: Column, peak: Column) -> Column:
    """Normalize the value by its chart's peak, which is floored at 1 to avoid amplifying noise."""
    return value / greatest(peak, lit(1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0.0 to remove floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two equal-length arrays of doubles."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
