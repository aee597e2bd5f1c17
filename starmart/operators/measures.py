"""Measures that can be partially aggregated before a join and merged after it. All ignore nulls."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Measure:
    """A value aggregated in one phase (``whole``) or two (``partial``, then ``merge``)."""

    value: Column
    whole: Aggregate
    partial: Aggregate
    merge: Aggregate

    def where(self, condition: Column) -> Measure:
        """Return a copy of this measure restricted to rows that match ``condition``."""
        return replace(self, value=when(condition, self.value))

    def or_zero(self) -> Measure:
        """Return a copy of this measure that treats null values as zero."""
        return replace(self, value=coalesce(self.value, lit(0)))


def total(column: str) -> Measure:
    """Return a measure for the column's sum, which is null if there are no non-null values."""
    return Measure(col(column), F.sum, F.sum, F.sum)


def row_count() -> Measure:
    """Return a measure for the number of rows."""
    return Measure(lit(1), count, count, F.sum)


def max_measure(column: str) -> Measure:
    """Return a measure for the column's maximum."""
    return Measure(col(column), F.max, F.max, F.max)


def min_measure(column: str) -> Measure:
    """Return a measure for the column's minimum."""
    return Measure(col(column), F.min, F.min, F.min)


def mean(column: str) -> Measure:
    """Return a measure for the column's unweighted mean."""
    return Measure(
        col(column),
        avg,
        lambda value: struct(F.sum(value).alias("sum"), count(value).alias("count")),
        lambda partial: try_divide(F.sum(partial["sum"]), F.sum(partial["count"])),
    )
