"""Helpers for building column expressions."""

import json
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used inside a lambda for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def count_leading(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the items matching ``predicate`` by binary search. Matching items must come first."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(predicate(get(items, candidate - 1)), candidate).otherwise(count)

    bits = sequence(ceil(log2(size(items) + 1)).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), advance)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts."""
    return from_json(lit(json.dumps(value)), data_type)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    other_cols = (quoted(name) for name in df.drop(*field_names).columns)
    return df.select(*other_cols, inline(array(struct)))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction so that boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A threshold lies above 0 and at most at 1, unlike {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def ceil_fraction_of(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using integer arithmetic."""
    scaled = count.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
