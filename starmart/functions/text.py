"""Column expressions that parse raw text without raising on malformed input."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    rint,
    sort_array,
    split,
    transform,
    when,
)

# A plain cast is too permissive: it also accepts 'inf', 'NaN', '12d' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d{1,18}\s*+\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def nullify_tokens(text: Column, tokens: Sequence[str]) -> Column:
    """Replace text that exactly matches one of ``tokens`` with null."""
    return when(~text.isin(*tokens), text)


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer short enough to always fit in a BIGINT."""
    return text.rlike(_INTEGER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, ignoring surrounding whitespace; null if invalid."""
    number = when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_year(text: Column) -> Column:
    """Parse decimal text as an int year; null unless it is a whole number from 1 to 9999."""
    number = text.try_cast("double")
    is_year = (
        text.rlike(_DECIMAL_PATTERN)
        & number.between(1, 9999)
        & (number == rint(number))
    )
    return when(is_year, number).cast("int")


def split_record(line: Column, delimiter: str = ",") -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Fields may be enclosed in double quotes, with inner quotes doubled. Backslashes are literal.
    """
    if len(delimiter) != 1 or delimiter == '"':
        raise ValueError(
            f"A delimiter is one character other than the quote, not {delimiter!r}"
        )
    sep = re.escape(delimiter)
    unquoted_pattern = f'[^"{sep}]*+'
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"|{unquoted_pattern})'
    is_well_formed = line.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z")

    next_field_pattern = (
        rf'\G{sep}"?+((?<="){_QUOTED_TEXT_PATTERN}|{unquoted_pattern})"?+'
    )
    fields = regexp_extract_all(concat(lit(delimiter), line), lit(next_field_pattern))
    unescaped = transform(fields, lambda text: replace(text, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, sep)).when(is_well_formed, unescaped)


def join_sorted(names: Column) -> Column:
    """Sort a string array by code point and join it with commas, skipping nulls."""
    return array_join(sort_array(names), ",")
