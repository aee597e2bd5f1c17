"""Calendar attributes of a year."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod


def date_key(year: Column) -> Column:
    """Return the yyyymmdd date key for January 1 of the year."""
    return year * 10000 + 101


def decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - pmod(year, lit(10))
