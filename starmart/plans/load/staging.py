"""Cast, filter and deduplicate the raw extract before loading the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, struct

from starmart.functions.text import nullify_tokens, parse_number, parse_year
from starmart.operators.duplicates import collapse_copies, collapse_rare_duplicates
from starmart.operators.joins import lookup_join
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_YEAR_COLUMNS,
    EXTRACT_COLUMNS,
    MISSING_TOKENS,
    NUMBER_COLUMNS,
)
from starmart.plans.inputs import read_extract
from starmart.scratch import scratch_scope
from starmart.sources.warehouse import Load, Warehouse

_COUNTRY_CODE_LENGTH = 3


def cast_raw_columns(raw: DataFrame) -> DataFrame:
    """Cast the raw extract's columns, keeping every row; unparseable values become null.

    Raises ``ValueError`` if a required column is missing, rather than filling it with nulls.
    """
    missing_columns = sorted(set(EXTRACT_COLUMNS) - set(raw.columns))
    if missing_columns:
        raise ValueError(f"The extract lacks the columns {', '.join(missing_columns)}")
    numeric_columns = (parse_number(col(name)).alias(name) for name in NUMBER_COLUMNS)
    return raw.select(*_parse_country_year_columns(), *numeric_columns)


def standardize_extract(raw: DataFrame) -> DataFrame:
    """Cast the extract and drop rows with a null country name or year. Supports streaming."""
    return cast_raw_columns(raw).where(isnotnull("country_name") & isnotnull("year"))


def has_country_code() -> Column:
    """Return whether a row has a country code. Regional totals have no code or a longer one."""
    return length("iso_code").eqNullSafe(_COUNTRY_CODE_LENGTH)


def filter_countries(staged: DataFrame) -> DataFrame:
    """Filter out regional totals, which would double-count generation."""
    return staged.where(has_country_code())


def deduplicate_country_years(staged: DataFrame) -> DataFrame:
    """Deduplicate by country and year, adding a ``copies`` count and a ``conflicting`` flag."""
    return collapse_copies(filter_countries(staged), COUNTRY_YEAR_COLUMNS)


def deduplicate_country_years_prefiltered(staged: DataFrame) -> DataFrame:
    """Like ``deduplicate_country_years``, but use two extra scans to avoid shuffling unique rows."""
    return collapse_rare_duplicates(filter_countries(staged), COUNTRY_YEAR_COLUMNS)


def filter_accepted_rows(country_years: DataFrame) -> DataFrame:
    """Keep the deduplicated country-years that were unique or had only exact duplicates."""
    return country_years.where(~col("conflicting")).drop("copies", "conflicting")


def find_conflicting_rows(raw: DataFrame, country_years: DataFrame) -> DataFrame:
    """Return all raw rows for country-years with conflicting values.

    There is no way to tell which row is correct, so none of them is loaded.
    """
    conflict_keys = country_years.where("conflicting").select(
        struct(*COUNTRY_YEAR_COLUMNS).alias("_key")
    )
    raw_with_key = raw.withColumn("_key", struct(*_parse_country_year_columns()))
    return lookup_join(raw_with_key, conflict_keys, ["_key"], "left_semi").drop("_key")


def write_staged(load: Load, raw: DataFrame) -> None:
    """Write the typed staging table."""
    load.write(tables.STAGED, standardize_extract(raw))


@scratch_scope()
def store_country_years(load: Load, staged: DataFrame) -> None:
    """Write the deduplicated country-years used to build the dimension and fact tables."""
    load.write(tables.COUNTRY_YEARS, deduplicate_country_years_prefiltered(staged))


def quarantine_conflicts(load: Load, raw: DataFrame) -> None:
    """Quarantine the raw rows for the load's conflicting country-years."""
    load.write(
        tables.CONFLICTS, find_conflicting_rows(raw, load.read(tables.COUNTRY_YEARS))
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardize the extract in ``data_dir`` without writing the staging table."""
    return standardize_extract(read_extract(spark, data_dir))


def staging_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the raw extract into the typed staging table."""
    return Warehouse(spark, location).replace(
        tables.STAGED, read_staged(spark, data_dir)
    )


def _parse_country_year_columns() -> list[Column]:
    return [
        nullify_tokens(col("country"), MISSING_TOKENS).alias("country_name"),
        nullify_tokens(col("iso_code"), MISSING_TOKENS).alias("iso_code"),
        parse_year(col("year")).alias("year"),
    ]
