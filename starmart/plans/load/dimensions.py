"""Builders and load jobs for the date, energy source and SCD Type 2 country dimensions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date

from starmart.functions.years import date_key, decade
from starmart.operators import scd2
from starmart.operators.reshape import inline_table, period_spine
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_SCD2_SPEC,
    COUNTRY_YEAR_COLUMNS,
    DEFAULT_LOAD_TIME,
    FOSSIL,
    RENEWABLE,
    SOURCES,
)
from starmart.plans.inputs import read_extract
from starmart.plans.load import staging
from starmart.plans.load.normalized import with_bands
from starmart.sources.warehouse import Load, Warehouse


def build_calendar(countries: DataFrame, current_year: int) -> DataFrame:
    """Build a row per year, from the first observed through the last or, if later, the current."""
    year = col("year")
    return period_spine(countries, "year", through=current_year).select(
        date_key(year).alias("date_key"),
        year,
        decade(year).alias("decade"),
        make_date(year, lit(1), lit(1)).alias("year_start_date"),
        (year == current_year).alias("is_current_year"),
        (year == col("last_observed")).alias("is_latest_dataset_year"),
    )


def build_source_dimension(spark: SparkSession) -> DataFrame:
    """Build the energy source dimension. Low carbon includes both renewables and nuclear."""
    rows = [
        (key, code, name, group, group == RENEWABLE, group != FOSSIL)
        for key, code, name, group, _ in SOURCES
    ]
    return inline_table(spark, rows, tables.DIM_SOURCE.columns)


def build_band_snapshots(country_years: DataFrame) -> DataFrame:
    """Return the bands of each accepted country-year, as input snapshots for SCD Type 2."""
    return with_bands(staging.filter_accepted_rows(country_years)).select(
        *COUNTRY_YEAR_COLUMNS, *COUNTRY_SCD2_SPEC.tracked
    )


def build_country_versions(country_years: DataFrame) -> DataFrame:
    """Build the SCD Type 2 country dimension. A change in either band starts a new version."""
    return scd2.build_dimension(build_band_snapshots(country_years), COUNTRY_SCD2_SPEC)


def store_countries(load: Load) -> None:
    """Write and validate the country dimension for the load's country-years."""
    load.write(
        tables.DIM_COUNTRY, build_country_versions(load.read(tables.COUNTRY_YEARS))
    )


def store_dimensions(load: Load, current_year: int) -> None:
    """Write and validate all three dimensions for the load's country-years."""
    country_years = load.read(tables.COUNTRY_YEARS)
    run_concurrently(
        load.spark,
        lambda: store_countries(load),
        lambda: load.write(
            tables.DIM_DATE, build_calendar(country_years, current_year)
        ),
        lambda: load.write(tables.DIM_SOURCE, build_source_dimension(load.spark)),
    )


def date_dimension(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    current_year: int = DEFAULT_LOAD_TIME.year,
) -> DataFrame:
    """Write a gapless date dimension that spans the extract and extends to the current year."""
    countries = staging.filter_countries(staging.read_staged(spark, data_dir))
    return Warehouse(spark, location).replace(
        tables.DIM_DATE, build_calendar(countries, current_year)
    )


def country_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild and write the SCD Type 2 country dimension, quarantining conflicting country-years.

    The load is rejected if it would change surrogate keys referenced by an existing fact table.
    """
    raw = read_extract(spark, data_dir)
    load = Warehouse(spark, location).load()
    staging.store_country_years(load, staging.standardize_extract(raw))
    load.step(
        "dimension", store_countries, partial(staging.quarantine_conflicts, raw=raw)
    )
    load.publish()
    return load.read(tables.DIM_COUNTRY)


def band_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the years in which a country changes band, and number the resulting versions."""
    country_years = staging.deduplicate_country_years(
        staging.read_staged(spark, data_dir)
    )
    return scd2.number_versions(build_band_snapshots(country_years), COUNTRY_SCD2_SPEC)
