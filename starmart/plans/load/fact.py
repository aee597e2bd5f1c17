"""Load the fact table and enforce its declared constraints."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, lit

from starmart.functions.years import date_key
from starmart.operators.constraints import ConstraintViolation, filter_valid_rows
from starmart.operators.intervals import is_in_validity_range
from starmart.operators.sizing import repartition_for_write
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_COLUMNS,
    COUNTRY_SCD2_SPEC,
    DEFAULT_LOAD_TIME,
    FACT_MEASURES,
)
from starmart.plans.inputs import SCHEMAS, read_extract, read_table
from starmart.plans.load import staging
from starmart.plans.load.dimensions import store_dimensions
from starmart.plans.load.normalized import observations
from starmart.sources.warehouse import Load, Warehouse

_log = logging.getLogger(__name__)

# An externally loaded fact table uses BIGINT for all three keys.
_IMPORTED_FACT = replace(tables.FACT, columns=SCHEMAS["fact_energy_generation"])


def fact_rows(
    country_years: DataFrame,
    dim_country: DataFrame,
    dim_source: DataFrame,
    loaded_at: datetime,
) -> DataFrame:
    """Build one fact row, with surrogate keys, per accepted country-year and source with a value.

    The SCD2 lookup and the repartition by year run before unpivoting, on a ninth as many rows.
    The join cannot be skewed because each country has one row and one version per year.
    """
    validity_ranges = dim_country.select(
        "country_key", *COUNTRY_COLUMNS, "start_year", "end_year"
    )
    joined = staging.filter_accepted_rows(country_years).join(
        validity_ranges, list(COUNTRY_COLUMNS)
    )
    return (
        observations(
            repartition_for_write(
                joined.where(is_in_validity_range(COUNTRY_SCD2_SPEC)), "year"
            ),
            "country_key",
        )
        .where(isnotnull("electricity_twh"))
        .join(broadcast(dim_source.select("source_code", "source_key")), "source_code")
        .select(
            date_key(col("year")).alias("date_key"),
            "country_key",
            "source_key",
            *FACT_MEASURES,
            lit(loaded_at.isoformat()).cast("timestamp_ntz").alias("created_at"),
        )
    )


def store_fact(load: Load, loaded_at: datetime) -> None:
    """Write and validate the fact table built from this load's country-years and dimensions."""
    inputs = map(
        load.read, (tables.COUNTRY_YEARS, tables.DIM_COUNTRY, tables.DIM_SOURCE)
    )
    load.write(tables.FACT, fact_rows(*inputs, loaded_at), gathered=True)


def try_load_fact(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Overwrite the fact table with ``batch`` or reject it entirely; return a one-row report.

    If the initial load is rejected, there is no table to report on, so the violation is re-raised.
    """
    try:
        input_count, invalid_count = warehouse.replace(_IMPORTED_FACT, batch).count(), 0
    except ConstraintViolation as exc:
        if _IMPORTED_FACT not in warehouse:
            raise
        _log.warning("%s", exc)
        input_count, invalid_count = exc.offered.count(), exc.violating_rows
    return warehouse.read(_IMPORTED_FACT).agg(
        lit(input_count).cast("bigint").alias("offered_rows"),
        lit(invalid_count).cast("bigint").alias("violating_rows"),
        lit(invalid_count == 0).alias("accepted"),
        count("*").alias("stored_rows"),
        F.sum("electricity_twh").alias("stored_twh"),
    )


def star_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the three dimensions and the fact table from the extract, and return the fact table.

    Country surrogate keys change whenever the extract does, so all four tables are validated first
    and then published atomically.
    """
    raw = read_extract(spark, data_dir)
    load = Warehouse(spark, location).load()
    staging.store_country_years(load, staging.standardize_extract(raw))
    load.step(
        "dimensions",
        partial(store_dimensions, current_year=loaded_at.year),
        partial(staging.quarantine_conflicts, raw=raw),
    )
    store_fact(load, loaded_at)
    load.publish()
    return load.read(tables.FACT)


def constrained_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load an unvalidated fact table with constraints enforced, and report on two attempts.

    The first attempt loads only the valid rows, so that a valid table exists. The second submits
    all rows; any violation rejects the entire batch and leaves the first load in place.
    """
    warehouse = Warehouse(spark, location)
    fact = read_table(spark, data_dir, "fact_energy_generation")
    batches = (filter_valid_rows(fact, _IMPORTED_FACT.constraints), fact)
    first_report, second_report = (
        try_load_fact(warehouse, batch).select(lit(attempt).alias("attempt"), "*")
        for attempt, batch in enumerate(batches, start=1)
    )
    return first_report.unionByName(second_report)
