"""Definitions of the warehouse's core tables, by layer.

``stg`` holds the extract, ``oltp`` its normalized form, ``dw`` the star schema, and ``quarantine``
the rows rejected during a load. Tables used by a single job are defined in that job's module.
"""

from dataclasses import replace

from starmart.operators.constraints import ALL_COLUMNS, Constraints
from starmart.plans.energy import COUNTRY_COLUMNS, FACT_KEYS
from starmart.sources.warehouse import Table

RAW = Table("stg.energy_raw")
STAGED = Table("stg.energy_standardized")
COUNTRY_YEARS = Table("stg.energy_country_years")

MALFORMED_LINES = Table("quarantine.malformed_lines")
CONFLICTS = Table("quarantine.conflicting_country_years")

METRICS = Table("oltp.country_year_metrics")
OBSERVATIONS = Table("oltp.energy_source_observations")

_FACT_NAME = "dw.fact_energy_generation"

DIM_DATE = Table(
    "dw.dim_date",
    "date_key INT, year INT, decade INT, year_start_date DATE, "
    "is_current_year BOOLEAN, is_latest_dataset_year BOOLEAN",
    Constraints(
        not_null=(ALL_COLUMNS,), primary_key=("date_key",), unique=(("year",),)
    ),
    identity=("date_key", "year"),
    referenced_by=_FACT_NAME,
)
DIM_COUNTRY = Table(
    "dw.dim_country",
    "country_key BIGINT, country_name STRING, iso_code STRING, population_band STRING, "
    "gdp_per_capita_band STRING, start_year INT, end_year INT, is_current BOOLEAN",
    Constraints(not_null=(ALL_COLUMNS,), primary_key=("country_key",)),
    identity=("country_key", *COUNTRY_COLUMNS, "start_year"),
    referenced_by=_FACT_NAME,
)
DIM_SOURCE = Table(
    "dw.dim_energy_source",
    "source_key INT, source_code STRING, source_name STRING, source_group STRING, "
    "is_renewable BOOLEAN, is_low_carbon BOOLEAN",
    Constraints(
        not_null=(ALL_COLUMNS,), primary_key=("source_key",), unique=(("source_code",),)
    ),
    identity=("source_key", "source_code"),
    referenced_by=_FACT_NAME,
)
FACT = Table(
    _FACT_NAME,
    "date_key INT, country_key BIGINT, source_key INT, electricity_twh DOUBLE, "
    "electricity_share_pct DOUBLE, population DOUBLE, gdp DOUBLE, created_at TIMESTAMP_NTZ",
    Constraints(not_null=(*FACT_KEYS, "created_at"), primary_key=FACT_KEYS),
    partition_by="date_key",
    sort_by=("country_key",),
)


def without_constraints(table: Table) -> Table:
    """Return the table definition without its schema and constraints.

    Used by jobs that maintain rows loaded elsewhere and must preserve invalid data.
    """
    return replace(table, columns=None, constraints=None)


UNCHECKED_FACT = without_constraints(FACT)

ANNUAL_SUMMARY = Table("dw.fact_energy_generation_annual_grouped", partition_by="year")

STAR = (FACT, DIM_DATE, DIM_COUNTRY, DIM_SOURCE)
LOADED_LAYERS = (
    RAW,
    STAGED,
    METRICS,
    OBSERVATIONS,
    DIM_DATE,
    DIM_COUNTRY,
    DIM_SOURCE,
    FACT,
)
