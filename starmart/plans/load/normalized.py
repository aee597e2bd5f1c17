"""Build the normalized layer: yearly metrics per country and one observation per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from starmart.functions.numbers import guarded_ratio, positive_or_null
from starmart.operators.reshape import unpivot
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_YEAR_COLUMNS,
    INCOME_BANDS,
    POPULATION_BANDS,
    SOURCES,
)
from starmart.plans.load.staging import filter_countries, read_staged
from starmart.sources.warehouse import Load, Warehouse


def with_bands(df: DataFrame) -> DataFrame:
    """Add the population band, GDP per capita and its band. Non-positive inputs count as null."""
    gdp_per_capita = guarded_ratio(col("gdp"), col("population"))
    return df.withColumns(
        {
            "population_band": POPULATION_BANDS.label(
                positive_or_null(col("population"))
            ),
            "gdp_per_capita_band": INCOME_BANDS.label(gdp_per_capita),
            "gdp_per_capita": gdp_per_capita,
        }
    )


def build_country_metrics(countries: DataFrame) -> DataFrame:
    """Return the distinct population and GDP values per country and year, with their bands."""
    return with_bands(
        countries.select(*COUNTRY_YEAR_COLUMNS, "population", "gdp").distinct()
    )


def observations(countries: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each wide row into one row per source that has a value or a share.

    ``extra_columns`` are passed through after the nine standard columns. Supports streaming.
    """
    columns_by_source = [
        {
            "source_code": lit(source.code),
            "source_name": lit(source.name),
            "electricity_twh": col(source.value_column),
            "electricity_share_pct": col(source.share_column),
        }
        for source in SOURCES
    ]
    passthrough_columns = ["population", "gdp", *extra_columns]
    return (
        unpivot(
            countries, [*COUNTRY_YEAR_COLUMNS, *passthrough_columns], columns_by_source
        )
        .where(isnotnull("electricity_twh") | isnotnull("electricity_share_pct"))
        .select(*COUNTRY_YEAR_COLUMNS, *columns_by_source[0], *passthrough_columns)
    )


def store_metrics(load: Load) -> None:
    """Write the country metrics derived from the load's staging table."""
    load.write(
        tables.METRICS,
        build_country_metrics(filter_countries(load.read(tables.STAGED))),
    )


def store_observations(load: Load) -> None:
    """Write the observations derived from the load's staging table."""
    load.write(
        tables.OBSERVATIONS, observations(filter_countries(load.read(tables.STAGED)))
    )


def country_year_metrics(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write population, GDP and their bands per country and year, keeping all conflicting rows."""
    countries = filter_countries(read_staged(spark, data_dir))
    return Warehouse(spark, location).replace(
        tables.METRICS, build_country_metrics(countries)
    )


def source_observations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the wide extract as one observation per country, year and source. Repeats stay."""
    countries = filter_countries(read_staged(spark, data_dir))
    return Warehouse(spark, location).replace(
        tables.OBSERVATIONS, observations(countries)
    )
