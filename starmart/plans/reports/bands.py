"""Reports by population and income band, the attributes tracked in the SCD2 country dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starmart.functions.years import decade
from starmart.operators.duplicates import get_latest_per_key
from starmart.operators.joins import lookup_join
from starmart.operators.measures import max_measure, total
from starmart.operators.numbering import with_previous_row
from starmart.operators.reshape import unpivot
from starmart.plans.energy import COUNTRY_COLUMNS, COUNTRY_SCD2_SPEC, is_renewable
from starmart.plans.inputs import read_star, read_table
from starmart.scratch import materialize

_KWH_PER_TWH = 1e9


def generation_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report generation by both historical (as-was) and current (as-is) income band.

    The current band comes from each country's latest version by validity period, since the stored
    current flags can be wrong.
    """
    star = read_star(spark, data_dir).with_values("electricity_twh")
    band_column = "gdp_per_capita_band"
    versions = star.dimension("dim_country").select(
        *COUNTRY_COLUMNS, *COUNTRY_SCD2_SPEC.recency, band_column
    )
    latest_versions = get_latest_per_key(
        versions, COUNTRY_COLUMNS, COUNTRY_SCD2_SPEC.recency
    )
    country_bands = lookup_join(
        versions.withColumnRenamed(band_column, "as_was"),
        latest_versions.select(*COUNTRY_COLUMNS, col(band_column).alias("as_is")),
        COUNTRY_COLUMNS,
    )
    basis_columns = ("as_was", "as_is")
    per_country = star.with_dimension(
        "dim_country", materialize(country_bands)
    ).aggregate(
        ["year", "country_name", *basis_columns],
        total_twh=total("electricity_twh"),
        renewable_twh=total("electricity_twh").where(is_renewable()).or_zero(),
    )
    columns_by_basis = [
        {"basis": lit(basis), band_column: col(basis)} for basis in basis_columns
    ]
    return (
        unpivot(per_country, per_country.columns, columns_by_basis)
        .groupBy("basis", "year", band_column)
        .agg(
            count_distinct("country_name").alias("countries"),
            F.sum("total_twh").alias("total_twh"),
            F.sum("renewable_twh").alias("renewable_twh"),
        )
    )


def low_carbon_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and low-carbon generation per capita by year and population band.

    Population is repeated on every fact row, so it is taken once per country to avoid double
    counting.
    """
    star = read_star(spark, data_dir).with_values("electricity_twh")
    per_country = star.aggregate(
        ["year", "population_band", *COUNTRY_COLUMNS],
        people=max_measure("population"),
        twh=total("electricity_twh"),
        low_carbon_twh=total("electricity_twh").where(col("is_low_carbon")).or_zero(),
    )
    population = F.sum("people")
    return (
        per_country.where(col("people") > 0)
        .groupBy("year", "population_band")
        .agg(
            count("*").alias("countries"),
            population.alias("population"),
            (_KWH_PER_TWH * F.sum("twh") / population).alias("kwh_per_person"),
            (_KWH_PER_TWH * F.sum("low_carbon_twh") / population).alias(
                "low_carbon_kwh_per_person"
            ),
        )
    )


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count population band and income band transitions by decade."""
    versions = read_table(spark, data_dir, "dim_country")
    versions_with_previous = with_previous_row(
        versions, COUNTRY_COLUMNS, ["start_year", "end_year", "country_key"]
    )
    columns_by_band = [
        {
            "band_type": lit(band_column.removesuffix("_band")),
            "from_band": col("previous")[band_column],
            "to_band": col(band_column),
        }
        for band_column in COUNTRY_SCD2_SPEC.tracked
    ]
    return (
        unpivot(
            versions_with_previous, [*COUNTRY_COLUMNS, "start_year"], columns_by_band
        )
        .where(col("from_band") != col("to_band"))
        .groupBy(
            "band_type",
            decade(col("start_year")).alias("decade"),
            "from_band",
            "to_band",
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(*COUNTRY_COLUMNS).alias("countries"),
        )
    )
