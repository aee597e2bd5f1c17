"""Core electricity generation reports.

All reports include every fact row that matches the three dimensions, including duplicates, and
identify countries by name regardless of code or version. Sums ignore nulls and return null when
all inputs are null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starmart.functions.numbers import rounded_percentage
from starmart.operators.measures import Measure, row_count, total
from starmart.operators.ranking import ranking_order
from starmart.operators.star import StarSchema
from starmart.plans.energy import FOCUS_COUNTRY, SOURCES, is_renewable
from starmart.plans.inputs import read_star
from starmart.sources.warehouse import Table, Warehouse

FLAT_GENERATION = Table("analytics.energy_generation_flat")

TREND_SOURCES = ("Solar", "Wind", "Hydro")
TOP_COUNTRIES = 10


def compute_country_trend(
    star: StarSchema,
    country: str = FOCUS_COUNTRY,
    sources: Sequence[str] = TREND_SOURCES,
) -> DataFrame:
    """Sum one country's generation by year and source name."""
    return star.slice(country_name=country, source_name=list(sources)).aggregate(
        ["country_name", "year", "source_name"],
        electricity_twh=total("electricity_twh"),
    )


def group_totals(star: StarSchema) -> DataFrame:
    """Sum generation by year, country and source group."""
    return star.aggregate(
        ["year", "country_name", "source_group"],
        electricity_twh=total("electricity_twh"),
    )


def compute_latest_breakdown(star: StarSchema) -> DataFrame:
    """Return ``group_totals`` for the latest year referenced by the fact table."""
    return group_totals(star.latest("year"))


def get_renewable_totals(breakdown: DataFrame) -> DataFrame:
    """Filter the output of ``group_totals`` to the renewable source group."""
    return breakdown.where(is_renewable()).select(
        "year", "country_name", col("electricity_twh").alias("renewable_twh")
    )


def get_top_renewable_countries(
    breakdown: DataFrame, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top ``k`` countries by renewable generation from a single-year breakdown."""
    sort_order = ranking_order("country_name", "renewable_twh")
    return get_renewable_totals(breakdown).orderBy(*sort_order).limit(k)


def compute_country_totals(star: StarSchema) -> DataFrame:
    """Compute renewable and total generation by year and country."""
    return star.aggregate(
        ["year", "country_name"],
        renewable_twh=total("electricity_twh").where(is_renewable()).or_zero(),
        total_modeled_twh=total("electricity_twh"),
    )


def compute_renewable_shares(star: StarSchema) -> DataFrame:
    """Return ``compute_country_totals`` with the renewable percentage, for positive totals only."""
    renewable_twh = col("renewable_twh")
    total_twh = col("total_modeled_twh")
    return (
        compute_country_totals(star)
        .where(total_twh > 0)
        .withColumn("renewable_share_pct", rounded_percentage(renewable_twh, total_twh))
    )


def pivot_generation_by_source(
    star: StarSchema, group_by: Sequence[str], **extra_measures: Measure
) -> DataFrame:
    """Pivot generation into one <code>_twh column per source, null where a source has no values."""
    twh = total("electricity_twh")
    source_code = col("source_code")
    source_measures = {
        f"{source.code}_twh": twh.where(source_code == source.code)
        for source in SOURCES
    }
    return star.aggregate(group_by, **source_measures, **extra_measures)


def renewable_evolution(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Report one country's yearly solar, wind and hydro generation."""
    return compute_country_trend(read_star(spark, data_dir), country).drop(
        "country_name"
    )


def top_renewable_countries(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Rank the countries with the most renewable generation in the latest year."""
    return get_top_renewable_countries(
        compute_latest_breakdown(read_star(spark, data_dir)), k
    )


def generation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest year's generation by country and source group."""
    return compute_latest_breakdown(read_star(spark, data_dir))


def renewable_share_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's yearly renewable share, computed from its generation totals."""
    return compute_renewable_shares(read_star(spark, data_dir))


def latest_renewable_share(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return one country's renewable share in the fact table's latest year; may be empty."""
    return compute_renewable_shares(
        read_star(spark, data_dir).latest("year").slice(country_name=country)
    )


def generation_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fact table to one row per country and year, with one column per source."""
    return pivot_generation_by_source(
        read_star(spark, data_dir), ["country_name", "year"]
    )


def decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up generation by decade, source group and source, with subtotals and country counts.

    Rolled-up columns are null in subtotal rows. Facts are pre-aggregated per country, so the six
    grouping sets expand only a tenth of the rows.
    """
    source_levels = (["source_group", "source_name"], ["source_group"], [])
    grouping_sets = [
        [*time_level, *source_level]
        for time_level in (["decade"], [])
        for source_level in source_levels
    ]
    finest_grain = grouping_sets[0]
    per_country = read_star(spark, data_dir).aggregate(
        [*finest_grain, "country_name"], rows=row_count(), twh=total("electricity_twh")
    )
    return per_country.groupingSets(grouping_sets, *finest_grain).agg(
        F.sum("rows").alias("fact_rows"),
        count_distinct("country_name").alias("countries"),
        F.sum("twh").alias("electricity_twh"),
    )


def star_flatten(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema as one denormalized table for tools that do not support joins."""
    denormalized = read_star(spark, data_dir).flatten(
        "year",
        "decade",
        "country_name",
        "iso_code",
        "population_band",
        "gdp_per_capita_band",
        "source_code",
        "source_group",
        "electricity_twh",
        "electricity_share_pct",
    )
    return Warehouse(spark, location).replace(FLAT_GENERATION, denormalized)
