"""Energy source adoption and cohort retention reports, based on reported shares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from starmart.functions.numbers import rounded_percentage
from starmart.operators import cohorts
from starmart.operators.measures import max_measure, min_measure
from starmart.operators.series import SeriesSpec
from starmart.operators.star import StarSchema
from starmart.plans.energy import ADOPTION_THRESHOLD_PCT
from starmart.plans.inputs import read_star

_SOLAR_SERIES = SeriesSpec(("country_name",), "year", "solar_share_pct")


def get_solar_shares(star: StarSchema) -> DataFrame:
    """Return the maximum reported solar share per country and year, omitting years without one."""
    solar_star = star.slice(source_code="solar").with_values("electricity_share_pct")
    return solar_star.aggregate(
        ["country_name", "year"], solar_share_pct=max_measure("electricity_share_pct")
    )


def compute_solar_retention(
    star: StarSchema, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Count the countries still at or above the solar threshold, by cohort and cohort age."""
    return cohorts.retention(get_solar_shares(star), _SOLAR_SERIES, threshold).select(
        col("cohort").alias("cohort_year"),
        col("age").alias("years_since_threshold"),
        "cohort_size",
        col("retained").alias("retained_countries"),
        rounded_percentage(col("retained"), col("cohort_size")).alias("retention_pct"),
    )


def solar_cohort_retention(
    spark: SparkSession, data_dir: str, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Report retention for countries grouped by the year solar first reached the threshold."""
    return compute_solar_retention(read_star(spark, data_dir), threshold)


def cohort_trajectories(
    spark: SparkSession, data_dir: str, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Align each country's solar shares on its cohort year to compare adoption trajectories."""
    aligned = cohorts.align_on_cohort(
        get_solar_shares(read_star(spark, data_dir)), _SOLAR_SERIES, threshold
    )
    return aligned.select(
        "country_name",
        "year",
        col("cohort").alias("cohort_year"),
        col("age").alias("years_since_threshold"),
        "solar_share_pct",
        "retained",
    )


def solar_threshold_spells(
    spark: SparkSession, data_dir: str, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """List each country's contiguous periods at or above the solar threshold and how they ended."""
    spells = cohorts.spells(
        get_solar_shares(read_star(spark, data_dir)), _SOLAR_SERIES, threshold
    )
    return spells.withColumnsRenamed({"start": "start_year", "end": "end_year"})


def first_crossings(
    spark: SparkSession, data_dir: str, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Return the first year each country reached the threshold per source, with its cohort size."""
    crossings = (
        read_star(spark, data_dir)
        .where(col("electricity_share_pct") >= threshold)
        .aggregate(["country_name", "source_code"], cohort_year=min_measure("year"))
    )
    # One cohort can contain most countries, which skews the join key. Broadcast the cohort sizes,
    # which have only one row per source and year.
    cohort_keys = ["source_code", "cohort_year"]
    cohort_sizes = crossings.groupBy(*cohort_keys).agg(count("*").alias("cohort_size"))
    return crossings.join(broadcast(cohort_sizes), cohort_keys).select(
        *crossings.columns, "cohort_size"
    )
