"""Plausibility audits for values that are well-formed but probably wrong or incomplete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from starmart.functions.numbers import (
    round_for_comparison,
    percentage,
    positive_or_null,
)
from starmart.operators.measures import mean, total
from starmart.operators.series import with_neighbor_median
from starmart.plans.energy import COUNTRY_YEAR_COLUMNS
from starmart.plans.inputs import read_star
from starmart.plans.reports.generation import compute_country_totals
from starmart.plans.reports.trends import GENERATION_SERIES, build_generation_series

_NEIGHBOR_YEARS = 3
_MIN_NEIGHBORS = 2


def audit_share_consistency(
    spark: SparkSession, data_dir: str, tolerance_points: float = 5.0
) -> DataFrame:
    """Find reported source shares that differ from the shares computed from generation."""
    star = read_star(spark, data_dir).with_values("electricity_twh")
    by_source = star.aggregate_across(
        "source_code",
        COUNTRY_YEAR_COLUMNS,
        reported_pct=mean("electricity_share_pct"),
        twh=total("electricity_twh"),
    )
    total_twh = F.sum("twh").over(Window.partitionBy(*COUNTRY_YEAR_COLUMNS))
    abs_diff = F.abs(col("reported_pct") - col("computed_pct"))
    return (
        by_source.withColumn(
            "computed_pct", percentage(col("twh"), positive_or_null(total_twh))
        )
        .where(round_for_comparison(abs_diff) > tolerance_points)
        .drop("twh")
    )


def generation_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5.0
) -> DataFrame:
    """Find values above ``factor`` times the median of neighboring years, such as unit errors."""
    series = build_generation_series(read_star(spark, data_dir))
    return (
        with_neighbor_median(series, GENERATION_SERIES, _NEIGHBOR_YEARS)
        .withColumn(
            "ratio", col("electricity_twh") / positive_or_null(col("neighbor_median"))
        )
        .where(
            (col("neighbors") >= _MIN_NEIGHBORS)
            & (round_for_comparison(col("ratio")) > factor)
        )
    )


def audit_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness per year, to check whether latest-year reports are reliable.

    ``started`` counts countries with values this year but not the previous year, and ``stopped``
    the reverse. ``coverage_pct`` is the share of the previous year's generation that came from
    countries still reporting this year.
    """
    totals = compute_country_totals(
        read_star(spark, data_dir).with_values("electricity_twh")
    )
    current = totals.select(
        "country_name", "year", col("total_modeled_twh").alias("twh")
    )
    previous = current.withColumn("year", col("year") + 1).withColumnRenamed(
        "twh", "earlier"
    )
    covered_twh = when(isnotnull("twh"), col("earlier"))
    return (
        current.join(previous, ["country_name", "year"], "full")
        .groupBy("year")
        .agg(
            count("twh").alias("countries"),
            count_if(isnull("earlier")).alias("started"),
            count_if(isnull("twh")).alias("stopped"),
            percentage(zeroifnull(F.sum(covered_twh)), F.sum("earlier")).alias(
                "coverage_pct"
            ),
        )
        .where(col("countries") > 0)
    )
