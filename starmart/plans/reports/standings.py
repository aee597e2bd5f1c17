"""Yearly country comparisons: rankings, concentration and distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
)

from starmart.operators.measures import mean
from starmart.operators.ranking import concentration, top_per_period
from starmart.operators.reshape import labeled_union
from starmart.operators.star import StarSchema
from starmart.plans.inputs import read_star
from starmart.plans.reports.generation import (
    TOP_COUNTRIES,
    group_totals,
    get_renewable_totals,
)
from starmart.plans.reports.trends import build_generation_series
from starmart.sources.warehouse import Table, Warehouse

PRODUCER_SKETCHES = Table("dw.producer_sketches")

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_LOG_REGISTERS = 14

# A quantile's rank error is at most the number of countries divided by this value.
_QUANTILE_ACCURACY = 1000


def producer_sketches(star: StarSchema) -> DataFrame:
    """Build a HyperLogLog sketch of the producing countries for each source and year."""
    producers = star.where(col("electricity_twh") > 0).flatten(
        "source_code", "year", "decade", "country_name"
    )
    # Names are hashed first because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("country_name"), _SKETCH_LOG_REGISTERS)
    return producers.groupBy("source_code", "year", "decade").agg(
        sketch.alias("sketch")
    )


def estimate_distinct_producers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each source's distinct producers per year and per decade."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_countries")
    by_period = {
        period: sketches.groupBy("source_code", col(period).alias("period_start")).agg(
            estimate
        )
        for period in ("year", "decade")
    }
    return labeled_union(by_period, "period_type").select(
        "source_code", "period_type", "period_start", "approx_countries"
    )


def yearly_renewable_ranking(
    spark: SparkSession, data_dir: str, k: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top ``k`` renewable producers per year, with their previous year's rank."""
    star = read_star(spark, data_dir).with_values("electricity_twh")
    totals = get_renewable_totals(group_totals(star))
    return top_per_period(totals, "year", "country_name", "renewable_twh", k).select(
        "year",
        col("rank").cast("bigint").alias("year_rank"),
        "country_name",
        "renewable_twh",
        "previous_rank",
    )


def generation_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of generation across countries, per year and source."""
    series = build_generation_series(read_star(spark, data_dir), together=None)
    producers = series.where(col("electricity_twh") > 0)
    metrics = concentration(
        producers, ["year", "source_code"], "electricity_twh", fraction=0.8
    )
    return metrics.withColumnsRenamed(
        {
            "members": "producers",
            "total": "total_twh",
            "members_needed": "countries_for_80_pct",
        }
    )


def approx_country_counts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate how many countries produce from each source, per year and per decade.

    Only yearly sketches are stored. Longer periods merge them without rescanning the fact table.
    """
    sketches = producer_sketches(read_star(spark, data_dir))
    return estimate_distinct_producers(
        Warehouse(spark, location).replace(PRODUCER_SKETCHES, sketches)
    )


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of reported shares per year and source, weighting countries equally."""
    percentiles = (10, 50, 90)
    shares = read_star(spark, data_dir).aggregate_across(
        "source_code", ["year", "country_name"], share=mean("electricity_share_pct")
    )
    reported_shares = shares.where(isnotnull("share"))
    quantiles = percentile_approx(
        "share", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return reported_shares.groupBy("year", "source_code").agg(
        count("*").alias("countries"),
        *(quantiles[index].alias(f"p{p}_pct") for index, p in enumerate(percentiles)),
    )
