"""Time series reports on yearly generation per country and source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lag, lit, struct

from starmart.functions.numbers import round_for_comparison, snap_to_zero
from starmart.operators.measures import total
from starmart.operators.series import SeriesSpec, interpolate_gaps, linear_trend
from starmart.operators.star import StarSchema
from starmart.plans.inputs import read_star

GENERATION_SERIES = SeriesSpec(
    ("country_name", "source_code"), "year", "electricity_twh"
)

_MIN_TREND_POINTS = 3


def build_generation_series(
    star: StarSchema, together: str | None = "country_name"
) -> DataFrame:
    """Build the generation time series, partitioned by default for per-country windows.

    Years with only null values are dropped and count as gaps; zeros are kept.
    """
    totals = star.aggregate_across(
        "source_code",
        ["country_name", "year"],
        together,
        electricity_twh=total("electricity_twh"),
    )
    return totals.where(isnotnull("electricity_twh")).select(*GENERATION_SERIES.columns)


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with year-over-year growth, five-year moving average and running total."""
    return build_generation_series(read_star(spark, data_dir)).withColumns(
        {
            "growth_factor": GENERATION_SERIES.growth(),
            "mean_5y_twh": GENERATION_SERIES.moving_mean(5),
            "cumulative_twh": GENERATION_SERIES.running_total(),
        }
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing years within each series and interpolate their values."""
    gaps = interpolate_gaps(
        build_generation_series(read_star(spark, data_dir)), GENERATION_SERIES
    )
    return gaps.withColumnsRenamed(
        {
            "previous_period": "previous_year",
            "next_period": "next_year",
            "electricity_twh": "estimated_twh",
        }
    )


def generation_trend_forecast(
    spark: SparkSession, data_dir: str, lookback_years: int = 10
) -> DataFrame:
    """Fit a linear trend to the most recent years of each series and forecast one year ahead."""
    trends = linear_trend(
        build_generation_series(read_star(spark, data_dir)),
        GENERATION_SERIES,
        lookback_years,
    )
    return trends.where(col("points") >= _MIN_TREND_POINTS).select(
        *GENERATION_SERIES.keys,
        "points",
        snap_to_zero(col("slope")).alias("slope_twh"),
        col("next_period").alias("forecast_year"),
        snap_to_zero(greatest("next_value", lit(0.0))).alias("forecast_twh"),
    )


def leading_source_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a country's largest source of electricity changed."""
    leader_series = SeriesSpec(("country_name",), "year", "leader_twh")
    twh = col("electricity_twh")
    candidate = struct(
        -round_for_comparison(twh),
        col("source_code").alias("to_source"),
        twh.alias("leader_twh"),
    )
    return (
        build_generation_series(read_star(spark, data_dir))
        .where(twh > 0)
        .groupBy("country_name", "year")
        .agg(F.min(candidate).alias("leader"))
        .select(
            "country_name",
            "year",
            lag("year").over(leader_series.in_time).alias("previous_year"),
            lag("leader.to_source").over(leader_series.in_time).alias("from_source"),
            "leader.to_source",
            "leader.leader_twh",
        )
        .where(col("from_source") != col("to_source"))
    )
