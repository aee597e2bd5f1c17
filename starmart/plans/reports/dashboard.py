"""Dashboard datasets that any charting tool can render without further transformation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    row_number,
    when,
)

from starmart.functions.numbers import (
    clamp,
    round_for_comparison,
    fraction_of_peak,
    percentage,
    positive_or_null,
    rounded_percentage,
)
from starmart.operators.measures import mean
from starmart.operators.reshape import trim_grid
from starmart.operators.series import SeriesSpec, mark_evenly, trailing_periods
from starmart.operators.star import StarSchema
from starmart.plans.energy import FOCUS_COUNTRY
from starmart.plans.inputs import read_star
from starmart.plans.reports.generation import (
    compute_country_totals,
    compute_country_trend,
    compute_latest_breakdown,
    get_top_renewable_countries,
)
from starmart.plans.reports.trends import GENERATION_SERIES, build_generation_series

# Chart layout: approximate number of markers per line and year ticks per axis, the step that the
# value axis is rounded up to, and the heatmap's width in years and top-to-bottom row order.
MARKERS = 14
YEAR_TICKS = 8
AXIS_STEP = 10
HEATMAP_YEARS = 30
HEATMAP_SOURCES = (
    "Hydro",
    "Wind",
    "Solar",
    "Biofuel",
    "Other renewable",
    "Nuclear",
    "Gas",
    "Coal",
    "Oil",
)


def mean_shares(star: StarSchema) -> DataFrame:
    """The unweighted mean reported share per country, year and source name."""
    return star.with_values("electricity_share_pct").aggregate(
        ["country_name", "year", "source_name"],
        electricity_share_pct=mean("electricity_share_pct"),
    )


def build_share_grids(star: StarSchema, years: int = HEATMAP_YEARS) -> DataFrame:
    """Build a dense, zero-filled grid of mean shares over each country's last ``years`` years."""
    share_spec = SeriesSpec(("country_name",), "year", "electricity_share_pct")
    shares = star.with_values(share_spec.value).aggregate_across(
        "source_name",
        ["country_name", "year"],
        together="country_name",
        electricity_share_pct=mean(share_spec.value),
    )
    recent_shares = trailing_periods(shares, share_spec, years).drop("last_period")
    grid = trim_grid(recent_shares, "country_name", "source_name", share_spec.value)
    filled_share = coalesce(share_spec.value, lit(0.0))
    return grid.withColumns(
        {
            share_spec.value: filled_share,
            "observed": isnotnull(share_spec.value),
            "intensity": clamp(
                fraction_of_peak(filled_share, share_spec.peak()), 0.0, 1.0
            ),
        }
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute the latest year's KPIs as exactly one row."""
    star = read_star(spark, data_dir).latest("year")
    renewable_twh = col("renewable_twh")
    total_twh = col("total_modeled_twh")
    country_share = rounded_percentage(renewable_twh, positive_or_null(total_twh))
    kpis = compute_country_totals(star).agg(
        count("*").alias("countries"),
        F.sum(total_twh).alias("total_twh"),
        percentage(F.sum(renewable_twh), F.sum(total_twh)).alias("renewable_share"),
        F.max(when(col("country_name") == country, country_share)).alias(
            "focus_renewable_share_pct"
        ),
    )
    # Read the year from the date dimension so it is set even if none of its facts match a country.
    latest_year = star.dimension("dim_date").select(F.max("year")).scalar()
    return kpis.select(latest_year.alias("latest_year"), "*")


def line_chart_data(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Prepare one country's trend chart: scaled points, downsampled markers and year ticks."""
    chart_spec = SeriesSpec(("country_name",), "year", "electricity_twh")
    line_spec = SeriesSpec(("country_name", "source_name"), "year", "electricity_twh")
    axis_max = ceil(greatest(chart_spec.peak(), lit(1.0)) / AXIS_STEP) * float(
        AXIS_STEP
    )
    return (
        compute_country_trend(
            read_star(spark, data_dir).with_values("electricity_twh"), country
        )
        .withColumn("axis_max", axis_max)
        .withColumn("height_fraction", col("electricity_twh") / col("axis_max"))
        .transform(mark_evenly, line_spec, MARKERS, "is_marker")
        .transform(mark_evenly, chart_spec, YEAR_TICKS, "is_tick", with_last=True)
        .drop("country_name")
    )


def bar_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the ranking chart: the top ten in ascending order, scaled to the maximum."""
    twh = col("renewable_twh")
    year_window = Window.partitionBy("year")
    top_countries = get_top_renewable_countries(
        compute_latest_breakdown(read_star(spark, data_dir))
    ).where(twh.isNotNull())
    return top_countries.select(
        row_number()
        .over(year_window.orderBy(round_for_comparison(twh), "country_name"))
        .alias("bar_position"),
        "*",
        fraction_of_peak(twh, F.max(twh).over(year_window)).alias("width_fraction"),
    )


def average_source_shares(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Return one country's mean reported share by year and source."""
    return mean_shares(read_star(spark, data_dir).slice(country_name=country)).drop(
        "country_name"
    )


def share_heatmap(
    spark: SparkSession, data_dir: str, country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Prepare one country's heatmap of source shares over its last thirty years."""
    grid = build_share_grids(read_star(spark, data_dir).slice(country_name=country))
    source_order = array_position(lit(list(HEATMAP_SOURCES)), col("source_name"))
    return grid.select(
        "year",
        "source_name",
        source_order.cast("int").alias("source_order"),
        "electricity_share_pct",
        "intensity",
    ).where(col("source_order") > 0)


def country_share_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the thirty-year grid of source shares for all countries."""
    return build_share_grids(read_star(spark, data_dir))


def series_thinning(
    spark: SparkSession, data_dir: str, markers: int = MARKERS
) -> DataFrame:
    """Downsample each generation series to its chart markers, scaled to the series maximum."""
    return (
        build_generation_series(read_star(spark, data_dir))
        .withColumn(
            "scaled_twh",
            fraction_of_peak(col("electricity_twh"), GENERATION_SERIES.peak()),
        )
        .transform(mark_evenly, GENERATION_SERIES, markers, "is_marker")
        .where("is_marker")
        .drop("is_marker")
    )
