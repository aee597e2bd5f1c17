"""Models of countries' renewable and solar shares over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    forall,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from starmart.functions.logistic import fit_logistic, logistic, logistic_crossing
from starmart.functions.numbers import clamp, euclidean_distance, percentage
from starmart.operators.effects import two_way_effects
from starmart.plans.energy import ADOPTION_THRESHOLD_PCT
from starmart.plans.inputs import read_star
from starmart.plans.reports.dashboard import mean_shares
from starmart.plans.reports.generation import compute_country_totals

# A three-parameter fit needs this many nonzero years to leave a residual degree of freedom.
_MIN_SOLAR_YEARS = 4


def fit_adoption_curves(
    shares: DataFrame, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Fit a logistic curve per country, given one ``electricity_share_pct`` per country and year.

    ``crossing_year`` is when the fitted curve reaches the threshold, and ``first_year_above`` is
    when the observed share first did. ``stage`` indicates how reliable the estimates are:

    - 'saturating': the midpoint has passed, so ``saturation_pct`` is supported by the data.
    - 'growing': the midpoint is in the future; the growth rate is reliable, but saturation is
      extrapolated. If the data does not constrain it below 100%, saturation and midpoint are null.
    - 'no_fit': the shares are flat or jump, or ``converged`` is false. No curve is returned.
    - 'not_started' and 'too_early': no solar yet, or too few years of it. No curve is returned.

    ``at_bound`` flags fits where a parameter ended on a search bound. A crossing before a
    country's first year is null because no observations support it.
    """
    share = clamp(col("electricity_share_pct"), 0.0, 100.0)
    country_series = shares.groupBy("country_name").agg(
        count("*").cast("int").alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min(when(share >= threshold, col("year"))).alias("first_year_above"),
        count_if(share > 0).alias("solar_years"),
        sort_array(collect_list(struct("year", share.alias("share")))).alias("series"),
    )
    years = col("series.year")
    observed = col("series.share")
    fitted = country_series.withColumn(
        "curve",
        when(col("solar_years") >= _MIN_SOLAR_YEARS, fit_logistic(years, observed)),
    )
    curve_params = level, rate, midpoint = [
        col(f"curve.{p}") for p in ("level", "rate", "midpoint")
    ]
    at_bound = size("curve.at_bound") > 0
    has_curve = col("curve.converged") & forall(
        "curve.at_bound", lambda name: name == "level"
    )
    crossing_year = logistic_crossing(threshold, *curve_params)
    stage = (
        when(col("solar_years") == 0, "not_started")
        .when(col("solar_years") < _MIN_SOLAR_YEARS, "too_early")
        .when(~has_curve, "no_fit")
        .when(at_bound | (midpoint > col("last_year")), "growing")
        .otherwise("saturating")
    )
    residual_norm = euclidean_distance(
        observed, transform(years, lambda year: logistic(year, *curve_params))
    )
    return fitted.select(
        "country_name",
        stage.alias("stage"),
        "points",
        "last_year",
        when(has_curve & ~at_bound, level).alias("saturation_pct"),
        when(has_curve, rate).alias("growth_rate"),
        when(has_curve & ~at_bound, midpoint).alias("midpoint_year"),
        when(has_curve & (crossing_year >= col("first_year")), crossing_year).alias(
            "crossing_year"
        ),
        "first_year_above",
        (residual_norm / sqrt("points")).alias("rmse_pct"),
        "curve.converged",
        at_bound.alias("at_bound"),
    )


def solar_adoption_curves(
    spark: SparkSession, data_dir: str, threshold: float = ADOPTION_THRESHOLD_PCT
) -> DataFrame:
    """Estimate each country's solar saturation and threshold crossing year with a logistic fit."""
    solar_star = read_star(spark, data_dir).slice(source_code="solar")
    return fit_adoption_curves(mean_shares(solar_star), threshold)


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose renewable shares into country and year fixed effects.

    Unlike a simple yearly mean, the year effects control for countries entering or leaving the
    panel.
    """
    total_twh = col("total_modeled_twh")
    share = percentage(col("renewable_twh"), total_twh).alias("share_pct")
    totals = compute_country_totals(read_star(spark, data_dir)).where(total_twh > 0)
    panel = totals.select("country_name", "year", share)
    return two_way_effects(panel, "country_name", "year", "share_pct").select(
        *panel.columns,
        col("entity_effect").alias("country_effect"),
        col("period_effect").alias("year_effect"),
        "residual",
    )
