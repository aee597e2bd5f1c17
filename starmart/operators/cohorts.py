"""Cohort analysis that groups series by the period in which they first reached a threshold.

The input has one point per series and period, so row counts equal distinct series counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lead, max_by, row_number, when

from starmart.operators.series import SeriesSpec


def align_on_cohort(
    points: DataFrame, series: SeriesSpec, threshold: float
) -> DataFrame:
    """Return each series' points, starting from the first one at or above the threshold.

    Adds ``cohort`` (that first period), ``age`` (periods since then) and ``retained`` (whether the
    point meets the threshold). Series that never reach the threshold are excluded.
    """
    period = col(series.period)
    meets_threshold = col(series.value) >= threshold
    return (
        points.withColumn(
            "cohort", F.min(when(meets_threshold, period)).over(series.whole)
        )
        .where(period >= col("cohort"))
        .withColumns({"age": period - col("cohort"), "retained": meets_threshold})
    )


def retention(points: DataFrame, series: SeriesSpec, threshold: float) -> DataFrame:
    """Compute ``cohort_size`` and the ``retained`` count for each observed ``cohort`` and ``age``.

    This is not a survival curve: a member can churn and return. A member with no point in a period
    is not counted as retained.
    """
    counts = (
        align_on_cohort(points, series, threshold)
        .groupBy("cohort", "age")
        .agg(count_if("retained").alias("retained"))
    )
    # Every member is retained at age 0, so the largest count is the size of the cohort.
    return counts.withColumn(
        "cohort_size", F.max("retained").over(Window.partitionBy("cohort"))
    )


def spells(points: DataFrame, series: SeriesSpec, threshold: float) -> DataFrame:
    """Find the maximal runs of consecutive periods at or above the threshold, numbered per series.

    ``ended_by`` is 'fell_below' if the series has a point right after the spell's ``end``, 'gap' if
    its next point comes later, and 'open' if there is none.
    """
    period = col(series.period)
    # Gaps and islands: period minus row number is constant within a run, so it identifies the run.
    runs = (
        points.withColumn("_next", lead(period).over(series.in_time))
        .where(col(series.value) >= threshold)
        .withColumn("_run", period - row_number().over(series.in_time))
        .groupBy(*series.keys, "_run")
        .agg(
            F.min(period).alias("start"),
            F.max(period).alias("end"),
            max_by("_next", period).alias("_next"),
        )
    )
    ended_by = (
        when(isnull("_next"), "open")
        .when(col("_next") == col("end") + 1, "fell_below")
        .otherwise("gap")
    )
    spell_number = row_number().over(series.whole.orderBy("start"))
    return runs.select(
        *series.keys,
        spell_number.alias("spell_number"),
        "start",
        "end",
        ended_by.alias("ended_by")
    )
