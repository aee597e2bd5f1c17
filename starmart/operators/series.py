"""Operators that process many time series at once.

Inputs have at most one point per series and period, so window partitions are bounded by the number
of periods, regardless of the source row count. Periods are integers and may have gaps.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    dense_rank,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    shiftright,
    size,
    sort_array,
)

from starmart.functions.numbers import positive_or_null


@dataclass(frozen=True)
class SeriesSpec:
    """The key, period and value column names of a time series."""

    keys: tuple[str, ...]
    period: str
    value: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The key, period and value columns of a data point."""
        return (*self.keys, self.period, self.value)

    @property
    def whole(self) -> WindowSpec:
        """An unordered window over all points of a series."""
        return Window.partitionBy(*self.keys)

    @property
    def in_time(self) -> WindowSpec:
        """A window over a series, ordered by period."""
        return self.whole.orderBy(self.period)

    def peak(self) -> Column:
        """Return the maximum value of the series."""
        return F.max(self.value).over(self.whole)

    def growth(self) -> Column:
        """Return the ratio to the prior period's value; null if that is missing or not positive."""
        previous_value = F.max(self.value).over(self.in_time.rangeBetween(-1, -1))
        return col(self.value) / positive_or_null(previous_value)

    def moving_mean(self, periods: int) -> Column:
        """Return the mean over the last ``periods`` periods, including this one, ignoring gaps."""
        return avg(self.value).over(
            self.in_time.rangeBetween(1 - periods, Window.currentRow)
        )

    def running_total(self) -> Column:
        """Return the cumulative sum up to and including the current period."""
        return F.sum(self.value).over(self.in_time)


def trailing_periods(points: DataFrame, series: SeriesSpec, periods: int) -> DataFrame:
    """Filter each series to its last ``periods`` periods, adding its latest as ``last_period``."""
    with_last_period = points.withColumn(
        "last_period", F.max(series.period).over(series.whole)
    )
    return with_last_period.where(col(series.period) > col("last_period") - periods)


def mark_evenly(
    points: DataFrame,
    series: SeriesSpec,
    target: int,
    name: str,
    *,
    with_last: bool = False
) -> DataFrame:
    """Add a boolean column ``name`` flagging every k-th period of each series, from the first.

    The stride k is the series' distinct period count divided by ``target``, rounded down with a
    minimum of 1. If ``with_last`` is set, the last period is also flagged.
    """
    index = col("_index")
    length = F.max(index).over(series.whole) + 1
    on_stride = index % greatest(floor(length / target), lit(1)) == 0
    return (
        points.withColumn("_index", dense_rank().over(series.in_time) - 1)
        .withColumn(name, on_stride | (index == length - 1) if with_last else on_stride)
        .drop("_index")
    )


def interpolate_gaps(points: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return one linearly interpolated row for each missing period within a series.

    ``previous_period`` and ``next_period`` are the observed periods on either side of the gap.
    """
    period = col(series.period)
    left = col("previous_period")
    right = col("next_period")
    gaps = points.select(
        *series.keys,
        lag(series.period).over(series.in_time).alias("previous_period"),
        lag(series.value).over(series.in_time).alias("_from"),
        period.alias("next_period"),
        col(series.value).alias("_to"),
    ).where(right - left > 1)
    estimate = col("_from") + (col("_to") - col("_from")) * (period - left) / (
        right - left
    )
    return gaps.withColumn(
        series.period, explode(sequence(left + 1, right - 1))
    ).select(*series.keys, period, left, right, estimate.alias(series.value))


def with_neighbor_median(
    points: DataFrame, series: SeriesSpec, radius: int
) -> DataFrame:
    """Add the count and exact median of the other values within ``radius`` periods of a point."""
    preceding, following = (
        collect_list(series.value).over(series.in_time.rangeBetween(*frame))
        for frame in ((-radius, -1), (1, radius))
    )
    count = size("_around")
    lower, upper = (get("_around", shiftright(n, 1)) for n in (count - 1, count))
    return (
        points.withColumn("_around", sort_array(concat(preceding, following)))
        .withColumns({"neighbors": count, "neighbor_median": (lower + upper) / 2})
        .drop("_around")
    )


def linear_trend(points: DataFrame, series: SeriesSpec, periods: int) -> DataFrame:
    """Fit a least-squares line to the last ``periods`` periods of each series.

    Returns the ``points`` count, the ``slope``, and the forecast ``next_value`` at ``next_period``.
    """
    recent_points = trailing_periods(points, series, periods)
    next_period = col("last_period") + 1
    # Measure time relative to the next period so that the intercept is the forecast.
    offset = col(series.period) - next_period
    return recent_points.groupBy(*series.keys).agg(
        F.count("*").cast("int").alias("points"),
        regr_slope(series.value, offset).alias("slope"),
        F.max(next_period).alias("next_period"),
        regr_intercept(series.value, offset).alias("next_value"),
    )
