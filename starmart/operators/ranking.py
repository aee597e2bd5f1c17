"""Ranking and concentration metrics for large groups, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    struct,
)

from starmart.functions.numbers import round_for_comparison
from starmart.scratch import materialize

# Values in one histogram bin are within about 0.4% of each other.
_BINS_PER_LOG_UNIT = 256

# A share is compared with the target fraction to nine decimal places.
_FRACTION_TOLERANCE = 5e-10


def ranking_order(member_col: str, value_col: str) -> list[Column]:
    """Return the ranking sort order: value descending, nulls last, then member ascending."""
    return [round_for_comparison(col(value_col)).desc_nulls_last(), asc(member_col)]


def top_per_period(
    totals: DataFrame, period_col: str, member_col: str, value_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` members of each period, with their ``rank`` and ``previous_rank``.

    ``totals`` must have one non-null value per period and member. ``previous_rank`` is the rank
    among all members of the previous period, or null if the member was absent. It is computed by
    counting higher-ranked members, so only the top ``k`` per period are ranked or broadcast.
    """
    totals = materialize(totals)
    # Spark pushes the row_number limit down to each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(period_col).orderBy(*ranking_order(member_col, value_col))
    )
    top_k = totals.withColumn("rank", rank).where(col("rank") <= k)

    sort_key = struct(-round_for_comparison(col(value_col)), col(member_col))
    lagged = totals.select(
        (col(period_col) + 1).alias(period_col), member_col, sort_key.alias("_standing")
    )
    top_k_lagged = lagged.join(
        broadcast(top_k.select(period_col, member_col)), [period_col, member_col]
    )
    previous_sort_keys = lagged.select(period_col, col("_standing").alias("_rival"))
    previous_ranks = (
        previous_sort_keys.join(broadcast(top_k_lagged), period_col)
        .where(col("_rival") <= col("_standing"))
        .groupBy(period_col, member_col)
        .agg(count("*").alias("previous_rank"))
    )
    return top_k.join(broadcast(previous_ranks), [period_col, member_col], "left")


def concentration(
    totals: DataFrame, group_cols: Sequence[str], value_col: str, fraction: float
) -> DataFrame:
    """Measure how concentrated each group's positive values are in its largest members.

    Returns the number of ``members``, their ``total``, the ``largest_fraction``, the sum of squared
    shares (Herfindahl index) as ``concentration_index``, and the minimum ``members_needed`` to
    reach ``fraction`` of the total. A histogram locates the narrow cutoff bin, so only that bin's
    distinct values are sorted. There must be few groups, since one row per group is broadcast.
    """
    group_cols = list(group_cols)
    amount = col(value_col)
    binned = materialize(totals.select(*group_cols, value_col)).withColumn(
        "_bin", floor(log(amount) * _BINS_PER_LOG_UNIT)
    )
    histogram = binned.groupBy(*group_cols, "_bin").agg(
        count("*").alias("_count"),
        F.sum(amount).alias("_sum"),
        F.sum(amount * amount).alias("_squares"),
        F.max(amount).alias("_max"),
    )
    group_window = Window.partitionBy(*group_cols)
    total = F.sum("_sum").over(group_window)
    cutoff_bins = (
        histogram.select(
            *group_cols,
            "_bin",
            F.sum("_count").over(group_window).alias("members"),
            total.alias("total"),
            (F.max("_max").over(group_window) / total).alias("largest_fraction"),
            (F.sum("_squares").over(group_window) / total / total).alias(
                "concentration_index"
            ),
            _sum_above(col("_count"), group_cols, "_bin").alias("_taken"),
            (
                total * (fraction - _FRACTION_TOLERANCE)
                - _sum_above(col("_sum"), group_cols, "_bin")
            ).alias("_lacking"),
        )
        .where(col("_lacking") > 0)
        .withColumn("_lowest", F.min("_bin").over(group_window))
        .where(col("_bin") == col("_lowest"))
    )

    output_cols = [
        *group_cols,
        "members",
        "total",
        "largest_fraction",
        "concentration_index",
    ]
    value_counts = (
        binned.join(broadcast(cutoff_bins), [*group_cols, "_bin"])
        .groupBy(*output_cols, "_taken", "_lacking", value_col)
        .agg(count("*").alias("_count"))
    )
    remaining_amount = col("_lacking") - _sum_above(
        amount * col("_count"), group_cols, value_col
    )
    needed_count = greatest(lit(0), least("_count", ceil(remaining_amount / amount)))
    return (
        value_counts.withColumn("_needed", needed_count)
        .groupBy(*output_cols)
        .agg((F.max("_taken") + F.sum("_needed")).alias("members_needed"))
    )


def _sum_above(value: Column, group_cols: Sequence[str], order_col: str) -> Column:
    """Sum ``value`` over the rows in the same group that have a higher ``order_col``."""
    window = Window.partitionBy(*group_cols).orderBy(desc(order_col))
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
