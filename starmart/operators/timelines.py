"""SCD Type 2 history of a value over continuous time, with support for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)


def value_history(
    events: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    value_col: str,
    time_slice: Column,
) -> DataFrame:
    """Collapse consecutive equal values into SCD Type 2 versions.

    ``events`` must have one row per key and timestamp. Comparisons are null-safe. Each version has
    a ``version_number``, ``valid_from`` and ``valid_to``. It ends when the next one starts; the
    latest is open-ended.

    To avoid processing a hot key in a single task, its events are split by ``time_slice``, a
    truncated timestamp such as the hour. Runs are detected within each slice, then stitched
    together using offsets computed from one summary row per slice.
    """
    keys, slice_keys = list(keys), [*keys, "_slice"]
    window = Window.partitionBy(*slice_keys).orderBy(ts_col)
    state = col("_state")
    runs = (
        events.select(
            *keys, ts_col, time_slice.alias("_slice"), struct(value_col).alias("_state")
        )
        # Otherwise the join below infers this filter on one side only, preventing exchange reuse.
        .where(isnotnull("_slice"))
        .withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .where("_changed")
        .withColumns(
            {"_run": row_number().over(window), "_until": lead(ts_col).over(window)}
        )
    )
    slice_stats = runs.groupBy(*slice_keys).agg(
        count("*").alias("_runs"),
        F.min(ts_col).alias("_first_start"),
        F.min("_until").alias("_second_start"),
        struct(min_by(state[value_col], ts_col)).alias("_first"),
        struct(max_by(state[value_col], ts_col)).alias("_last"),
    )
    slice_offsets = _compute_slice_offsets(slice_stats, Window.partitionBy(*keys))
    return (
        runs.join(slice_offsets, slice_keys)
        .where(col("_run") > col("_carried"))
        .select(
            *keys,
            (col("_versions_so_far") - col("_runs") + col("_run")).alias(
                "version_number"
            ),
            state[value_col].alias(value_col),
            col(ts_col).alias("valid_from"),
            coalesce("_until", "_next_start").alias("valid_to"),
        )
    )


def _compute_slice_offsets(slice_stats: DataFrame, key_window: WindowSpec) -> DataFrame:
    """Add each slice's cumulative version count and the start time of the next version after it.

    ``_carried`` is 1 if the slice's first run continues the last run of the previous slice.
    """
    time_window = key_window.orderBy("_slice")
    later_slices = key_window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = col("_first").eqNullSafe(lag("_last").over(time_window))
    carried = col("_carried")
    first_new_start = when(carried == 1, col("_second_start")).otherwise(
        col("_first_start")
    )
    return slice_stats.withColumn("_carried", is_continuation.cast("int")).withColumns(
        {
            "_versions_so_far": F.sum(col("_runs") - carried).over(time_window),
            "_next_start": F.min(first_new_start).over(later_slices),
        }
    )
