"""Joins and counts over inclusive period ranges. An inverted range (start > end) is empty."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    try_add,
    try_subtract,
    when,
)

from starmart.operators.joins import lookup_join, null_safe_lookup_join
from starmart.operators.reshape import unpivot
from starmart.operators.scd2 import Scd2Spec, build_dimension
from starmart.scratch import materialize


def is_in_validity_range(spec: Scd2Spec) -> Column:
    """Return a condition that checks if a row's period is within its version's validity range."""
    return col(spec.period).between(col(spec.start), col(spec.end))


def join_valid_versions(
    df: DataFrame, versions: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Join each row to every version of its entity that was valid in the row's period.

    Rows with no valid version are dropped; there is no fallback to an earlier version.
    """
    return lookup_join(df, versions, spec.entity).where(is_in_validity_range(spec))


def with_version_key(df: DataFrame, versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add the surrogate key of the version valid in each row's period, preserving the row count.

    If versions overlap, the highest key is used; if none is valid, the key is null.
    ``known_entity`` flags whether the entity has any versions. Both sides are first deduplicated
    to distinct periods and ranges, so comparisons per entity scale with periods, not rows.
    """
    entity_keys = list(spec.entity)
    lookup_keys = [*spec.entity, spec.period]
    ranges = versions.groupBy(*entity_keys, spec.start, spec.end).agg(
        F.max(spec.key).alias(spec.key)
    )
    version_lookup = (
        df.select(*lookup_keys)
        .distinct()
        .join(ranges, entity_keys)
        .groupBy(*lookup_keys)
        .agg(F.max(when(is_in_validity_range(spec), col(spec.key))).alias(spec.key))
        .withColumn("known_entity", lit(True))
    )
    joined = null_safe_lookup_join(df, materialize(version_lookup), lookup_keys, "left")
    return joined.fillna({"known_entity": False})


def repair_versions(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Rebuild a valid dimension from versions with overlapping, duplicate or inverted ranges.

    Inverted bounds are swapped, and each period resolves to the valid version with the highest key.
    That version can only change at a range boundary, so only periods at or adjacent to a boundary
    are evaluated.
    """
    start = least(spec.start, spec.end)
    end = greatest(spec.start, spec.end)
    normalized = versions.withColumns({spec.start: start, spec.end: end})
    boundaries = array(try_subtract(start, lit(1)), start, end, try_add(end, lit(1)))
    periods = versions.select(
        *spec.entity, explode(boundaries).alias(spec.period)
    ).distinct()
    keyed_periods = with_version_key(periods, normalized, spec)
    snapshots = keyed_periods.join(versions.select(spec.key, *spec.tracked), spec.key)
    return build_dimension(snapshots.drop(spec.key, "known_entity"), spec)


def count_overlaps(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return ``row_count`` and ``overlaps`` (other rows overlapped) per key and distinct range.

    Avoids a self-join: a range overlaps all ranges that start at or before its end, minus those
    that end before its start. Both counts come from one sweep over the distinct ranges' endpoints.
    """
    ranges = (
        df.where(col(start_col) <= col(end_col))
        .groupBy(*keys, start_col, end_col)
        .agg(count("*").alias("row_count"))
    )
    endpoints = unpivot(
        ranges,
        ranges.columns,
        [
            {"_edge": col(start_col), "_is_end": lit(False)},
            {"_edge": col(end_col), "_is_end": lit(True)},
        ],
    )
    sweep_window = Window.partitionBy(*keys).orderBy("_edge", "_is_end")
    is_end = col("_is_end")
    started_count = F.sum(when(is_end, 0).otherwise(col("row_count"))).over(
        sweep_window
    )
    ended_count = F.sum(when(is_end, col("row_count")).otherwise(0)).over(sweep_window)
    return (
        endpoints.withColumn(
            "_term", when(is_end, started_count).otherwise(-ended_count)
        )
        .groupBy(*ranges.columns)
        .agg((F.sum("_term") - 1).alias("overlaps"))
    )
