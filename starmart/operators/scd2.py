"""Type 2 slowly changing dimensions, built from periodic snapshots.

Snapshots have one row per entity and period, so each window partition is bounded by the number of
periods. All windows in this module share a single shuffle by entity.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from starmart.operators.numbering import number_rows
from starmart.scratch import materialize


@dataclass(frozen=True)
class Scd2Spec:
    """Column names of an SCD2 dimension. Versions are valid from ``start`` to ``end`` inclusive."""

    key: str
    entity: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str
    end: str
    current: str = "is_current"

    @property
    def columns(self) -> tuple[str, ...]:
        """The dimension's columns in schema order."""
        return (
            self.key,
            *self.entity,
            *self.tracked,
            self.start,
            self.end,
            self.current,
        )

    @property
    def recency(self) -> tuple[str, ...]:
        """Sort columns that put an entity's latest version last, even if ranges overlap."""
        return (self.end, self.start, self.key)


def number_versions(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add ``new_version_flag`` and its running total, ``version_number``.

    A version starts at an entity's first snapshot and whenever a tracked column differs from the
    previous snapshot, regardless of any gap between them. The comparison is null-safe.
    """
    entity_window = Window.partitionBy(*spec.entity).orderBy(spec.period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tracked_values = struct(*spec.tracked)
    has_changed = ~tracked_values.eqNullSafe(lag(tracked_values).over(entity_window))
    flagged = snapshots.withColumn("new_version_flag", has_changed.cast("int"))
    return flagged.withColumn(
        "version_number", F.sum("new_version_flag").over(running_window)
    )


def validity_ranges(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return each version with its first and last observed period, marking the latest current."""
    last_version = F.max("version_number").over(Window.partitionBy(*spec.entity))
    return (
        number_versions(snapshots, spec)
        .groupBy(*spec.entity, *spec.tracked, "version_number")
        .agg(F.min(spec.period).alias(spec.start), F.max(spec.period).alias(spec.end))
        .withColumn(spec.current, col("version_number") == last_version)
        .drop("version_number")
    )


def build_dimension(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Build the full dimension, assigning surrogate keys from 1 in entity and start order."""
    return _with_surrogate_keys(validity_ranges(snapshots, spec), spec)


def merge_dimension(
    existing: DataFrame, snapshots: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Merge new snapshots into the existing dimension, adding each version's ``merge_action``.

    Existing versions keep their surrogate keys, and new keys continue from the maximum. Snapshots
    at or before the end of an entity's current version are ignored, so the merge is idempotent.
    """
    entity_keys = list(spec.entity)
    start = col(spec.start)
    end = col(spec.end)
    is_current = col(spec.current)
    action_col = "merge_action"
    current_versions = existing.where(is_current)

    # Treat the current version as a snapshot, so the first new snapshot is compared against it.
    baseline = current_versions.select(
        *entity_keys, *spec.tracked, end.alias(spec.period)
    )
    high_watermarks = current_versions.select(*entity_keys, end.alias("_through"))
    new_snapshots = snapshots.join(high_watermarks, entity_keys, "left").where(
        isnull("_through") | (col(spec.period) > col("_through"))
    )
    ranges = validity_ranges(
        baseline.unionByName(new_snapshots.select(*baseline.columns)), spec
    )
    current_keys = current_versions.select(
        *entity_keys, end.alias(spec.start), spec.key, start.alias("_since")
    )
    versions = materialize(
        ranges.join(current_keys, [*entity_keys, spec.start], "left")
    )

    is_unchanged = (end == start) & is_current
    matched = versions.where(isnotnull(spec.key)).withColumns(
        {
            action_col: when(is_unchanged, "unchanged").otherwise("updated"),
            spec.start: col("_since"),
        }
    )
    new_versions = _with_next_surrogate_keys(
        versions.where(isnull(spec.key)), existing, spec
    )
    inserted = new_versions.withColumn(action_col, lit("inserted"))
    expired = existing.where(~is_current).select(
        *spec.columns, lit("unchanged").alias(action_col)
    )
    return expired.unionByName(matched.select(*expired.columns)).unionByName(inserted)


def restate_dimension(
    existing: DataFrame, snapshots: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Rebuild the versions of the entities in ``snapshots``, which must hold their full history.

    A version with the same entity and start as an existing one reuses its surrogate key. The rest
    get new keys that continue from the maximum existing key.
    """
    join_keys = [*spec.entity, spec.start]
    existing_keys = existing.groupBy(*join_keys).agg(F.max(spec.key).alias(spec.key))
    versions = materialize(
        validity_ranges(snapshots, spec).join(existing_keys, join_keys, "left")
    )
    matched = versions.where(isnotnull(spec.key)).select(*spec.columns)
    return matched.unionByName(
        _with_next_surrogate_keys(versions.where(isnull(spec.key)), existing, spec)
    )


def _with_next_surrogate_keys(
    versions: DataFrame, existing: DataFrame, spec: Scd2Spec
) -> DataFrame:
    max_key = existing.select(coalesce(F.max(spec.key), lit(0))).scalar()
    return _with_surrogate_keys(versions, spec).withColumn(
        spec.key, col(spec.key) + max_key
    )


def _with_surrogate_keys(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    numbered = number_rows(versions, [*spec.entity, spec.start], spec.key)
    return numbered.select(*spec.columns)
