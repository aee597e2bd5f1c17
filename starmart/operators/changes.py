"""Upserts, key-based replacement and table reconciliation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starmart.operators.duplicates import get_latest_per_key
from starmart.operators.joins import has_hot_keys, null_safe_lookup_join
from starmart.operators.sizing import fits_broadcast, repartition_for_write

# Target rows per hash bucket of a partition value, small enough for a task to sort in memory.
_SLICE_ROWS = 750_000


def replace_by_key(
    target: DataFrame, keys_df: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Remove the target rows that match ``keys_df`` and append the replacements.

    This covers updates, inserts (a key not in the target) and deletes (a key without a
    replacement). Key matching is null-safe, and the operation is idempotent.
    """
    unchanged = null_safe_lookup_join(target, keys_df, keys_df.columns, "left_anti")
    return unchanged.unionByName(replacements.select(*target.columns))


def replace_and_repartition(
    target: DataFrame, keys_df: DataFrame, replacements: DataFrame, partition_col: str
) -> DataFrame:
    """Apply ``replace_by_key`` and repartition by ``partition_col``, one of the key columns.

    If the keys are too large to broadcast, they are shuffled with the rows into the same hash
    buckets of each partition value, so one shuffle handles both matching and repartitioning. A
    salted join is then only needed for hot keys.
    """
    key_cols = [
        partition_col,
        *(name for name in keys_df.columns if name != partition_col),
    ]
    if fits_broadcast(keys_df.select(struct(*key_cols).alias("_key"))) or has_hot_keys(
        target, key_cols
    ):
        return repartition_for_write(
            replace_by_key(target, keys_df, replacements), partition_col
        )
    partition_sizes = (
        target.select(partition_col)
        .union(keys_df.select(partition_col))
        .groupBy(partition_col)
        .count()
    )
    num_buckets = (
        partition_sizes.agg(F.max("count")).first()[0] or 0
    ) // _SLICE_ROWS + 1

    combined = target.withColumn("_is_new", lit(False)).unionByName(
        replacements.select(*target.columns, lit(True).alias("_is_new"))
    )
    is_replaced = bool_or(isnull("_is_new")).over(
        Window.partitionBy(*key_cols, "_slice")
    )
    return (
        combined.unionByName(keys_df, allowMissingColumns=True)
        .withColumn("_slice", pmod(xxhash64(*key_cols), lit(num_buckets)))
        .repartition(partition_col, "_slice")
        .withColumn("_is_replaced", is_replaced)
        .where(col("_is_new") | ~col("_is_replaced"))
        .select(
            *(col(name).cast(combined.schema[name].dataType) for name in target.columns)
        )
    )


def upsert_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Upsert the layers in order, keeping each key's row from the last layer that contains it.

    Keys must be unique and non-null within a layer. The first layer is assumed to hold most of the
    data, so it is only anti-joined against the keys of the others.
    """
    base, *deltas = layers
    if not deltas:
        return base
    numbered = (
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(deltas)
    )
    changes = reduce(DataFrame.unionByName, numbered)
    latest_changes = (
        get_latest_per_key(changes, keys, ["_layer"]) if len(deltas) > 1 else changes
    )
    unchanged = base.join(changes.select(*keys), list(keys), "left_anti")
    return unchanged.select(*base.columns).unionByName(latest_changes.drop("_layer"))


def reconcile(
    summary: DataFrame,
    detail: DataFrame,
    keys: Sequence[str],
    value: str,
    tolerance: float,
) -> DataFrame:
    """Return the mismatches between two tables with unique, non-null keys.

    ``status`` is 'summary_only', 'detail_only' or 'differs'. Values differ if they are more than
    ``tolerance`` apart or exactly one is null; they are returned as ``summary`` and ``detail``.
    """
    left, right = (
        df.select(*keys, col(value).alias(side), lit(True).alias(f"_in_{side}"))
        for side, df in (("summary", summary), ("detail", detail))
    )
    exceeds_tolerance = F.abs(col("summary") - col("detail")) > tolerance
    status = (
        when(isnull("_in_detail"), "summary_only")
        .when(isnull("_in_summary"), "detail_only")
        .when(exceeds_tolerance | (isnull("summary") != isnull("detail")), "differs")
    )
    joined = left.join(right, list(keys), "full")
    return joined.select(*keys, status.alias("status"), "summary", "detail").where(
        isnotnull("status")
    )
