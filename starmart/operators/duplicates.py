"""Deduplication by key.

These operators use aggregates instead of windows, so large groups are partially aggregated before
the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from starmart.operators.sizing import fits_broadcast
from starmart.scratch import materialize


def collapse_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key, adding a ``copies`` count and a ``conflicting`` flag.

    Rows conflict if they differ in any column under null-safe comparison. Each non-key column then
    holds its minimum, which should not be relied on. Numeric columns are compared individually,
    which avoids a sort.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in value_cols),
        count("*").alias("copies"),
        greatest(lit(False), *map(_has_multiple_values, value_cols)).alias(
            "conflicting"
        ),
    )


def collapse_rare_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``collapse_copies``, for wide, cheap-to-rescan data with few duplicates.

    Rows with a unique key hash cannot be duplicates, so they skip the shuffle. Falls back to
    shuffling all rows if there are too many duplicate hashes to broadcast.
    """
    key_hash = xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("_hash")).count()
    duplicate_hashes = materialize(counts.where(col("count") > 1).select("_hash"))
    if not fits_broadcast(duplicate_hashes):
        return collapse_copies(df, keys)
    unique_df, candidate_duplicates = (
        df.join(broadcast(duplicate_hashes), key_hash == col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    unique_with_counts = unique_df.withColumns(
        {"copies": lit(1).cast("bigint"), "conflicting": lit(False)}
    )
    return collapse_copies(candidate_duplicates, keys).unionByName(unique_with_counts)


def describe_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_count``, ``distinct_rows`` and ``differing_columns`` for each duplicate key."""
    value_cols = [name for name in df.columns if name not in keys]
    distinct_rows = df.groupBy(*keys, *value_cols).agg(count("*").alias("_copies"))
    return (
        distinct_rows.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            array(
                *(when(_has_multiple_values(name), name) for name in value_cols)
            ).alias("differing_columns"),
        )
        .where(col("row_count") > 1)
        .withColumn("differing_columns", array_compact("differing_columns"))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``. Supports streaming DataFrames."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = F.max(struct(*order_cols, *value_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")


def _has_multiple_values(name: str) -> Column:
    """Build an aggregate that tests for multiple distinct values, counting null as a value."""
    return expr(
        f"count(`{name}`) NOT IN (0, count(*)) OR min(`{name}`) <> max(`{name}`)"
    )
