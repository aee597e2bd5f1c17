"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
)

from starmart.operators.sizing import fits_broadcast, is_plain_scan, is_small_by_stats
from starmart.scratch import checkpoint, materialize

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SAMPLE_FRACTION = 0.01

# Salt buckets hash to arbitrary partitions, so each must be much smaller than a partition.
_PIECES_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a smaller ``lookup_df`` that may also grow with the data.

    The lookup table is broadcast if it fits. Otherwise both sides are shuffled, and hot keys are
    salted unless ``df`` is too small for skew to matter. Detecting hot keys takes an extra pass
    over ``df``, so it is materialized first unless it is a plain scan.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A lookup is one of {_JOIN_TYPES}, not {how!r}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    if is_small_by_stats(df):
        return df.join(lookup_df, list(keys), how)
    return _salted_join(
        df if is_plain_scan(df) else materialize(df), lookup_df, keys, how
    )


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a ``lookup_join`` that treats null keys as equal."""
    join_key = struct(*keys).alias("_key")
    keyed_lookup = lookup_df.select("*", join_key).drop(*keys)
    return lookup_join(df.select("*", join_key), keyed_lookup, ["_key"], how).drop(
        "_key"
    )


def with_group_size(df: DataFrame, **keys: str) -> DataFrame:
    """For each ``output_col=key`` argument, add the number of rows with the same ``key`` value.

    Unlike a window count, this never moves a whole group into one task. Keys must not be null.
    """
    result = df
    for output_col, key in keys.items():
        result = lookup_join(
            result, df.groupBy(key).agg(count("*").alias(output_col)), [key]
        )
    return result.select(*df.columns, *keys)


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has enough rows to skew a shuffle partition."""
    return not _find_hot_keys(df, keys).isEmpty()


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key salted across enough tasks, replicating only its lookup rows.

    The salt is derived from the row's position in the scan. This spreads out identical rows too
    and, unlike a random salt, is deterministic when a failed task is retried.
    """
    hot_keys = broadcast(_find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return df.join(lookup_df, list(keys), how)
    is_hot = struct(*keys) == col("_hot_key")
    num_salts = coalesce("_tasks", lit(1))
    salted = df.join(hot_keys, is_hot, "left").select(
        *df.columns,
        pmod(F.hash(monotonically_increasing_id()), num_salts).alias("_salt"),
    )
    replicated_lookup = lookup_df.join(hot_keys, is_hot, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys (including null) that would skew a shuffle, with the task count each needs.

    There are at most a few hot keys per shuffle partition, so the result is safe to broadcast.
    Counts are estimated from a sample, which affects the join's load balance but never its result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(struct(*keys).alias("_hot_key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy("_hot_key").count()
    bucket_size = counts.select(
        F.sum("count") / (num_partitions * _PIECES_PER_PARTITION)
    ).scalar()
    num_salts = ceil(col("count") / bucket_size).cast("int")
    return checkpoint(
        counts.select("_hot_key", num_salts.alias("_tasks")).where(col("_tasks") > 1)
    )
