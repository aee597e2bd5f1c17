"""Size checks. 'Small' always means within ``spark.sql.autoBroadcastJoinThreshold``."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import BooleanType, NumericType

_FIELD_BYTES = 8
_MAX_BROADCAST_ROWS = 512_000_000


def is_small_by_stats(df: DataFrame) -> bool:
    """Return whether ``df`` is small according to plan statistics, without running a Spark job."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return int(plan.stats().sizeInBytes()) <= _get_broadcast_threshold(df)


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined size of the source tables of ``df`` is small."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return sum(sizes) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small, checking plan statistics first and then measuring it.

    Statistics ignore filters, so a large dimension filtered to one country still looks large.
    Measuring can avoid shuffling the much larger side of the join, and stops early once the row
    count exceeds what could fit.
    """
    threshold = _get_broadcast_threshold(df)
    if threshold <= 0 or is_small_by_stats(df):
        return threshold > 0
    max_rows = min(threshold // _fixed_row_bytes(df), _MAX_BROADCAST_ROWS)
    return df.offset(max_rows).isEmpty() and _measure_size_bytes(df) <= threshold


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan has no shuffle or Python step, so reads are cheap and keep order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search(r"\bExchange\b|Python|InArrow|InPandas", plan)


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` so that a write produces a few well-sized files.

    The rebalance hint splits large groups across tasks. It is skipped for small inputs, which it
    would coalesce into a single task that opens every output file sequentially.
    """
    if has_small_inputs(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so expensive work does not run in one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if has_small_inputs(df) else df


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fixed_row_bytes(df: DataFrame) -> int:
    return _FIELD_BYTES * (len(df.columns) + 1)


def _measure_size_bytes(df: DataFrame) -> int:
    variable_widths = [
        zeroifnull(octet_length(df[field.name].cast("string")))
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]
    row_bytes = sum(variable_widths, lit(_fixed_row_bytes(df)))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
