"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starmart.scratch import materialize


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number in ascending ``order_by`` order, using range partitioning."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    positioned = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    return _apply_block_offsets(
        positioned,
        broadcast(_compute_block_offsets(positioned, ["_range"])),
        output_col,
    ).drop("_range")


def number_records(scan: DataFrame, output_col: str, *, per_file: bool) -> DataFrame:
    """Add ``file_name`` and a 1-based record number, in source order, to a file scan.

    Numbering restarts in each file if ``per_file``; otherwise it runs across files in name order.
    """
    return number_positioned_records(
        with_record_position(scan), output_col, per_file=per_file
    )


def with_record_position(scan: DataFrame) -> DataFrame:
    """Add each record's ``file_name``, file split (``_split``) and read position (``_place``)."""
    return scan.withColumns(
        {
            "file_name": col("_metadata.file_path"),
            "_split": col("_metadata.file_block_start"),
            "_place": monotonically_increasing_id(),
        }
    )


def number_positioned_records(
    records: DataFrame, output_col: str, *, per_file: bool
) -> DataFrame:
    """Number rows derived one-to-one from ``with_record_position``, as ``number_records`` does.

    There is one offset per file split, so Spark's size check decides whether to broadcast them.
    """
    positioned = materialize(records)
    offsets = _compute_block_offsets(
        positioned, ["file_name", "_split"], ["file_name"] if per_file else []
    )
    return _apply_block_offsets(positioned, materialize(offsets), output_col).drop(
        "_split"
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row with the same keys as ``previous``, dropping each group's first row.

    Works like ``lag`` but scales to any group size by using a row-number self-join, not a window.
    """
    numbered = number_rows(df, [*keys, *order_by], "_position")
    lagged = numbered.select(
        *keys,
        (col("_position") + 1).alias("_position"),
        struct(*df.columns).alias("previous"),
    )
    return numbered.join(lagged, ["_position", *keys]).drop("_position")


def _compute_block_offsets(
    positioned: DataFrame, block_cols: list[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-block offsets that convert task-local positions to consecutive row numbers.

    Each block's positions come from a single task. ``positioned`` must be materialized, because
    range boundaries and file splits can change on recomputation.
    """
    block_stats = positioned.groupBy(*block_cols).agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*partition_by).orderBy(*block_cols)
    )
    return block_stats.select(
        *block_cols, (cumulative_rows - col("_last")).alias("_shift")
    )


def _apply_block_offsets(
    positioned: DataFrame, offsets: DataFrame, output_col: str
) -> DataFrame:
    joined = positioned.join(offsets, offsets.columns[:-1])
    return joined.withColumn(output_col, col("_place") + col("_shift")).drop(
        "_place", "_shift"
    )
