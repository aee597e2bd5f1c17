"""Global running totals without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from starmart.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows in ascending ``order_cols``.

    Rows are range-partitioned, then materialized because the partition bounds are sampled. Each
    partition computes a local running total and adds the total of earlier partitions as an offset.
    There is one offset row per shuffle partition, which bounds both their window and broadcast.
    """
    repartitioned = df.repartitionByRange(*order_cols)
    partitioned = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    totals = partitioned.groupBy("_range").agg(F.sum(weight).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    offsets = totals.select("_range", offset.alias("_shift"))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumn(output_col, col("_shift") + F.sum(weight).over(window) - weight)
        .drop("_range", "_shift")
    )
