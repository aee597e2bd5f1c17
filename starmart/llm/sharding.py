"""Partition rows by metadata ranges into shards of equal byte size, using a k-d tree in Spark SQL.

All nodes at a level are split together. Each picks its widest dimension, a single range sort orders
all rows by node and by that dimension, and a prefix sum of row sizes finds the exact weighted
medians. Ties are broken by key, so a skewed value is split like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from starmart.llm.ordering import with_exclusive_prefix_sum
from starmart.scratch import materialize, materialize_result


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: str = "size",
    key: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based position in the shard in key order.

    Specify either ``target_bytes`` per shard or the number of ``shards``. Nodes are split until
    every leaf holds an equal share of the bytes, to within the size of the largest row. All columns
    are sorted once per level, so pass only metadata here and pass the texts to ``write_shards``.

    Numeric, date and timestamp dimensions are ordered by value, and other types by hash. A
    dimension's width is relative to its global range. Nulls sort first and add no width, and a null
    or negative size counts as zero. Every row gets a unique slot, even with a null or duplicate
    key. Small inputs may leave shards empty. The new columns overwrite any with the same names.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards"
        )
    if not dimensions:
        raise ValueError("A k-d tree needs at least one dimension")
    columns = [col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    types = [field.dataType for field in rows.select(*columns).schema]
    points = rows.select(
        struct("*").alias("whole"),
        array(*map(_to_coordinate, columns, types)).alias("point"),
        greatest(col(size).cast("long"), lit(0)).alias("weight"),
        col(key).alias("key"),
        monotonically_increasing_id().alias("row"),
    )

    def compute_assignments() -> DataFrame:
        leaves = _build_shard_tree(
            materialize(points), len(columns), target_bytes, shards
        )
        return _assign_slots(leaves, rows.drop("shard", "slot").columns)

    return materialize_result(rows.sparkSession, compute_assignments)


def write_shards(
    rows: DataFrame, assignments: DataFrame, path: str, key: str = "doc_id"
) -> None:
    """Write full rows to a new Parquet directory partitioned by shard, with files sorted by slot.

    The key must uniquely identify each row. A large shard is written by several tasks.
    """
    positions = assignments.select(key, "shard", "slot")
    joined_df = rows.drop("shard", "slot").join(positions, key, "left")
    sorted_df = joined_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        number = value.cast("double")
        return when(F.abs(number) < float("inf"), number)
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _axis_spreads(dimensions: int) -> Column:
    """Build an aggregate expression for the range (max - min) of a group's points on each axis."""
    coordinates = (col("point")[axis] for axis in range(dimensions))
    return array(*(zeroifnull(F.max(coord) - F.min(coord)) for coord in coordinates))


def _build_shard_tree(
    points: DataFrame, dimensions: int, target_bytes: int | None, shards: int | None
) -> DataFrame:
    """Add each point's leaf ``shard``, dropping a level's tables once the next is materialized."""
    total_bytes, ranges = points.agg(
        zeroifnull(F.sum("weight")), _axis_spreads(dimensions)
    ).first()
    n_leaves = shards or max(1, -(-total_bytes // target_bytes))

    def build_level(depth: int) -> DataFrame:
        if depth == 0:
            # A node is represented by the half-open range [shard, end) of shards in its subtree.
            return points.withColumns({"shard": lit(0), "end": lit(n_leaves)})
        return materialize_result(
            points.sparkSession,
            lambda: _split(build_level(depth - 1), ranges, total_bytes / n_leaves),
        )

    return build_level((n_leaves - 1).bit_length())


def _split(nodes: DataFrame, ranges: list[float], shard_bytes: float) -> DataFrame:
    """Bisect each node's shard range and split its rows at the lower half's byte boundary.

    Byte offsets are cumulative across all nodes, so errors from earlier splits do not accumulate.
    """
    relative_spreads = zip_with(_axis_spreads(len(ranges)), lit(ranges), try_divide)
    split_axes = nodes.groupBy("shard").agg(
        (array_position(relative_spreads, array_max(relative_spreads)) - 1)
        .cast("int")
        .alias("axis")
    )
    projected = nodes.join(materialize(split_axes), "shard").withColumn(
        "value", get("point", "axis")
    )
    with_offsets = with_exclusive_prefix_sum(
        projected, ["shard", "value", "key", "row"], col("weight"), "before"
    )

    start, end = col("shard"), col("end")
    middle = ((start + end + 1) / 2).cast("int")
    is_upper = (middle < end) & (
        col("before") + col("weight") / 2 >= middle * shard_bytes
    )
    child_bounds = {
        "shard": when(is_upper, middle).otherwise(start),
        "end": when(is_upper, end).otherwise(middle),
    }
    return with_offsets.withColumns(child_bounds).select(*nodes.columns)


def _assign_slots(leaves: DataFrame, columns: list[str]) -> DataFrame:
    ranked = materialize(
        with_exclusive_prefix_sum(leaves, ["shard", "key", "row"], lit(1), "rank")
    )
    first_ranks = materialize(
        ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return ranked.join(first_ranks, "shard").select(
        *(col("whole")[name].alias(name) for name in columns),
        "shard",
        (col("rank") - col("first_rank")).alias("slot"),
    )
