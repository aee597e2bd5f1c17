"""Connected components using iterative joins.

Each iteration links every node to its smallest neighbor and then moves all edges one step toward
the roots, following Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components" (2019). Path lengths halve in each iteration, so even long chains converge quickly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from starmart.operators.joins import lookup_join
from starmart.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest node.

    Roots themselves have no row.
    """
    current_edges = _materialize_edges(edges, *map(col, edges.columns), moved=lit(True))
    while not current_edges.where("moved").isEmpty():
        current_edges = _contract_edges(current_edges.drop("moved"))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def label_connected_pairs(
    pairs: DataFrame, left_col: str, right_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest ``left_col`` value in each pair's connected component.

    Pairs are connected if they share a value in either column.
    """
    hubs = pairs.groupBy(right_col).agg(F.min(left_col).alias("_hub"))
    roots = component_roots(
        lookup_join(pairs, hubs, [right_col]).select(left_col, "_hub")
    )
    with_roots = lookup_join(
        pairs, roots.withColumnRenamed("node", left_col), [left_col], "left"
    )
    return with_roots.select(
        *pairs.columns, coalesce("root", left_col).alias(output_col)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and move its other edges to its parent."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    joined = lookup_join(edges, parents.toDF("high", "high_parent"), ["high"])
    joined = lookup_join(joined, parents.toDF("low", "low_parent"), ["low"], "left")
    is_parent_edge = col("low") == col("high_parent")
    return _materialize_edges(
        joined,
        when(is_parent_edge, col("high")).otherwise(col("high_parent")),
        coalesce("low_parent", "low"),
        moved=~is_parent_edge | isnotnull("low_parent"),
    )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = df.where(src != dst).select(*endpoints, moved.alias("moved"))
    return materialize(
        edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    )
