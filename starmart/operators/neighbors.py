"""Exact k-nearest-neighbor join for low-dimensional vectors, without an all-pairs comparison."""

import math
from dataclasses import astuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from starmart.functions.kdtree import KdTree, find_k_nearest
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

_SMALLEST_CELL, _LARGEST_CELL = 256, 100_000

# Together these cap the sample used to build the k-d tree at about a million vectors.
_SAMPLE_PER_CELL, _MAX_CELLS = 16, 65_536

# Prevents floating-point rounding from excluding a neighbor exactly on the search radius.
_RADIUS_MARGIN = 1 + 1e-12


def nearest_neighbors(df: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Return ``rank``, ``neighbor`` and Euclidean ``distance`` of each row's ``k`` nearest others.

    ``id_col`` must hold unique strings. The space is partitioned into cells with similar vector
    counts. Searching a vector's own cell gives a search radius, and only cells within that radius
    are then queried. Duplicate vectors are searched once, so any number of duplicates costs no
    more than ``k`` of them.
    """
    points = materialize(
        df.select(col(id_col).alias("name"), col(vector_col).alias("vector"))
    )
    # A search needs at most k + 1 copies of a vector: the query point and k duplicates.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("name"))
    candidates = materialize(
        points.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1)
    )

    sorted_matches = sort_array(collect_list(struct("distance", "neighbor")))
    closest = (
        _search_cells(candidates, k + 1)
        .groupBy("vector")
        .agg(F.slice(sorted_matches, 1, k + 1).alias("closest"))
    )
    non_self_matches = F.filter(
        "closest", lambda match: match["neighbor"] != col("name")
    )
    return (
        lookup_join(points, materialize(closest), ["vector"])
        .select(
            "name", posexplode(F.slice(non_self_matches, 1, k)).alias("index", "match")
        )
        .select(
            col("name").alias(id_col),
            (col("index") + 1).alias("rank"),
            "match.neighbor",
            "match.distance",
        )
    )


def _search_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` matches per distinct vector from each cell within its search radius."""
    # Broadcast only the raw arrays: unpickling a KdTree would require the package on executors.
    broadcast_tree = candidates.sparkSession.sparkContext.broadcast(
        astuple(_build_partition_tree(candidates))
    )

    @pandas_udf("bigint")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(KdTree(*broadcast_tree.value).locate(np.stack(vectors)))

    def route_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_vectors = cell_pdf.loc[cell_pdf["copy"] == 1, "vector"].to_numpy()
        radii = (
            find_k_nearest(np.stack(cell_pdf["vector"]), np.stack(query_vectors), k)[0][
                :, -1
            ]
            * _RADIUS_MARGIN
        )
        query_idx, cell_ids = KdTree(*broadcast_tree.value).leaves_within(
            np.stack(query_vectors), radii
        )
        return pd.DataFrame(
            {
                "cell": cell_ids,
                "vector": query_vectors[query_idx],
                "radius": radii[query_idx],
            }
        )

    def find_matches(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        query_vectors = queries_pdf["vector"].to_numpy()
        radii = queries_pdf["radius"].to_numpy()
        distances, indexes = find_k_nearest(
            np.stack(cell_pdf["vector"]), np.stack(query_vectors), k, radii
        )
        within_radius = np.isfinite(distances) & (distances <= radii[:, None])
        return pd.DataFrame(
            {
                "vector": query_vectors[within_radius.nonzero()[0]],
                "neighbor": cell_pdf["name"].to_numpy()[indexes[within_radius]],
                "distance": distances[within_radius],
            }
        )

    by_cell = candidates.withColumn("cell", assign_cell("vector")).groupBy("cell")
    queries = by_cell.applyInPandas(
        route_queries, "cell BIGINT, vector ARRAY<DOUBLE>, radius DOUBLE"
    )
    return (
        queries.groupBy("cell")
        .cogroup(by_cell)
        .applyInPandas(
            find_matches, "vector ARRAY<DOUBLE>, neighbor STRING, distance DOUBLE"
        )
    )


def _build_partition_tree(candidates: DataFrame) -> KdTree:
    """Build a k-d tree from a bounded sample. Sampling affects load balance, not the result."""
    count = candidates.count()
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        1, math.ceil(count / _LARGEST_CELL), min(parallelism, count // _SMALLEST_CELL)
    )
    fraction = (
        min(num_cells, _MAX_CELLS) * _SAMPLE_PER_CELL / max(count, _SAMPLE_PER_CELL)
    )
    sample = candidates.select("vector").sample(fraction, seed=0).toArrow()["vector"]
    return KdTree.build(np.array(sample.to_pylist()), leaf_size=_SAMPLE_PER_CELL)
