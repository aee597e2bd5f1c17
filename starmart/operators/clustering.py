"""Deterministic k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starmart.scratch import checkpoint, materialize

_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 4


def assign_clusters(
    df: DataFrame, id_col: str, vector_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Add a ``cluster_id`` from 0 to ``k`` - 1 to rows with a unique ID and a feature array.

    K-means initialization samples per partition. Rows are therefore partitioned and sorted by
    ``id_col``, with a partition count that depends only on the row count, so the same input gives
    the same assignments on any Spark cluster.
    """
    df = materialize(df)
    row_count = df.count()
    if row_count == 0:
        return df.withColumn("cluster_id", lit(0))
    repartitioned = df.repartition(
        max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION), id_col
    )
    points = checkpoint(repartitioned.sortWithinPartitions(id_col)).withColumn(
        "features", array_to_vector(col(vector_col))
    )
    # Using k initialization steps finds k distinct vectors even if one dominates the data.
    # The block solver, which Spark picks for sparse vectors, fails if there are fewer than k.
    kmeans = KMeans(
        k=k,
        seed=seed,
        initSteps=k,
        maxIter=100,
        solver="row",
        predictionCol="cluster_id",
    )
    return kmeans.fit(points).transform(points).drop("features")


def cluster_centers(assignments: DataFrame, vector_col: str) -> DataFrame:
    """Return each cluster's size as ``members`` and its centroid as ``center``."""
    center = vector_to_array(Summarizer.mean(array_to_vector(col(vector_col))))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("members"), center.alias("center")
    )
