"""Compare countries by electricity mix: each source's fraction of their total generation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, zeroifnull

from starmart.functions.numbers import euclidean_distance
from starmart.operators.clustering import assign_clusters, cluster_centers
from starmart.operators.measures import total
from starmart.operators.neighbors import nearest_neighbors
from starmart.operators.star import StarSchema
from starmart.plans.energy import SOURCES
from starmart.plans.inputs import read_star
from starmart.plans.reports.generation import pivot_generation_by_source
from starmart.sources.warehouse import Table, Warehouse

MIX_CENTERS = Table("models.energy_mix_centers")


def source_fraction_columns() -> list[Column]:
    """Return each <code>_twh column as a fraction of ``total_twh`` (0 if null), in source order."""
    return [zeroifnull(f"{source.code}_twh") / col("total_twh") for source in SOURCES]


def country_mixes(star: StarSchema) -> DataFrame:
    """Compute each country's ``mix`` over all years, using only rows with positive generation."""
    filtered_star = star.where(col("electricity_twh") > 0)
    totals = pivot_generation_by_source(
        filtered_star, ["country_name"], total_twh=total("electricity_twh")
    )
    return totals.select("country_name", array(*source_fraction_columns()).alias("mix"))


def similar_mix_countries(
    spark: SparkSession, data_dir: str, peers: int = 5
) -> DataFrame:
    """Find each country's exact nearest neighbors by electricity mix."""
    mixes = country_mixes(read_star(spark, data_dir))
    neighbors = nearest_neighbors(mixes, "country_name", "mix", peers)
    return neighbors.withColumnsRenamed({"rank": "peer_rank", "neighbor": "peer_name"})


def energy_mix_clusters(
    spark: SparkSession, data_dir: str, location: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster countries by mix, write the centroids, and return each one's centroid distance."""
    mixes = country_mixes(read_star(spark, data_dir))
    assignments = assign_clusters(mixes, "country_name", "mix", clusters)
    fraction_columns = {
        f"{source.code}_fraction": col("center")[index]
        for index, source in enumerate(SOURCES)
    }
    centroids = Warehouse(spark, location).replace(
        MIX_CENTERS,
        cluster_centers(assignments, "mix")
        .withColumns(fraction_columns)
        .drop("center"),
    )
    distance = euclidean_distance(col("mix"), array(*fraction_columns))
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "country_name", "cluster_id", distance.alias("distance")
    )
