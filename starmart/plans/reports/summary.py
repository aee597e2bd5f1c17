"""Annual summary table: pre-aggregated generation, so routine reports can skip the star schema."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.changes import reconcile
from starmart.operators.measures import total
from starmart.operators.star import StarSchema
from starmart.plans import tables
from starmart.plans.inputs import read_star
from starmart.sources.warehouse import Load, TableReader, Warehouse

DRIFT_TOLERANCE_TWH = 1e-6


def store_summary(load: Load, star: StarSchema) -> None:
    """Write total generation by year, country and source group to the summary table."""
    totals = star.aggregate_for_storage(
        ["year", "country_name"],
        "source_group",
        tables.ANNUAL_SUMMARY.partition_by,
        electricity_twh=total("electricity_twh"),
    )
    load.write(tables.ANNUAL_SUMMARY, totals, gathered=True)


def read_latest_summary(warehouse: TableReader) -> DataFrame:
    """Read only the summary table's latest year partition, without a shuffle."""
    years = [partition.value for partition in warehouse.parts(tables.ANNUAL_SUMMARY)]
    return warehouse.read(tables.ANNUAL_SUMMARY, partitions=sorted(years)[-1:])


def find_summary_drift(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Reconcile summary and detail totals, returning the mismatched keys with both totals."""
    grain = ["year", "country_name", "source_group"]
    drift = reconcile(summary, detail, grain, "electricity_twh", DRIFT_TOLERANCE_TWH)
    return drift.withColumnsRenamed({"summary": "summary_twh", "detail": "detail_twh"})


def annual_summary_build(
    spark: SparkSession, data_dir: str, location: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Publish total generation by year, country and source group, and return the stored table.

    The load runs twice by default, so the result also demonstrates that it is idempotent.
    """
    warehouse = Warehouse(spark, location)
    for _ in range(num_runs):
        _publish_summary(warehouse, data_dir)
    return warehouse.read(tables.ANNUAL_SUMMARY)


def summary_latest_year(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the summary, then read the latest year's breakdown from that table only."""
    warehouse = Warehouse(spark, location)
    _publish_summary(warehouse, data_dir)
    return read_latest_summary(warehouse)


def _publish_summary(warehouse: Warehouse, data_dir: str) -> None:
    load = warehouse.load()
    store_summary(load, read_star(warehouse.spark, data_dir))
    load.publish()
