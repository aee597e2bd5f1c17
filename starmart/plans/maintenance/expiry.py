"""Demonstrate that expiry retains only one version of each table across repeated refreshes."""

from collections import Counter
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.operators.reshape import labeled_union
from starmart.plans.energy import DEFAULT_LOAD_TIME
from starmart.plans.inputs import read_extract
from starmart.plans.load.landing import read_delivery
from starmart.plans.load.refresh import (
    REFRESHED_TABLES,
    compute_refresh_totals,
    refresh_warehouse,
)
from starmart.sources.retention import expire_stale_paths
from starmart.sources.warehouse import Table, Warehouse


def read_all_table_versions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all of a table's data files, current and superseded, bypassing the catalog."""
    reader = warehouse.spark.read.schema(warehouse.schema(table))
    return reader.parquet(warehouse.url(table.name), recursiveFileLookup=True)


def warehouse_expire(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Expire stale files during and after a second refresh, and count the rows left in storage.

    The warehouse is loaded from the extract, then refreshed from the delivered files in a run that
    pauses before the fact step. Each table's final ``stored_rows`` should equal its ``row_count``.
    """
    warehouse = Warehouse(spark, location)
    run_id = f"rehearsal-{uuid4().hex}"
    refresh_warehouse(warehouse, read_extract(spark, data_dir), loaded_at)
    freed_bytes = Counter()
    for stop_after in ("dimensions", None):
        refresh_warehouse(
            warehouse, read_delivery(spark, data_dir), loaded_at, run_id, stop_after
        )
        for stale_path in expire_stale_paths(warehouse, grace):
            freed_bytes[stale_path.table] += stale_path.bytes
    storage_stats = {
        table.name: read_all_table_versions(warehouse, table).agg(
            count("*").alias("stored_rows"),
            lit(freed_bytes[table.name]).cast("bigint").alias("freed_bytes"),
        )
        for table in REFRESHED_TABLES
    }
    return compute_refresh_totals(warehouse).join(
        labeled_union(storage_stats, "object_name"), "object_name"
    )
