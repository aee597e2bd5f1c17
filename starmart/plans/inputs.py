"""Schemas and readers for job input tables.

``data_dir`` holds each table as a ``<name>.parquet`` file or directory. It may also be a warehouse
location, so any job that reads the extract or the star schema can run on the output of a refresh.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sizing import repartition_if_small
from starmart.operators.star import Dimension, StarSchema
from starmart.plans import tables
from starmart.sources.warehouse import TableReader, Warehouse

# Explicit schemas avoid reading Parquet footers for schema inference. The extract deliberately has
# none: its schema is controlled upstream, and staging must detect missing columns.
SCHEMAS = {
    "energy_raw": None,
    "energy_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "fact_energy_generation": (
        "date_key BIGINT, country_key BIGINT, source_key BIGINT, electricity_twh DOUBLE, "
        "electricity_share_pct DOUBLE, population DOUBLE, gdp DOUBLE, created_at TIMESTAMP_NTZ"
    ),
    "fact_district_generation": (
        "date_key BIGINT, country_key BIGINT, source_key BIGINT, district_id BIGINT, "
        "electricity_twh DOUBLE, electricity_share_pct DOUBLE, population DOUBLE, gdp DOUBLE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "dim_date": "date_key BIGINT, year INT, decade INT",
    "dim_country": tables.DIM_COUNTRY.columns,
    "dim_energy_source": (
        "source_key BIGINT, source_code STRING, source_name STRING, source_group STRING, "
        "is_renewable BOOLEAN, is_low_carbon BOOLEAN"
    ),
    "observation_revisions": (
        "revision_id BIGINT, country_name STRING, iso_code STRING, year INT, source_code STRING, "
        "electricity_twh DOUBLE, electricity_share_pct DOUBLE, population DOUBLE, gdp DOUBLE, "
        "revised_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, remarks STRING"
    ),
    "query_runs": (
        "run_id BIGINT, benchmark_id BIGINT, query_name STRING, run_no INT, "
        "started_at TIMESTAMP_NTZ, elapsed_ms DOUBLE, rows_returned BIGINT"
    ),
}

STAR_INPUTS = {table.name.removeprefix("dw."): table for table in tables.STAR}
_LOADED_INPUTS = {"energy_raw": tables.RAW, **STAR_INPUTS}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return _read_input(Warehouse(spark, data_dir).snapshot(), name)


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text extract, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(read_table(spark, data_dir, "energy_raw"))


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the star schema's four tables from ``data_dir``."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return _build_star(snapshot, (_read_input(snapshot, name) for name in STAR_INPUTS))


def read_stored_star(reader: TableReader) -> StarSchema:
    """Read the star schema from a load or a warehouse snapshot."""
    return _build_star(reader, map(reader.read, tables.STAR))


def _read_input(reader: TableReader, name: str) -> DataFrame:
    if name in _LOADED_INPUTS and _LOADED_INPUTS[name] in reader:
        return reader.read(_LOADED_INPUTS[name])
    return reader.spark.read.load(
        f"{reader.location}/{name}.parquet", "parquet", SCHEMAS[name]
    )


def _build_star(reader: TableReader, star_tables: Iterable[DataFrame]) -> StarSchema:
    fact_df, dates, countries, sources = star_tables
    dimensions = (
        Dimension("dim_date", dates, "date_key", fixed_size=True),
        Dimension("dim_energy_source", sources, "source_key", fixed_size=True),
        Dimension("dim_country", countries, "country_key"),
    )
    if tables.FACT not in reader:
        return StarSchema(fact_df, dimensions)
    partition_values = [part.value for part in reader.parts(tables.FACT)]
    return StarSchema(fact_df, dimensions, {tables.FACT.partition_by: partition_values})
