"""Streaming ingestion that stages and normalizes extract rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.energy import EXTRACT_COLUMNS
from starmart.plans.load.normalized import observations
from starmart.plans.load.staging import filter_countries, standardize_extract
from starmart.sources.warehouse import Table, Warehouse
from starmart.streaming.runner import start_append_stream, read_file_stream

LIVE_OBSERVATIONS = Table("live.energy_source_observations")

EXTRACT_SCHEMA = ", ".join(f"{name} STRING" for name in EXTRACT_COLUMNS)


def read_arrivals(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the raw extract as a stream with all columns typed as strings."""
    return read_file_stream(spark, inbox, EXTRACT_SCHEMA)


def follow_observations(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends observations, using the same transformations as the batch load.

    The stream is stateless: it neither deduplicates rows nor drops late data for old years.
    """
    observations_df = observations(filter_countries(standardize_extract(raw)))
    return start_append_stream(observations_df, warehouse, LIVE_OBSERVATIONS, every)
