"""Bitemporal queries on the revision feed: point-in-time joins, as-of totals and value history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hour,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    unix_date,
    when,
)

from starmart.operators.intervals import join_valid_versions
from starmart.operators.reshape import unpivot
from starmart.operators.timelines import value_history
from starmart.plans.energy import COUNTRY_SCD2_SPEC, FACT_NATURAL_KEY, REVISION_ORDER
from starmart.plans.inputs import read_table

QUARTERLY_CUTOFFS = (date(2026, 4, 1), date(2026, 7, 1), date(2026, 10, 1))


def filter_complete_revisions(revisions: DataFrame) -> DataFrame:
    """Drop revisions with a null in any natural key column. Also supports streaming DataFrames."""
    for column in FACT_NATURAL_KEY:
        revisions = revisions.where(isnotnull(column))
    return revisions


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each revision to the country versions that were valid in its year."""
    feed = read_table(spark, data_dir, "observation_revisions")
    revisions = feed.select(
        "revision_id", *FACT_NATURAL_KEY, "electricity_twh"
    ).distinct()
    versions = read_table(spark, data_dir, "dim_country")
    return join_valid_versions(revisions, versions, COUNTRY_SCD2_SPEC).select(
        "revision_id",
        "country_key",
        *FACT_NATURAL_KEY,
        "electricity_twh",
        *COUNTRY_SCD2_SPEC.tracked
    )


def figures_as_of(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = QUARTERLY_CUTOFFS
) -> DataFrame:
    """Reconstruct the revised totals as of the start of each cutoff date.

    Arrival time determines which revisions are visible, and revision time which of them is latest.
    A single aggregation selects the latest revision per natural key for all cutoffs.
    """

    def get_value_as_of(cutoff: date) -> Column:
        received_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
        latest_revision = F.max(
            when(received_before_cutoff, struct(*REVISION_ORDER, "electricity_twh"))
        )
        return latest_revision["electricity_twh"]

    revisions = filter_complete_revisions(
        read_table(spark, data_dir, "observation_revisions")
    )
    as_of_values = revisions.groupBy(*FACT_NATURAL_KEY).agg(
        array(*map(get_value_as_of, cutoffs)).alias("known")
    )
    columns_by_cutoff = [
        {"known_on": lit(cutoff), "twh": col("known")[index]}
        for index, cutoff in enumerate(cutoffs)
    ]
    return (
        unpivot(as_of_values, ["year", "source_code"], columns_by_cutoff)
        .where(isnotnull("twh"))
        .groupBy("known_on", "year", "source_code")
        .agg(count("*").alias("figures"), F.sum("twh").alias("electricity_twh"))
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 value history per natural key from the revision feed, including retractions."""
    deduplicated = (
        filter_complete_revisions(read_table(spark, data_dir, "observation_revisions"))
        .groupBy(*FACT_NATURAL_KEY, "revised_at")
        .agg(max_by("electricity_twh", "revision_id").alias("electricity_twh"))
    )
    epoch_hour = unix_date(to_date("revised_at")) * 24 + hour("revised_at")
    return value_history(
        deduplicated,
        FACT_NATURAL_KEY,
        "revised_at",
        "electricity_twh",
        time_slice=epoch_hour,
    )
