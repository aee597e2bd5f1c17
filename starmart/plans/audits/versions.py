"""Audits of the SCD Type 2 country dimension and the facts that reference it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from starmart.operators.intervals import (
    count_overlaps,
    is_in_validity_range,
    with_version_key,
)
from starmart.operators.measures import row_count
from starmart.operators.star import StarSchema
from starmart.plans.energy import COUNTRY_COLUMNS, COUNTRY_SCD2_SPEC
from starmart.plans.inputs import read_star, read_table
from starmart.scratch import materialize


def find_version_errors(versions: DataFrame) -> DataFrame:
    """Find countries with inverted or overlapping validity ranges, or wrong ``is_current`` flags.

    Gaps between versions are allowed, since a country may not have reported in those years.
    """
    latest = F.max(struct(*COUNTRY_SCD2_SPEC.recency, "is_current"))
    n_current = count_if("is_current")
    country_stats = versions.groupBy(*COUNTRY_COLUMNS).agg(
        count("*").alias("versions"),
        count_if(col("start_year") > col("end_year")).alias("backward_ranges"),
        latest["country_key"].alias("latest_key"),
        when(latest["is_current"], n_current - 1)
        .otherwise(n_current + 1)
        .alias("wrong_flags"),
    )
    # Halve the sum, since each overlapping pair is counted once for each of its two versions.
    pair_count = shiftright(F.sum(col("row_count") * col("overlaps")), 1)
    overlaps = (
        count_overlaps(versions, COUNTRY_COLUMNS, "start_year", "end_year")
        .groupBy(*COUNTRY_COLUMNS)
        .agg(pair_count.alias("overlapping_pairs"))
    )
    return (
        country_stats.join(overlaps, list(COUNTRY_COLUMNS), "left")
        .select(
            *COUNTRY_COLUMNS,
            "versions",
            "backward_ranges",
            coalesce("overlapping_pairs", lit(0)).alias("overlapping_pairs"),
            "latest_key",
            "wrong_flags",
        )
        .where(greatest("backward_ranges", "overlapping_pairs", "wrong_flags") > 0)
    )


def find_facts_outside_validity(star: StarSchema) -> DataFrame:
    """Count facts outside their version's range by key and year, adding ``valid_country_key``."""
    versions = star.dimension("dim_country")
    fact_counts = star.using("dim_date").aggregate(
        ["country_key", "year"], fact_rows=row_count()
    )
    out_of_range = (
        fact_counts.join(versions, "country_key")
        .where(~is_in_validity_range(COUNTRY_SCD2_SPEC))
        .select(
            col("country_key").alias("used_key"), "year", *COUNTRY_COLUMNS, "fact_rows"
        )
    )
    return with_version_key(
        materialize(out_of_range), versions, COUNTRY_SCD2_SPEC
    ).select(
        col("used_key").alias("country_key"),
        "year",
        *COUNTRY_COLUMNS,
        "fact_rows",
        col("country_key").alias("valid_country_key"),
    )


def audit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored country dimension for inverted ranges, overlaps and wrong current flags."""
    return find_version_errors(read_table(spark, data_dir, "dim_country"))


def audit_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that reference a version not valid in their year, and look up the valid one."""
    return find_facts_outside_validity(read_star(spark, data_dir))
