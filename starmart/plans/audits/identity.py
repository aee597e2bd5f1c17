"""Audits for country names and ISO codes that don't map one-to-one.

History is keyed by name and code while reports group by name alone, so a rename splits one country
in the reports and a shared name merges two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from starmart.operators.components import label_connected_pairs
from starmart.operators.intervals import count_overlaps
from starmart.operators.joins import lookup_join, with_group_size
from starmart.plans.energy import COUNTRY_COLUMNS
from starmart.plans.load.staging import filter_countries, read_staged
from starmart.scratch import materialize


def audit_shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple names and names with multiple codes.

    ``concurrent_names`` counts the other names that used the code in overlapping years, which
    distinguishes a real conflict from a rename.
    """
    pairs = materialize(
        filter_countries(read_staged(spark, data_dir))
        .groupBy(*COUNTRY_COLUMNS)
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )
    join_keys = ["iso_code", "first_year", "last_year"]
    overlaps = count_overlaps(pairs, ["iso_code"], "first_year", "last_year").select(
        *join_keys, col("overlaps").alias("concurrent_names")
    )
    shared = with_group_size(
        pairs, names_with_code="iso_code", codes_with_name="country_name"
    ).where(greatest("names_with_code", "codes_with_name") > 1)
    return lookup_join(shared, overlaps, join_keys).select(
        *shared.columns, "concurrent_names"
    )


def country_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked country names and codes into connected components."""
    pairs = materialize(
        filter_countries(read_staged(spark, data_dir))
        .select(*COUNTRY_COLUMNS)
        .distinct()
    )
    components = materialize(
        label_connected_pairs(pairs, "country_name", "iso_code", "group_name")
    )
    return with_group_size(components, group_size="group_name")
