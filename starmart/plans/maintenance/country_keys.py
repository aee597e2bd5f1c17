"""Maintain the country dimension and the fact table's foreign keys to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_if, zeroifnull

from starmart.operators import scd2
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.audits.versions import find_facts_outside_validity
from starmart.plans.energy import COUNTRY_COLUMNS, COUNTRY_SCD2_SPEC
from starmart.plans.inputs import read_star, read_table
from starmart.plans.load import staging
from starmart.plans.load.dimensions import build_band_snapshots
from starmart.scratch import materialize
from starmart.sources.warehouse import Table, Warehouse

LAST_MERGE = Table("dw.dim_country_last_merge")
KEY_CHANGES = Table("dw.dim_country_key_changes")


def merge_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Merge newer snapshots into the SCD2 dimension; return each version with its merge outcome.

    Nothing is published unless keys stay unique and each country has exactly one current version.
    """
    load = warehouse.load()
    dim_country = load.read(tables.DIM_COUNTRY)
    load.write(
        LAST_MERGE, scd2.merge_dimension(dim_country, snapshots, COUNTRY_SCD2_SPEC)
    )
    merged = load.read(LAST_MERGE)
    run_concurrently(
        load.spark,
        lambda: load.write(tables.DIM_COUNTRY, merged),
        lambda: _require_one_current_version(merged),
    )
    load.publish()
    return merged


def reassign_surrogate_keys(
    warehouse: Warehouse, dim_country: DataFrame, fact: DataFrame
) -> None:
    """Assign consecutive keys in name order and publish the rekeyed dimension and fact together.

    Orphaned fact rows get a null key, since their old key could accidentally match another version.
    """
    load = warehouse.load()
    sort_columns = [*COUNTRY_COLUMNS, "start_year", "end_year", "country_key"]
    numbered = number_rows(dim_country, sort_columns, "new_country_key")
    load.write(KEY_CHANGES, numbered.select("country_key", "new_country_key"))

    def apply_new_keys(df: DataFrame, columns: list[str]) -> DataFrame:
        return df.withColumn("country_key", col("new_country_key")).select(*columns)

    mapped_fact = lookup_join(fact, load.read(KEY_CHANGES), ["country_key"], "left")
    *_, rows_before = run_concurrently(
        load.spark,
        lambda: load.write(
            tables.DIM_COUNTRY, apply_new_keys(numbered, dim_country.columns)
        ),
        lambda: load.write(
            tables.UNCHECKED_FACT, apply_new_keys(mapped_fact, fact.columns)
        ),
        fact.count,
    )
    rows_after = load.read(tables.FACT).count()
    if rows_after != rows_before:
        raise ValueError(
            f"New keys would turn {rows_before} fact rows into {rows_after}"
        )
    load.publish()


def country_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stored_through: int = 2015,
) -> DataFrame:
    """Merge the extract's newer years into the country dimension, preserving surrogate keys.

    If the dimension does not exist, it is first built from the years through ``stored_through``.
    """
    country_years = staging.deduplicate_country_years(
        staging.read_staged(spark, data_dir)
    )
    snapshots = materialize(build_band_snapshots(country_years))
    warehouse = Warehouse(spark, location)
    if tables.DIM_COUNTRY not in warehouse:
        initial_snapshots = snapshots.where(col("year") <= stored_through)
        warehouse.replace(
            tables.DIM_COUNTRY,
            scd2.build_dimension(initial_snapshots, COUNTRY_SCD2_SPEC),
        )
    return merge_snapshots(warehouse, snapshots)


def surrogate_rekey(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rekey the country dimension and fact table; return the key mapping with fact totals."""
    warehouse = Warehouse(spark, location)
    dim_country = read_table(spark, data_dir, "dim_country")
    reassign_surrogate_keys(
        warehouse, dim_country, read_table(spark, data_dir, "fact_energy_generation")
    )
    fact_totals = (
        warehouse.read(tables.FACT)
        .groupBy(col("country_key").alias("new_country_key"))
        .agg(
            count("*").alias("fact_rows"),
            F.sum("electricity_twh").alias("electricity_twh"),
        )
    )
    return (
        warehouse.read(KEY_CHANGES)
        .join(fact_totals, "new_country_key", "left")
        .select(
            col("country_key").alias("old_country_key"),
            "new_country_key",
            zeroifnull("fact_rows").alias("fact_rows"),
            "electricity_twh",
        )
    )


def fact_version_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rewrite the fact table so each row references the country version valid in its year.

    Totals by country don't change, but reports by band do. Rows with no valid version keep their
    existing key.
    """
    load = Warehouse(spark, location).load()
    star = read_star(spark, data_dir)
    dates = broadcast(star.dimension("dim_date"))
    join_keys = ["date_key", "country_key"]
    key_mapping = (
        find_facts_outside_validity(star)
        .join(dates, "year")
        .select(*join_keys, "valid_country_key")
    )
    repaired = (
        lookup_join(star.fact, materialize(key_mapping), join_keys, "left")
        .withColumn("country_key", coalesce("valid_country_key", "country_key"))
        .select(*star.fact.columns)
    )
    load.write(tables.UNCHECKED_FACT, repaired)
    load.publish()
    return load.read(tables.FACT)


def _require_one_current_version(dim_country: DataFrame) -> None:
    current_counts = dim_country.groupBy(*COUNTRY_COLUMNS).agg(
        count_if("is_current").alias("current_versions")
    )
    violation = current_counts.where(col("current_versions") != 1).first()
    if violation:
        raise ValueError(
            f"Every country needs exactly one current version, unlike {violation}"
        )
