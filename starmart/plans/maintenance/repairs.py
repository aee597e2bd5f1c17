"""Repair the SCD2 history and fact grain of an externally loaded star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, isnull, struct

from starmart.operators.intervals import join_valid_versions, repair_versions
from starmart.operators.joins import lookup_join
from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_SCD2_SPEC,
    COUNTRY_YEAR_COLUMNS,
    FACT_KEYS,
    FACT_MEASURES,
)
from starmart.plans.inputs import SCHEMAS, read_star, read_table
from starmart.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Load, Table, Warehouse

FACTS_WITHOUT_VERSION = Table("quarantine.facts_without_version")
FACTS_WITHOUT_KEY = Table("quarantine.district_facts_without_key")

_REPAIRED_FACT = replace(tables.FACT, columns=SCHEMAS["fact_energy_generation"])


@scratch_scope()
def repair_history(load: Load, star: StarSchema) -> None:
    """Write the repaired country history and rekey each fact row to the version valid in its year.

    Rows with no valid version are quarantined with their original keys. If there are no such rows,
    the quarantine table from an earlier repair is left unchanged.
    """
    join_keys = ["date_key", "country_key"]
    fact = star.fact
    repaired_versions = repair_versions(
        star.dimension("dim_country"), COUNTRY_SCD2_SPEC
    )
    load.write(tables.DIM_COUNTRY, repaired_versions)
    versions = load.read(tables.DIM_COUNTRY).withColumnRenamed("country_key", "new_key")
    distinct_key_star = star.using("dim_date", "dim_country").with_fact(
        fact.select(*join_keys).distinct()
    )
    key_mapping = join_valid_versions(
        distinct_key_star.flatten(*join_keys, *COUNTRY_YEAR_COLUMNS),
        versions,
        COUNTRY_SCD2_SPEC,
    )
    joined = materialize(
        lookup_join(
            fact,
            materialize(key_mapping.select(*join_keys, "new_key")),
            join_keys,
            "left",
        )
    )

    rekeyed = joined.where(isnotnull("new_key")).withColumn(
        "country_key", col("new_key")
    )
    unmatched = joined.where(isnull("new_key")).select(*fact.columns)
    _, rows_before, unmatched_count = run_concurrently(
        load.spark,
        lambda: load.write(tables.UNCHECKED_FACT, rekeyed.select(*fact.columns)),
        fact.count,
        unmatched.count,
    )
    if unmatched_count or FACTS_WITHOUT_VERSION not in load:
        load.write(FACTS_WITHOUT_VERSION, unmatched)
    if (rows_after := load.read(tables.FACT).count() + unmatched_count) != rows_before:
        raise ValueError(
            f"The repair would turn {rows_before} fact rows into {rows_after}"
        )


def aggregate_district_loads(loads: DataFrame) -> DataFrame:
    """Aggregate district loads to one row per fact key, with district and superseded row counts.

    Each district is deduplicated to its latest load, with ties broken by the greatest measures.
    Generation is summed and the share averaged; population and GDP come from the latest load.
    """
    latest_load = F.max(struct("created_at", *FACT_MEASURES)).alias("newest")
    districts = loads.groupBy(*FACT_KEYS, "district_id").agg(
        latest_load, count("*").alias("loads")
    )
    return districts.groupBy(*FACT_KEYS).agg(
        F.sum("newest.electricity_twh").alias("electricity_twh"),
        avg("newest.electricity_share_pct").alias("electricity_share_pct"),
        *(
            F.max("newest")[name].alias(name)
            for name in ("population", "gdp", "created_at")
        ),
        count("*").alias("districts"),
        F.sum(col("loads") - 1).alias("superseded_rows"),
    )


def country_history_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair the country history, rekey the facts, and return each version with its fact totals."""
    load = Warehouse(spark, location).load()
    repair_history(load, read_star(spark, data_dir))
    load.publish()
    version_totals = (
        load.read(tables.FACT)
        .groupBy("country_key")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("electricity_twh").alias("electricity_twh"),
        )
    )
    return (
        load.read(tables.DIM_COUNTRY)
        .join(version_totals, "country_key", "left")
        .fillna({"fact_rows": 0})
    )


def fact_grain_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the district fact at its declared grain, excluding superseded loads and null keys."""
    load = Warehouse(spark, location).load()
    district_loads = read_table(spark, data_dir, "fact_district_generation")
    has_null_key = greatest(*map(isnull, FACT_KEYS))
    repaired_fact = materialize(
        aggregate_district_loads(district_loads.where(~has_null_key))
    )
    run_concurrently(
        spark,
        lambda: load.write(FACTS_WITHOUT_KEY, district_loads.where(has_null_key)),
        lambda: load.write(_REPAIRED_FACT, repaired_fact),
    )
    load.publish()
    return repaired_fact
