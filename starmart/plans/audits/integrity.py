"""Referential integrity, constraint and control total audits for the stored star schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starmart.operators.constraints import constraint_report
from starmart.operators.measures import total
from starmart.operators.reshape import labeled_union
from starmart.operators.star import Dimension, StarSchema
from starmart.plans.energy import FACT_KEYS
from starmart.plans.inputs import STAR_INPUTS, read_star, read_table

_FACT_ROWS = "fact_rows"

_ORPHAN_FLAGS = {
    "dim_date": "no_date",
    "dim_country": "no_country",
    "dim_energy_source": "no_source",
}


def preaggregate_fact(star: StarSchema) -> StarSchema:
    """Pre-aggregate the fact table in one scan for the foreign key and control total audits.

    Each row represents ``fact_rows`` original rows. All valid date keys are mapped to the earliest
    key in the date dimension.
    """
    dates = star.dimension("dim_date")
    first_date = F.min("date_key").over(Window.partitionBy()).alias("first_date")
    joined = star.fact.join(
        broadcast(dates.select("date_key", first_date)), "date_key", "left"
    )
    groups = joined.withColumn("date_key", coalesce("first_date", "date_key")).groupBy(
        *FACT_KEYS
    )
    total_twh = F.sum("electricity_twh").alias("electricity_twh")
    return star.with_fact(groups.agg(count("*").alias(_FACT_ROWS), total_twh))


def null_key_counts(fact_df: DataFrame) -> DataFrame:
    """Count nulls per foreign key in one row. An empty fact table yields nulls, not a false pass."""
    return fact_df.agg(
        *(_count(fact_df, isnull(key)).alias(f"null_{key}") for key in FACT_KEYS)
    )


def orphan_counts(star: StarSchema) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key for each dimension, in one scan.

    The facts are pre-aggregated by join key before being joined to the growing dimensions.
    """

    def add_match_flag(df: DataFrame, dimension: Dimension) -> DataFrame:
        keys_df = dimension.rows.select(dimension.key, lit(True).alias(dimension.name))
        lookup_df = broadcast(keys_df) if dimension.fixed_size else keys_df
        return df.join(lookup_df, dimension.key, "left")

    fixed = [dimension for dimension in star.dimensions if dimension.fixed_size]
    growing = [dimension for dimension in star.dimensions if not dimension.fixed_size]
    grain = [
        *(dimension.name for dimension in fixed),
        *(dimension.key for dimension in growing),
    ]
    groups = reduce(add_match_flag, fixed, star.fact).groupBy(*grain)
    flagged = reduce(
        add_match_flag,
        growing,
        groups.agg(_count(star.fact, lit(True)).alias(_FACT_ROWS)),
    )
    count_exprs = (
        zeroifnull(_count(flagged, isnull(dimension.name))).alias(
            f"fact_to_{dimension.name}"
        )
        for dimension in star.dimensions
    )
    return flagged.agg(*count_exprs).unpivot(
        [], None, "relationship_name", "orphan_rows"
    )


def source_totals(star: StarSchema) -> DataFrame:
    """Sum all-time generation per source, including facts whose other keys are unmatched."""
    totals = star.using("dim_energy_source").aggregate(
        ["source_name", "source_group"], total_electricity_twh=total("electricity_twh")
    )
    return totals.withColumn(
        "total_electricity_twh", F.round("total_electricity_twh", 4)
    )


def audit_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null foreign keys in the stored fact table."""
    return null_key_counts(read_table(spark, data_dir, "fact_energy_generation"))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that have no match in each dimension."""
    return orphan_counts(read_star(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan fact rows that reports silently drop, flagging each unmatched dimension."""
    star = read_star(spark, data_dir)
    return (
        star.flag_orphans()
        .withColumnsRenamed(_ORPHAN_FLAGS)
        .select(*star.fact.columns, *_ORPHAN_FLAGS.values())
        .where(greatest(*_ORPHAN_FLAGS.values()))
    )


def audit_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time control totals of generation per energy source."""
    return source_totals(read_star(spark, data_dir))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stored star schema against the constraints enforced at load time."""
    reports = {
        name: constraint_report(read_table(spark, data_dir, name), table.constraints)
        for name, table in STAR_INPUTS.items()
    }
    return labeled_union(reports, "table_name")


def _count(fact_df: DataFrame, condition: Column) -> Column:
    """Build a conditional count of facts, weighted by ``fact_rows`` if they are pre-aggregated."""
    weight = col(_FACT_ROWS) if _FACT_ROWS in fact_df.columns else lit(1)
    return F.sum(when(condition, weight).otherwise(0))
