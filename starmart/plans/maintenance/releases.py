"""Ingest a new release of the extract that restates some countries and adds new ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from starmart.operators import scd2
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import unpivot
from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_COLUMNS,
    COUNTRY_SCD2_SPEC,
    COUNTRY_YEAR_COLUMNS,
    DEFAULT_LOAD_TIME,
    EXTRACT_COLUMNS,
    FACT_MEASURES,
    FACT_NATURAL_KEY,
    SOURCES,
)
from starmart.plans.inputs import read_stored_star, read_extract
from starmart.plans.load import staging
from starmart.plans.load.dimensions import build_band_snapshots, build_calendar
from starmart.plans.load.fact import fact_rows
from starmart.plans.load.landing import parse_delivery, read_delivery
from starmart.plans.load.normalized import observations
from starmart.plans.load.refresh import run_steps, build_star_steps
from starmart.plans.reports.publishing import publish_with_reports
from starmart.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Load, Table, Warehouse

MERGED_RELEASES = Table("oltp.merged_country_years")
RELEASE_CONFLICTS = Table(f"{tables.CONFLICTS.name}_by_release")


def diff_releases(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Return the generation values added, removed or changed for countries in the new release.

    The releases are joined in wide format before being unpivoted by source.
    """
    values_struct = struct(*(source.value_column for source in SOURCES))

    def get_generation_values(raw: DataFrame, alias: str) -> DataFrame:
        accepted = staging.filter_accepted_rows(
            staging.deduplicate_country_years(staging.standardize_extract(raw))
        )
        return accepted.select(*COUNTRY_YEAR_COLUMNS, values_struct.alias(alias))

    new_values = materialize(get_generation_values(new_raw, "new"))
    # Staging leaves names and codes unchanged, so other countries can be filtered before parsing.
    countries = new_values.select(
        col("country_name").alias("country"), "iso_code"
    ).distinct()
    old_filtered = lookup_join(old_raw, countries, countries.columns, "left_semi")
    joined = get_generation_values(old_filtered, "old").join(
        new_values, list(COUNTRY_YEAR_COLUMNS), "full"
    )
    columns_by_source = [
        {
            "source_code": lit(source.code),
            "old_twh": col("old")[source.value_column],
            "new_twh": col("new")[source.value_column],
        }
        for source in SOURCES
    ]
    change_type = when(isnull("old_twh"), "added").when(isnull("new_twh"), "removed")
    return (
        unpivot(joined, COUNTRY_YEAR_COLUMNS, columns_by_source)
        .where(~equal_null("old_twh", "new_twh"))
        .withColumn("change_type", change_type.otherwise("changed"))
        .select(
            *COUNTRY_YEAR_COLUMNS, "source_code", "change_type", "old_twh", "new_twh"
        )
    )


@scratch_scope()
def merge_release(warehouse: Warehouse, raw: DataFrame, origin: str) -> None:
    """Upsert a release by country and year, and quarantine its conflicting country-years.

    An incoming row replaces the entire stored row, so nulls overwrite existing values. Rows are
    tagged with the release name ``origin``. The merge is idempotent for both tables.
    """
    load = warehouse.load()
    country_years = materialize(
        staging.deduplicate_country_years(staging.standardize_extract(raw))
    )
    accepted = staging.filter_accepted_rows(country_years).withColumn(
        "origin", lit(origin)
    )
    run_concurrently(
        load.spark,
        lambda: load.upsert(MERGED_RELEASES, COUNTRY_YEAR_COLUMNS, accepted),
        lambda: _quarantine_conflicts(load, raw, country_years, origin),
    )
    load.publish()


@scratch_scope()
def apply_release(warehouse: Warehouse, raw: DataFrame, loaded_at: datetime) -> None:
    """Apply a partial release to a loaded warehouse's star schema, summary, reports and exports.

    The resulting values match a full rebuild, but only the release's countries are reprocessed and
    all others keep their surrogate keys. Layers that reflect the last full extract are unchanged.
    """
    load = warehouse.load()
    star = read_stored_star(load)
    country_years = materialize(
        staging.deduplicate_country_years_prefiltered(
            materialize(staging.standardize_extract(raw))
        )
    )
    accepted = country_years.where(~col("conflicting"))
    load.upsert(tables.COUNTRY_YEARS, COUNTRY_YEAR_COLUMNS, accepted)
    merged = load.read(tables.COUNTRY_YEARS)
    dim_country = star.dimension("dim_country")
    countries = materialize(accepted.select(*COUNTRY_COLUMNS).distinct())
    snapshots = build_band_snapshots(
        merged.join(countries, list(COUNTRY_COLUMNS), "left_semi")
    )
    versions = materialize(
        scd2.restate_dimension(dim_country, snapshots, COUNTRY_SCD2_SPEC)
    )
    run_concurrently(
        load.spark,
        lambda: _quarantine_conflicts(load, raw, country_years, loaded_at.isoformat()),
        lambda: load.write(tables.DIM_DATE, build_calendar(merged, loaded_at.year)),
        lambda: load.merge(tables.DIM_COUNTRY, countries, versions),
        lambda: load.merge(
            tables.FACT, *_compute_fact_changes(star, accepted, versions, loaded_at)
        ),
    )
    publish_with_reports(load, read_stored_star(load))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the generation values that the delivered files add, remove or change."""
    return diff_releases(*_read_releases(spark, data_dir).values())


def release_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extract, upsert the delivered files into it, and return the merged observations."""
    warehouse = Warehouse(spark, location)
    for origin, raw in _read_releases(spark, data_dir).items():
        merge_release(warehouse, raw, origin)
    return observations(warehouse.read(MERGED_RELEASES), "origin")


def warehouse_apply_release(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    released_at: datetime = DEFAULT_LOAD_TIME.replace(month=2),
) -> DataFrame:
    """Load the extract, apply the delivered files as a release, and return denormalized facts."""
    warehouse, (old_raw, new_raw) = (
        Warehouse(spark, location),
        _read_releases(spark, data_dir).values(),
    )
    run_steps(warehouse.load(), build_star_steps(lambda _: old_raw, loaded_at))
    apply_release(warehouse, new_raw, released_at)
    scd2_columns = (*COUNTRY_SCD2_SPEC.tracked, "start_year", "end_year", "is_current")
    star = read_stored_star(warehouse.snapshot())
    return star.flatten(*FACT_NATURAL_KEY, *FACT_MEASURES, *scd2_columns, "created_at")


def _quarantine_conflicts(
    load: Load, raw: DataFrame, country_years: DataFrame, origin: str
) -> None:
    origin_column = lit(origin).alias("origin")
    conflicts = staging.find_conflicting_rows(raw, country_years).select(
        *EXTRACT_COLUMNS, origin_column
    )
    load.merge(RELEASE_CONFLICTS, load.spark.range(1).select(origin_column), conflicts)


def _compute_fact_changes(
    star: StarSchema, accepted: DataFrame, versions: DataFrame, loaded_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the date and country keys to delete from the fact table, and the rows to insert.

    Facts for restated years are replaced. Facts for a country's other years are rekeyed if the
    restatement split, merged or shortened their SCD2 version.
    """
    keys = ["date_key", "country_key"]
    year = col("year")
    old_versions = lookup_join(
        star.dimension("dim_country"),
        versions.select(*COUNTRY_COLUMNS),
        COUNTRY_COLUMNS,
        "left_semi",
    )
    existing_keys = (
        star.fact.select(*keys)
        .distinct()
        .join(
            broadcast(star.dimension("dim_date").select("date_key", "year")), "date_key"
        )
        .join(old_versions.select("country_key", *COUNTRY_COLUMNS), "country_key")
    )
    version_starts = versions.select(
        *COUNTRY_COLUMNS, "start_year", col("country_key").alias("new_key")
    )
    restated = accepted.select(*COUNTRY_YEAR_COLUMNS, lit(True).alias("restated"))
    changes = materialize(
        existing_keys.join(version_starts, list(COUNTRY_COLUMNS))
        .where(col("start_year") <= year)
        .groupBy(*COUNTRY_YEAR_COLUMNS, *keys)
        .agg(max_by("new_key", "start_year").alias("new_key"))
        .join(restated, list(COUNTRY_YEAR_COLUMNS), "left")
        .where(col("restated") | (col("new_key") != col("country_key")))
        .select(*keys, "new_key", "restated")
    )
    facts_to_rekey = lookup_join(star.fact, changes.where(isnull("restated")), keys)
    rekeyed_facts = facts_to_rekey.withColumn("country_key", col("new_key")).select(
        *star.fact.columns
    )
    new_facts = fact_rows(
        accepted, versions, star.dimension("dim_energy_source"), loaded_at
    )
    upserts = materialize(rekeyed_facts.unionByName(new_facts))
    return (
        materialize(changes.select(*keys).union(upserts.select(*keys)).distinct()),
        upserts,
    )


def _read_releases(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "old": read_extract(spark, data_dir),
        "new": parse_delivery(read_delivery(spark, data_dir)),
    }
