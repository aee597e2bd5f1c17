"""Apply the corrections feed to the stored fact table and its summary.

A revision fully replaces a fact row, or deletes it if the value is null. The latest revision per
natural key wins, so arrival order and duplicate deliveries do not affect the result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, isnotnull, isnull, lit, when

from starmart.operators.changes import replace_by_key
from starmart.operators.duplicates import get_latest_per_key
from starmart.operators.intervals import with_version_key
from starmart.operators.joins import lookup_join, null_safe_lookup_join
from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.energy import (
    COUNTRY_SCD2_SPEC,
    FACT_KEYS,
    FACT_MEASURES,
    FACT_NATURAL_KEY,
    REVISION_ORDER,
)
from starmart.plans.inputs import STAR_INPUTS, read_stored_star, read_star, read_table
from starmart.plans.reports.generation import group_totals
from starmart.plans.reports.publishing import (
    compute_export_totals,
    publish_with_reports,
)
from starmart.plans.reports.summary import store_summary, find_summary_drift
from starmart.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Load, Table, Warehouse

UNRESOLVED_REVISIONS = Table("quarantine.unresolved_revisions")

RESOLVED = "resolved"

_AFFECTED_KEY_COLUMNS = ["year", "country_name"]


def resolve_keys(revisions: DataFrame, star: StarSchema) -> DataFrame:
    """Add the three surrogate keys (null if unmatched) and a ``status`` to each revision.

    The status is either 'resolved' or the first applicable failure reason.
    """
    dates = star.dimension("dim_date").select("year", "date_key")
    sources = star.dimension("dim_energy_source").select("source_code", "source_key")
    status = (
        when(greatest(*map(isnull, FACT_NATURAL_KEY)), "incomplete")
        .when(isnull("date_key"), "unknown_year")
        .when(isnull("source_key"), "unknown_source")
        .when(~col("known_entity"), "unknown_country")
        .when(isnull("country_key"), "no_version")
        .otherwise(RESOLVED)
    )
    return (
        with_version_key(revisions, star.dimension("dim_country"), COUNTRY_SCD2_SPEC)
        .join(broadcast(dates), "year", "left")
        .join(broadcast(sources), "source_code", "left")
        .select(*revisions.columns, *FACT_KEYS, status.alias("status"))
    )


def resolve_latest_revisions(revisions: DataFrame, star: StarSchema) -> DataFrame:
    """Return the latest revision per natural key, with its surrogate keys and status.

    Deduplication runs first, so a frequently revised key is resolved only once. The result is
    materialized for reuse.
    """
    projected = revisions.select(*FACT_NATURAL_KEY, *REVISION_ORDER, *FACT_MEASURES)
    latest_revisions = materialize(
        get_latest_per_key(projected, FACT_NATURAL_KEY, REVISION_ORDER)
    )
    return materialize(resolve_keys(latest_revisions, star))


def build_corrected_star(star: StarSchema, winners: DataFrame) -> StarSchema:
    """Return the star schema with the corrections applied, without writing it."""
    return star.with_fact(replace_by_key(star.fact, *_compute_fact_changes(winners)))


def get_affected_country_years(winners: DataFrame) -> DataFrame:
    """Return the distinct years and country names with a resolved correction, including no-ops."""
    return _filter_resolved(winners).select(*_AFFECTED_KEY_COLUMNS).distinct()


def merge_into_fact(load: Load, revisions: DataFrame, winners: DataFrame) -> None:
    """Merge the latest revisions into the fact table and quarantine unresolved revisions.

    Only the years with a correction are rewritten.
    """
    unresolved_keys = winners.where(col("status") != RESOLVED).select(
        *FACT_NATURAL_KEY, "status"
    )
    unresolved = null_safe_lookup_join(
        revisions, unresolved_keys, FACT_NATURAL_KEY
    ).distinct()
    run_concurrently(
        load.spark,
        lambda: load.merge(tables.UNCHECKED_FACT, *_compute_fact_changes(winners)),
        lambda: load.write(UNRESOLVED_REVISIONS, unresolved),
    )


def merge_into_summary(load: Load, star: StarSchema, winners: DataFrame) -> None:
    """Re-aggregate the affected country-years and merge them into the stored summary.

    Each total covers all SCD2 versions with that country name, not only the corrected one. The
    result is the same whether or not ``star`` already includes the corrections.
    """
    affected = materialize(get_affected_country_years(winners))
    affected_keys = materialize(
        lookup_join(star.dimension("dim_country"), affected, ["country_name"])
        .join(broadcast(star.dimension("dim_date")), "year")
        .select("date_key", "country_key")
    )
    facts = star.fact.select(*FACT_KEYS, "electricity_twh")
    facts = materialize(
        lookup_join(facts, affected_keys, affected_keys.columns, "left_semi")
    )
    totals = group_totals(build_corrected_star(star.with_fact(facts), winners))
    load.merge(tables.ANNUAL_SUMMARY, affected, totals)


@scratch_scope()
def correct_warehouse(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Apply the feed to a loaded warehouse, publishing fact, summary and reports atomically.

    Exports are written afterwards. Pass the full feed: the latest revision per key overwrites the
    stored row even if that row is newer. Raises ``LoadRejectedError`` if the star schema is
    replaced concurrently.
    """
    load = warehouse.load()
    latest_revisions = resolve_latest_revisions(revisions, read_stored_star(load))
    merge_into_fact(load, revisions, latest_revisions)
    has_summary = tables.ANNUAL_SUMMARY in load
    update_summary = (
        partial(merge_into_summary, winners=latest_revisions)
        if has_summary
        else store_summary
    )
    publish_with_reports(load, read_stored_star(load), update_summary)


def warehouse_apply_corrections(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and correct a copy of the star schema; return export totals before and after."""
    warehouse = Warehouse(spark, location)
    load = warehouse.load()

    def copy_table(name: str) -> None:
        load.write(
            tables.without_constraints(STAR_INPUTS[name]),
            read_table(spark, data_dir, name),
        )

    run_concurrently(spark, *(partial(copy_table, name) for name in STAR_INPUTS))
    publish_with_reports(load, read_stored_star(load))

    def capture_export_totals(suffix: str) -> DataFrame:
        renames = {name: f"{name}_{suffix}" for name in ("records", "total")}
        return materialize(compute_export_totals(warehouse).withColumnsRenamed(renames))

    totals_before = capture_export_totals("before")
    join_keys = ["export_name", "column_name"]
    correct_warehouse(warehouse, read_table(spark, data_dir, "observation_revisions"))
    return totals_before.join(capture_export_totals("after"), join_keys).select(
        *join_keys, "records_before", "records_after", "total_before", "total_after"
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the corrections to a working copy of the fact table as updates, inserts and deletes."""
    load = Warehouse(spark, location).load()
    star = read_star(spark, data_dir)
    revisions = read_table(spark, data_dir, "observation_revisions")
    _, latest_revisions = run_concurrently(
        spark,
        lambda: load.write(tables.UNCHECKED_FACT, star.fact),
        lambda: resolve_latest_revisions(revisions, star),
    )
    merge_into_fact(load, revisions, latest_revisions)
    load.publish()
    return load.read(tables.FACT)


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the annual summary, then refresh only the country-years affected by corrections."""
    load = Warehouse(spark, location).load()
    star = read_star(spark, data_dir)
    _, latest_revisions = run_concurrently(
        spark,
        lambda: store_summary(load, star),
        lambda: resolve_latest_revisions(
            read_table(spark, data_dir, "observation_revisions"), star
        ),
    )
    merge_into_summary(load, star, latest_revisions)
    load.publish()
    refresh_flags = get_affected_country_years(latest_revisions).withColumn(
        "refreshed", lit(True)
    )
    return (
        load.read(tables.ANNUAL_SUMMARY)
        .join(refresh_flags, _AFFECTED_KEY_COLUMNS, "left")
        .fillna(False)
    )


def audit_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the pre-correction summary and the corrected fact rows."""
    star = read_star(spark, data_dir)
    latest_revisions = resolve_latest_revisions(
        read_table(spark, data_dir, "observation_revisions"), star
    )
    return find_summary_drift(
        group_totals(star), group_totals(build_corrected_star(star, latest_revisions))
    )


def _filter_resolved(winners: DataFrame) -> DataFrame:
    return winners.where(col("status") == RESOLVED)


def _compute_fact_changes(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fact keys to delete and the replacement rows to insert."""
    resolved = _filter_resolved(winners)
    upserts = resolved.where(isnotnull("electricity_twh"))
    new_facts = upserts.select(
        *FACT_KEYS, *FACT_MEASURES, col("revised_at").alias("created_at")
    )
    return resolved.select(*FACT_KEYS), new_facts
