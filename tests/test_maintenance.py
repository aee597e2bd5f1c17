"""Check that table maintenance operations are idempotent."""

import pytest
from pyspark.sql.functions import col, lit

from starmart.operators.constraints import ConstraintViolation
from starmart.plans import tables
from starmart.plans.inputs import read_star, read_table
from starmart.plans.load.fact import try_load_fact
from starmart.plans.maintenance import corrections, country_keys, releases, repairs
from starmart.plans.reports.generation import group_totals
from tests.comparing import assert_same_rows, tuples
from tests.samples import get_table_ddl, make_extract_rows, make_df

SNAPSHOTS_SCHEMA = (
    "country_name STRING, iso_code STRING, year INT, "
    "population_band STRING, gdp_per_capita_band STRING"
)


def test_fact_upsert_is_idempotent(spark, warehouse, odd_dir):
    first_result = corrections.fact_upsert(spark, odd_dir, warehouse.location)
    revisions = read_table(spark, odd_dir, "observation_revisions")
    duplicated = revisions.union(revisions)
    load = warehouse.load()
    latest_revisions = corrections.resolve_latest_revisions(
        duplicated, read_star(spark, odd_dir)
    )
    corrections.merge_into_fact(load, duplicated, latest_revisions)
    load.publish()
    assert_same_rows(warehouse.read(tables.FACT), first_result)

    quarantined = tuples(warehouse.read(corrections.UNRESOLVED_REVISIONS))
    assert len(quarantined) == len(set(quarantined))
    assert {row[-1] for row in quarantined} == {
        "incomplete",
        "unknown_year",
        "unknown_source",
        "unknown_country",
        "no_version",
    }


def test_summary_refresh_updates_only_affected_country_years(spark, warehouse, odd_dir):
    star = read_star(spark, odd_dir)
    stale = warehouse.replace(
        tables.ANNUAL_SUMMARY,
        group_totals(star).withColumn("electricity_twh", lit(-1.0)),
    )
    is_affected = (col("year") == 2020) & (col("country_name") == "Brazil")
    revisions = read_table(spark, odd_dir, "observation_revisions").where(is_affected)
    latest_revisions = corrections.resolve_latest_revisions(revisions, star)
    corrected = corrections.build_corrected_star(star, latest_revisions)
    expected = (
        stale.where(~is_affected)
        .union(group_totals(corrected).where(is_affected))
        .toArrow()
    )
    load = warehouse.load()
    for current_star in (star, corrected):
        corrections.merge_into_summary(load, current_star, latest_revisions)
        assert_same_rows(load.read(tables.ANNUAL_SUMMARY), expected)


def test_merge_release_replaces_entire_rows_and_is_idempotent(spark, warehouse):
    def make_release(records):
        text = f"country,iso_code,year,gdp,solar_electricity\n{records}"
        return make_df(spark, make_extract_rows(text), get_table_ddl("energy_raw"))

    releases.merge_release(warehouse, make_release("A,AAA,1,5,1\nA,AAA,2,5,2"), "old")
    for _ in range(2):
        releases.merge_release(
            warehouse, make_release("A,AAA,1,,9\nA,AAA,2,6,2\nA,AAA,2,7,2"), "new"
        )
    merged = warehouse.read(releases.MERGED_RELEASES)
    assert tuples(merged.select("year", "gdp", "solar_electricity", "origin")) == [
        (1, None, 9, "new"),
        (2, 5, 2, "old"),
    ]
    conflicts = warehouse.read(releases.RELEASE_CONFLICTS).select("gdp", "origin")
    assert tuples(conflicts) == [("6", "new"), ("7", "new")]


def test_merge_snapshots_rejects_country_without_current_version(spark, warehouse):
    existing_rows = [(1, "A", "AAA", "Unknown", "Alto", 2000, 2001, False)]
    warehouse.replace(
        tables.DIM_COUNTRY, make_df(spark, existing_rows, tables.DIM_COUNTRY.columns)
    )
    snapshots = make_df(
        spark, [("B", "BBB", 2002, "Unknown", "Alto")], SNAPSHOTS_SCHEMA
    )
    with pytest.raises(ValueError, match="exactly one current version"):
        country_keys.merge_snapshots(warehouse, snapshots)
    assert tuples(warehouse.read(tables.DIM_COUNTRY)) == existing_rows


def test_initial_load_raises_on_constraint_violation(spark, warehouse, odd_dir):
    with pytest.raises(ConstraintViolation, match="primary_key"):
        try_load_fact(warehouse, read_table(spark, odd_dir, "fact_energy_generation"))
    assert warehouse.names() == []


def test_repair_history_is_idempotent(spark, warehouse, odd_dir):
    star, run_results = read_star(spark, odd_dir), []
    for _ in range(2):
        load = warehouse.load()
        repairs.repair_history(load, star)
        load.publish()
        versions, fact, orphaned_facts = map(
            load.read, (tables.DIM_COUNTRY, tables.FACT, repairs.FACTS_WITHOUT_VERSION)
        )
        run_results.append(list(map(tuples, (versions, fact, orphaned_facts))))
        star = star.with_fact(fact).with_dimension("dim_country", versions)
    assert run_results[0] == run_results[1] and all(run_results[0])
