"""Test query plan properties that affect scalability but are not visible in job results."""

import re
from pathlib import Path

import pytest

from starmart.jobs import all_jobs
from starmart.plans import tables
from starmart.plans.audits import integrity
from starmart.plans.inputs import read_star
from starmart.plans.load import dimensions, normalized, staging
from starmart.plans.reports import generation, publishing, standings, summary
from starmart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def operators(plan):
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def test_large_extract_unpivots_with_one_scan_and_no_shuffle(
    shuffling_spark, small_dir, plan_of
):
    staged_df = staging.read_staged(shuffling_spark, small_dir)
    nodes = operators(plan_of(normalized.observations(staged_df)))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 0)


def test_scd2_windows_share_one_shuffle(spark, small_dir, plan_of):
    nodes = operators(plan_of(dimensions.band_change_flags(spark, small_dir)))
    assert "Exchange" not in nodes[nodes.index("Window") :]


def test_small_dimension_joins_shuffle_once_with_pushdown_and_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(generation.top_renewable_countries(spark, small_dir))
    assert operators(plan).count("Exchange") == 1
    assert "TakeOrderedAndProject" in operators(plan)
    assert "EqualTo(date_key," in plan
    assert "EqualTo(source_group,Renewable)" in plan
    assert "population" not in plan


def test_facts_are_aggregated_before_joining_large_dimension(
    shuffling_spark, small_dir, plan_of
):
    nodes = operators(
        plan_of(generation.renewable_share_kpi(shuffling_spark, small_dir))
    )
    assert nodes.count("BroadcastExchange") == 2
    assert (
        nodes.index("HashAggregate")
        < nodes.index("Exchange")
        < nodes.index("SortMergeJoin")
    )


def test_latest_year_filter_prunes_fact_partitions(spark, warehouse, odd_dir, plan_of):
    star = read_star(spark, odd_dir)
    stored_star = star.with_fact(warehouse.replace(tables.UNCHECKED_FACT, star.fact))
    plan = plan_of(generation.compute_latest_breakdown(stored_star))
    assert re.search(r"PartitionFilters: .*date_key#\w+ = \d+", plan)


def test_latest_breakdown_does_not_read_older_partitions(spark, warehouse, odd_dir):
    warehouse.replace(tables.UNCHECKED_FACT, read_star(spark, odd_dir).fact)
    for name in ("dim_date", "dim_country", "dim_energy_source"):
        Path(warehouse.location, f"{name}.parquet").symlink_to(
            f"{odd_dir}/{name}.parquet"
        )
    for file in Path(warehouse.location, "dw").rglob("*.parquet"):
        if file.parent.name != f"date_key={30000 - 2024}":
            file.write_text("Spoiled for the test, so that reading it fails.")
    actual_df = generation.generation_by_group(spark, warehouse.location)
    assert_same_rows(actual_df, generation.generation_by_group(spark, odd_dir))


def test_latest_breakdown_runs_at_most_six_spark_jobs(spark, small_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "breakdown")
    generation.generation_by_group(spark, small_dir).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("breakdown")) <= 6


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_reports_and_orphan_audit_stay_within_fact_scan_limits(
    request, session, odd_dir, plan_of
):
    spark = request.getfixturevalue(session)
    star = read_star(spark, odd_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_star = star.with_fact(
        star.fact.mapInArrow(count_rows, star.fact.schema)
    )
    publishing.write_reports(Warehouse(spark).load(), instrumented_star)
    assert 0 < rows_scanned.value <= 6 * star.fact.count()
    assert operators(plan_of(integrity.orphan_counts(star))).count("Scan") == 1 + len(
        star.dimensions
    )


def test_deduplication_does_not_sort(spark, small_dir, plan_of):
    nodes = operators(
        plan_of(
            staging.deduplicate_country_years(staging.read_staged(spark, small_dir))
        )
    )
    assert "HashAggregate" in nodes and not any("Sort" in node for node in nodes)


def test_country_key_filter_is_pushed_down_to_fact_scan(spark, small_dir, plan_of):
    assert "In(country_key, [1,2,3])" in plan_of(
        generation.renewable_evolution(spark, small_dir)
    )


def test_summary_reads_only_latest_year_partition(spark, odd_dir, plan_of):
    latest_df = summary.summary_latest_year(spark, odd_dir)
    assert not any(
        "Join" in node or "Exchange" in node for node in operators(plan_of(latest_df))
    )
    assert {re.search(r"year=\d+", file)[0] for file in latest_df.inputFiles()} == {
        "year=2024"
    }


def test_yearly_ranking_applies_top_k_limit_before_shuffle(spark, small_dir, plan_of):
    nodes = operators(plan_of(standings.yearly_renewable_ranking(spark, small_dir)))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "audit_version_history",
        "country_share_matrices",
        "first_crossings",
        "generation_outliers",
        "line_chart_data",
        "point_in_time_join",
        "revision_history",
        "solar_cohort_retention",
        "yearly_renewable_ranking",
    ],
)
def test_no_cross_join_single_partition_or_python_udf(
    shuffling_spark, small_dir, plan_of, name
):
    plan = plan_of(all_jobs()[name](shuffling_spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
