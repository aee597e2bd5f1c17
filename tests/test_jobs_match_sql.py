"""Check that each job with an equivalent SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.equivalent_sql import load_statements
from starmart.jobs import all_jobs
from tests.comparing import assert_same_rows, run_sql

JOBS, STATEMENTS = all_jobs(), load_statements()

# Spark session and input directory fixture names for each case.
CASES = {
    "typical": ("spark", "small_dir"),
    "odd_and_shuffled": ("shuffling_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a future per selected case. Run concurrently, as one small job leaves cores idle."""

    def run_job_and_sql(name, spark, data_dir):
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            STATEMENTS[name], data_dir
        )

    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, case): pool.submit(
            run_job_and_sql, name, *map(request.getfixturevalue, CASES[case])
        )
        for name, case in (
            map(item.callspec.params.get, ("name", "case")) for item in selected
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS.keys() & STATEMENTS.keys()))
@pytest.mark.parametrize("case", CASES)
def test_job_matches_equivalent_sql(results, name, case):
    assert_same_rows(*results[name, case].result())


def test_only_separately_tested_jobs_lack_equivalent_sql():
    assert JOBS.keys() - STATEMENTS.keys() == {
        "csv_union_by_name",
        "analytics_publish",
        "ordered_report_export",
        "warehouse_apply_corrections",
        "warehouse_expire",
        "approx_country_counts",
        "approx_share_quantiles",
        "country_year_effects",
        "energy_mix_clusters",
        "income_band_classifier",
        "similar_mix_countries",
        "solar_adoption_curves",
    }
