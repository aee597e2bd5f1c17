"""Tests that retention expires stale data but keeps live data and other processes' files."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from starmart.equivalent_sql import load_statements
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.load.refresh import run_steps
from starmart.plans.maintenance.expiry import read_all_table_versions, warehouse_expire
from starmart.scratch import materialize, materialize_result, scratch_scope
from starmart.sources.retention import expire_stale_paths, find_stale_paths
from starmart.sources.warehouse import Table, Warehouse
from tests.comparing import assert_same_rows, run_sql, tuples

NO_GRACE_PERIOD = timedelta(0)
PLAIN = Table("test.plain")
BY_YEAR = Table("test.by_year", partition_by="year")


def refresh(warehouse, row_count, run_id=None, stop_after=None):
    years_df = warehouse.spark.range(row_count).selectExpr("id AS year", "id")
    steps = {
        "first": [lambda load: load.write(PLAIN, years_df)],
        "second": [lambda load: load.write(BY_YEAR, load.read(PLAIN))],
    }
    run_steps(warehouse.load(run_id), steps, stop_after)


def stored_rows(warehouse):
    return [
        read_all_table_versions(warehouse, table).count() for table in (PLAIN, BY_YEAR)
    ]


def test_expiry_after_three_refreshes_keeps_only_latest_version(warehouse):
    for row_count in (1, 2, 4):
        refresh(warehouse, row_count, run_id=f"run-{row_count}")
    assert (
        expire_stale_paths(warehouse, timedelta(hours=1)),
        stored_rows(warehouse),
    ) == ([], [7, 7])
    assert all(
        expired.bytes > 0 for expired in expire_stale_paths(warehouse, NO_GRACE_PERIOD)
    )
    assert stored_rows(warehouse) == [4, 4] and warehouse.read(BY_YEAR).count() == 4
    assert len(list(Path(warehouse.location).glob("_catalog/*.json"))) == 1

    refresh(warehouse, 1, run_id="run-1")
    assert (expire_stale_paths(warehouse, NO_GRACE_PERIOD), stored_rows(warehouse)) == (
        [],
        [4, 4],
    )


def test_stopped_run_resumes_after_expiry(warehouse):
    refresh(warehouse, 3, run_id="nightly", stop_after="first")
    assert expire_stale_paths(warehouse, NO_GRACE_PERIOD) == []
    refresh(warehouse, 0, run_id="nightly")
    assert warehouse.read(BY_YEAR).count() == 3


def test_expiry_deletes_only_replaced_partitions(warehouse):
    refresh(warehouse, 3)
    load = warehouse.load()
    load.replace_partitions(
        BY_YEAR, warehouse.spark.sql("SELECT 1L AS year, 9L AS id"), [1]
    )
    load.publish()
    assert [
        Path(expired.path).name
        for expired in expire_stale_paths(warehouse, NO_GRACE_PERIOD)
        if expired.table
    ] == ["year=1"]
    assert tuples(warehouse.read(BY_YEAR)) == [(0, 0), (1, 9), (2, 2)]


def test_stale_paths_from_another_process_are_listed_but_not_deleted(
    spark, warehouse, tmp_path
):
    for row_count in (1, 2):
        refresh(warehouse, row_count)
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.location, tmp_path / "inherited"))
    )
    assert {
        stale.table for stale in find_stale_paths(warehouse_copy, NO_GRACE_PERIOD)
    } == {
        None,
        PLAIN.name,
        BY_YEAR.name,
    }
    assert (
        expire_stale_paths(warehouse_copy, NO_GRACE_PERIOD),
        stored_rows(warehouse_copy),
    ) == ([], [3, 3])
    for path in ("", "test", f"{warehouse.folder.claim('own-')}/.."):
        with pytest.raises(PermissionError):
            warehouse.folder.remove(path)


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(spark, *[lambda: materialize(unscoped_df)] * 2)
        assert all(map(exists, scoped_dfs))
    assert exists(unscoped_df) and not any(map(exists, scoped_dfs))


def test_materialized_result_survives_cleanup_of_intermediate_tables(spark):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_root.glob("*/scratch-*"))
    result_df = materialize_result(
        spark, lambda: materialize(materialize(spark.range(3)))
    )
    assert (
        result_df.count(),
        len(set(scratch_root.glob("*/scratch-*")) - paths_before),
    ) == (3, 1)


def test_warehouse_expire_keeps_only_latest_load(spark, odd_dir):
    report = warehouse_expire(spark, odd_dir, loaded_at=datetime(2027, 1, 1)).toArrow()
    expected = run_sql(load_statements()["warehouse_refresh"], odd_dir)
    assert_same_rows(report.select(expected.column_names), expected)
    assert report["stored_rows"].equals(report["row_count"])
    freed_bytes = dict(
        zip(
            report["object_name"].to_pylist(),
            report["freed_bytes"].to_pylist(),
            strict=True,
        )
    )
    assert freed_bytes[tables.FACT.name] > 0
