"""Tests for storing, publishing, merging and exporting tables."""

import csv
from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from starmart.operators.constraints import Constraints, ConstraintViolation
from starmart.operators.numbering import number_records
from starmart.parallel import run_concurrently
from starmart.scratch import materialize, get_scratch_root
from starmart.sources.exports import Export, export_path, read_export, write_exports
from starmart.sources.retention import find_stale_paths
from starmart.sources.views import register_views
from starmart.sources.warehouse import LoadRejectedError, Table, Warehouse
from tests.comparing import assert_same_rows, tuples
from tests.samples import EDGE_CASE_NAMES, make_df

COLUMNS = "year INT, name STRING"
PLAIN = Table("test.plain")
BY_YEAR = Table("test.by_year", partition_by="year")
CHECKED = Table(
    "test.checked", COLUMNS, Constraints(not_null=("year",), primary_key=("year",))
)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, COLUMNS)


def test_load_publishes_all_tables_atomically(warehouse, rows):
    warehouse.replace(PLAIN, rows((1, "old")))
    old_snapshot = warehouse.snapshot()
    load = warehouse.load()
    load.write(PLAIN, rows((2, "new")))
    load.write(BY_YEAR, load.read(PLAIN))
    assert warehouse.names() == [PLAIN.name]
    assert tuples(warehouse.read(PLAIN)) == [(1, "old")]

    load.publish()
    reopened = Warehouse(warehouse.spark, warehouse.location)
    assert (
        tuples(reopened.read(PLAIN)) == tuples(reopened.read(BY_YEAR)) == [(2, "new")]
    )
    assert tuples(old_snapshot.read(PLAIN)) == [(1, "old")]
    stale_paths = [
        stale.path for stale in find_stale_paths(warehouse, timedelta(0)) if stale.table
    ]
    assert list(map(warehouse.folder.url, stale_paths)) == [
        old_snapshot.path(PLAIN.name)
    ]


def test_concurrent_loads_preserve_each_others_tables(warehouse, rows):
    first_load = warehouse.load()
    second_load = warehouse.load()
    first_load.write(PLAIN, rows((1, "a")))
    second_load.write(BY_YEAR, rows((2, "b")))
    run_concurrently(warehouse.spark, first_load.publish, second_load.publish)
    assert warehouse.names() == [BY_YEAR.name, PLAIN.name]


@pytest.mark.parametrize("resumed", [False, True])
def test_load_is_rejected_when_input_is_replaced_concurrently(warehouse, rows, resumed):
    warehouse.replace(PLAIN, rows((1, "old")))
    slow_load = warehouse.load("slow")
    slow_load.step("copy", lambda load: load.write(BY_YEAR, load.read(PLAIN)))
    warehouse.replace(PLAIN, rows((2, "new")))
    if resumed:
        slow_load = warehouse.load("slow")
        slow_load.step("copy")
    with pytest.raises(LoadRejectedError, match="test.plain was replaced"):
        slow_load.publish()
    assert warehouse.names() == [PLAIN.name]


@pytest.mark.parametrize(
    "bad_row, broken", [((None, "b"), "not_null"), ((2, "a"), "primary_key")]
)
def test_constraint_violation_preserves_existing_rows(warehouse, rows, bad_row, broken):
    warehouse.replace(CHECKED, rows((1, "kept")))
    with pytest.raises(ConstraintViolation, match="test.checked refused") as exc_info:
        warehouse.replace(CHECKED, rows((2, "a"), bad_row))
    assert tuples(exc_info.value.report().select("constraint_type")) == [(broken,)]
    assert tuples(warehouse.read(CHECKED)) == [(1, "kept")]


def test_rows_are_cast_to_declared_schema(spark, warehouse):
    input_df = make_df(
        spark, [(7, "2020", True)], "name INT, year STRING, extra BOOLEAN"
    )
    assert tuples(warehouse.replace(CHECKED, input_df)) == [(2020, "7")]


def test_reading_unknown_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="test.plain"):
        warehouse.read(PLAIN)


def test_merge_rewrites_only_affected_partitions(warehouse, rows):
    warehouse.replace(
        BY_YEAR, rows((None, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"))
    )
    unaffected_files = warehouse.read(BY_YEAR, [None, 1]).inputFiles()
    load = warehouse.load()
    affected_partitions = load.merge(
        BY_YEAR, rows((2, "a"), (3, "a"), (4, "a")), rows((4, "a"))
    )
    load.publish()
    assert sorted(affected_partitions) == [2, 3, 4]
    assert tuples(warehouse.read(BY_YEAR)) == [
        (None, "a"),
        (1, "a"),
        (2, "b"),
        (4, "a"),
    ]
    assert {part.value for part in warehouse.parts(BY_YEAR)} == {None, 1, 2, 4}
    assert set(unaffected_files) < set(warehouse.read(BY_YEAR).inputFiles())


def test_one_percent_upsert_writes_under_five_percent_of_rows(spark, warehouse):
    def upsert_and_count_rows(df):
        load = warehouse.load()
        load.upsert(PLAIN, ["id"], df)
        load.publish()
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.location).rglob("*.parquet")
        )

    assert (
        upsert_and_count_rows(spark.range(100_000).withColumn("value", lit(1)))
        == 100_000
    )
    assert (
        upsert_and_count_rows(spark.range(0, 100_000, 100).withColumn("value", lit(2)))
        < 105_000
    )
    assert tuples(warehouse.read(PLAIN).groupBy("value").count()) == [
        (1, 99_000),
        (2, 1000),
    ]


def test_compaction_bounds_part_count_and_preserves_rows(spark, warehouse, rows):
    log_table, rng = Table("test.log"), Random(1)
    expected = {year: rng.randbytes(40).hex() for year in range(300)}
    warehouse.replace(PLAIN, rows(*expected.items()).coalesce(1))
    for batch_id in range(50):
        deleted_year, *years = rng.sample(range(280, 320), 4)
        changes_df = rows(*((year, str(batch_id)) for year in years)).coalesce(1)
        load = warehouse.load()
        load.upsert(PLAIN, ["year"], changes_df, deleted=rows((deleted_year, None)))
        load.append(log_table, changes_df)
        load.publish()
        expected = {
            year: name for year, name in expected.items() if year != deleted_year
        }
        expected |= dict.fromkeys(years, str(batch_id))
        assert max(len(load.parts(PLAIN)), len(load.parts(log_table))) <= 6
    register_views(warehouse)
    assert len(warehouse.parts(PLAIN)) > 1 and warehouse.read(log_table).count() == 150
    for stored_df in (warehouse.read(PLAIN), spark.table(PLAIN.name)):
        assert tuples(stored_df) == sorted(expected.items())


def test_rows_are_sorted_within_partition_files(shuffling_spark, tmp_path):
    table = Table("test.sorted", partition_by="year", sort_by=("key",))
    df = shuffling_spark.range(1000).selectExpr("id % 2 AS year", "xxhash64(id) AS key")
    Warehouse(shuffling_spark, str(tmp_path)).replace(table, df)
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert [keys == sorted(keys) for keys in keys_per_file] == [True, True]


def test_empty_partitioned_table_preserves_schema(warehouse, rows):
    stored_df = warehouse.replace(BY_YEAR, rows())
    assert (stored_df.dtypes, stored_df.count()) == (rows().dtypes, 0)


def test_views_read_only_current_files(spark, warehouse, rows):
    empty_table = Table("test.empty", partition_by="year")
    load = warehouse.load()
    load.write(empty_table, rows())
    load.write(BY_YEAR, rows((None, "a"), (1, "old"), (2, "a")))
    load.replace_partitions(BY_YEAR, rows((1, "new")), [1])
    load.append(PLAIN, rows((1, "a")))
    load.append(PLAIN, rows((2, "b")))
    load.publish()
    register_views(warehouse)
    assert tuples(spark.table(BY_YEAR.name)) == [(None, "a"), (1, "new"), (2, "a")]
    assert tuples(spark.table(PLAIN.name)) == [(1, "a"), (2, "b")]
    assert_same_rows(spark.table(empty_table.name), rows())


def test_export_round_trip_is_lossless(spark, warehouse):
    line_breaks = ["a\nb", "a\r\nb", "a\rb"]
    names = [
        *EDGE_CASE_NAMES,
        *line_breaks,
        None,
        "",
        " ",
        "NA",
        '"',
        '""',
        '\\"',
        "\tx",
        "name",
    ]
    values = [0.1 + 0.2, 1e300, -5e-324, None]
    df = make_df(
        spark, [(n, v) for n in names for v in values], "name STRING, value DOUBLE"
    )
    warehouse.replace(PLAIN, df)
    write_exports(warehouse, Export(PLAIN))
    assert tuples(read_export(warehouse, PLAIN, df.schema)) == tuples(df)


def test_export_overwrites_previous_and_keeps_header_when_empty(warehouse, rows):
    for df in (rows((1, "a")), rows()):
        warehouse.replace(PLAIN, df)
        write_exports(warehouse, Export(PLAIN, ["year"]))
    files = Path(export_path(warehouse, PLAIN)).glob("*.csv")
    assert [file.read_text() for file in files] == ["year,name\n"]


def test_standard_csv_reader_sees_only_latest_export(shuffling_spark, tmp_path):
    warehouse = Warehouse(shuffling_spark, str(tmp_path))
    for values in (range(500), range(-3, 0)):
        warehouse.replace(PLAIN, shuffling_spark.range(values.start, values.stop))
        write_exports(warehouse, Export(PLAIN, ["id"]))
        files = sorted((tmp_path / "exports").rglob("*.csv"))
        assert {file.parent for file in files} == {tmp_path / "exports" / "test_plain"}
        records = (
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        )
        assert [int(row["id"]) for row in records] == list(values)
        assert read_export(warehouse, PLAIN).count() == len(values)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_writes_single_file_only_when_requested(warehouse, rows, single_file):
    warehouse.replace(PLAIN, rows((1, "a"), (2, "b"), (3, "c")))
    write_exports(warehouse, Export(PLAIN, single_file=single_file))
    assert (len(read_export(warehouse, PLAIN).inputFiles()) == 1) == single_file


def test_large_export_preserves_sort_order_across_files(shuffling_spark, tmp_path):
    df = shuffling_spark.range(5000).select(xxhash64("id").alias("value"))
    warehouse = Warehouse(shuffling_spark, str(tmp_path))
    warehouse.replace(PLAIN, df)
    write_exports(warehouse, Export(PLAIN, ["-value"]))
    exported_df = read_export(warehouse, PLAIN, df.schema)
    numbered_df = number_records(exported_df, "position", per_file=False)
    expected = enumerate((value for (value,) in reversed(tuples(df))), start=1)
    assert len(numbered_df.inputFiles()) > 1
    assert tuples(numbered_df.select("position", "value")) == list(expected)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
