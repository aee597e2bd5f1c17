"""Tests for k-d tree sharding."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, timestamp_seconds

from starmart.llm.queries import document_shards
from starmart.llm.sharding import assign_shards, write_shards
from tests.comparing import tuples
from tests.llm.corpus import (
    uses_python_worker,
    list_scratch_tables,
    read_document_texts,
    with_conflicting_columns,
)
from tests.samples import make_df

ROWS_SCHEMA = "doc_id BIGINT, size BIGINT, x DOUBLE, source STRING"


def check_shard_sizes(sharded_df):
    """Assert that each shard's slots are contiguous from 0 and return shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return {
        shard: sum(max(row["size"] or 0, 0) for row in rows)
        for shard, rows in rows_by_shard.items()
    }


def test_grid_is_partitioned_into_squares(spark):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "5 AS size", "id % 16 AS x", "id DIV 16 AS y"
    )
    sharded_df = assign_shards(
        grid_df, ["x", timestamp_seconds(col("y") * 1000)], target_bytes=80
    )
    shard_stats_df = sharded_df.groupBy("shard").agg(
        count("*"), *(F.max(c) - F.min(c) for c in "xy")
    )
    assert tuples(shard_stats_df) == [(shard, 16, 3, 3) for shard in range(16)]


def test_cleans_up_intermediate_scratch_tables(spark):
    tables_before = list_scratch_tables(spark)
    df = spark.range(8).selectExpr("id AS doc_id", "1 AS size")
    assert check_shard_sizes(assign_shards(df, ["doc_id"], shards=4)) == dict.fromkeys(
        range(4), 2
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_medians_are_weighted_by_size(spark):
    df = make_df(
        spark,
        [(n, size, float(n), "a") for n, size in enumerate([6, 1, 2, 3])],
        ROWS_SCHEMA,
    )
    sharded_df = assign_shards(df, ["source", "x"], shards=2).select(
        "doc_id", "shard", "slot"
    )
    assert tuples(sharded_df) == [(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 1, 2)]


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_stay_balanced_with_skewed_and_edge_case_values(
    shuffling_spark, random, shards
):
    values = [None, float("nan"), float("inf"), -1e300, 0.0, 0.0, 2.5]
    edge_case_rows = [
        (
            n,
            random.choice([None, -1, 0, 10, 90]),
            random.choice(values),
            random.choice([None, "", "a"]),
        )
        for n in range(600)
    ]
    df = make_df(
        shuffling_spark, edge_case_rows + [(None, 20, 0.0, "hot")] * 300, ROWS_SCHEMA
    )
    sharded_df = assign_shards(df, ["source", "x"], shards=shards)
    sizes = check_shard_sizes(sharded_df)
    assert (sharded_df.count(), sorted(sizes)) == (900, list(range(shards)))
    assert all(
        abs(size - sum(sizes.values()) / shards) <= 90 for size in sizes.values()
    )


def test_handles_oversized_row_conflicting_columns_and_empty_input(spark):
    df = make_df(spark, [(1, 10**15, None, None)], ROWS_SCHEMA)
    df = with_conflicting_columns(df, "shard", "end", "point", "weight", "key", "whole")
    (row,) = assign_shards(df, ["x"], shards=2).collect()
    assert (row.slot, row.end, row.point, row["odd.`name"]) == (
        0,
        "extra",
        "extra",
        "extra",
    )
    assert assign_shards(df.limit(0), ["x"], shards=2).isEmpty()
    assert assign_shards(df.limit(0), ["x"], target_bytes=2).isEmpty()


@pytest.mark.parametrize(
    "settings", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_of_shards_or_target_bytes(spark, settings):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_df(spark, [], ROWS_SCHEMA), ["x"], **settings)


def test_all_documents_are_sharded_and_written(spark, medium_dir, tmp_path):
    sizes = {
        doc_id: len(text.encode()) + 1
        for doc_id, text in read_document_texts(medium_dir).items()
    }
    sharded_df = document_shards(spark, medium_dir)
    assert not uses_python_worker(sharded_df)
    assert dict(tuples(sharded_df.select("doc_id", "size"))) == sizes
    deviations = [
        abs(size - sum(sizes.values()) / 8)
        for size in check_shard_sizes(sharded_df).values()
    ]
    assert len(deviations) == 8 and max(deviations) <= max(sizes.values())

    path = str(tmp_path / "shards")
    write_shards(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), sharded_df, path
    )
    written_df = spark.read.parquet(path).select(
        "doc_id", octet_length("text") + 1, "shard", "slot"
    )
    assert tuples(written_df) == tuples(
        sharded_df.select("doc_id", "size", "shard", "slot")
    )
