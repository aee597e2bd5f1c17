"""Tests for merging into a partitioned table when the key set is too large to broadcast."""

from pyspark.sql.functions import col, spark_partition_id

from starmart.operators import changes
from starmart.sources.warehouse import Table, Warehouse
from tests.comparing import assert_same_rows, tuples
from tests.shuffles import count_shuffled_rows

BY_YEAR = Table("test.by_year", partition_by="year")


def make_range_df(spark, start, end, key_expr="nullif(id DIV 2, 19900)"):
    return spark.range(start, end).selectExpr(
        "nullif(id % 3, 0) AS year", f"{key_expr} AS key", "id"
    )


def test_merge_shuffles_target_rows_once(shuffling_spark):
    load = Warehouse(shuffling_spark).load()
    target = make_range_df(shuffling_spark, 0, 40_000).union(
        make_range_df(shuffling_spark, 39_400, 39_600)
    )
    keys = make_range_df(shuffling_spark, 39_500, 40_100).drop("id")
    replacements = make_range_df(shuffling_spark, 39_700, 40_200).withColumn(
        "id", -col("id")
    )
    load.write(BY_YEAR, target)
    assert (
        0
        < count_shuffled_rows(
            load.spark, lambda: load.merge(BY_YEAR, keys, replacements)
        )
        < 50_000
    )
    assert_same_rows(
        load.read(BY_YEAR), changes.replace_by_key(target, keys, replacements)
    )


def test_merge_splits_large_partition_across_tasks(shuffling_spark, monkeypatch):
    monkeypatch.setattr(changes, "_SLICE_ROWS", 1000)
    target = make_range_df(shuffling_spark, 0, 120_000).where("year = 1")
    replacements = target.where("id < 300")
    keys = target.where("id < 600").drop("id")
    merged = changes.replace_and_repartition(target, keys, replacements, "year")
    partition_sizes = [
        size for _, size in tuples(merged.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 39_900
    assert max(partition_sizes) < 15_000
