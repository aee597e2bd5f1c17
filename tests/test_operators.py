"""Test the generic operators against brute-force results on small datasets."""

import itertools
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, floor, spark_partition_id, when

from starmart.operators import scd2
from starmart.operators.changes import reconcile, replace_by_key
from starmart.operators.components import component_roots, label_connected_pairs
from starmart.operators.constraints import (
    Constraints,
    filter_valid_rows,
    constraint_report,
)
from starmart.operators.duplicates import collapse_copies
from starmart.operators.intervals import count_overlaps, with_version_key
from starmart.operators.joins import lookup_join
from starmart.operators.numbering import number_rows
from starmart.operators.ranking import concentration, top_per_period
from starmart.operators.sizing import fits_broadcast, is_small_by_stats
from starmart.operators.timelines import value_history
from tests.comparing import assert_same_rows, tuples
from tests.samples import make_df

HISTORY = scd2.Scd2Spec("key", ("name",), ("band",), "year", "first", "last")
SNAPSHOTS_SCHEMA = "name STRING, year INT, band STRING"


def make_skewed_df(spark, hot_key):
    """Return 60,000 rows in eight partitions, half of them duplicates with key ``hot_key``."""
    is_hot = col("id") % 2 == 0
    return spark.range(60_000, numPartitions=8).select(
        when(is_hot, hot_key).otherwise(col("id") % 999).alias("key"),
        when(~is_hot, col("id")).alias("payload"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark, hot_key=7)
    lookup_df = shuffling_spark.range(1000).select((col("id") % 500).alias("key"), "id")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, ["key"], how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("partitions", [1, 8])
def test_lookup_join_distributes_hot_key_across_partitions(
    shuffling_spark, hot_key, partitions
):
    lookup_df = shuffling_spark.range(500).select(col("id").alias("key"), "id")
    df = make_skewed_df(shuffling_spark, hot_key).coalesce(partitions)
    joined_df = lookup_join(df, lookup_df, ["key"], "left")
    sizes = [
        size for _, size in tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 20_000


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="'full'"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_broadcast_check_uses_actual_size_of_filtered_table(spark):
    large_df = spark.range(2_000_000)
    filtered_df = large_df.where(col("id") < 10)
    assert not is_small_by_stats(filtered_df)
    assert fits_broadcast(filtered_df)
    assert not fits_broadcast(large_df)


def test_rows_are_numbered_without_gaps_across_partitions(shuffling_spark):
    values = Random(1).sample(range(100_000), 3000)
    df = make_df(
        shuffling_spark, [(value % 2, value) for value in values], "hot INT, value INT"
    )
    expected = [(*row, number) for number, row in enumerate(tuples(df), start=1)]
    assert tuples(number_rows(df, ["hot", "value"], "number")) == expected


def test_row_numbers_and_salted_joins_are_correct_after_task_retries(shuffling_spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 4 == 0
        ):
            raise OSError("executor lost")

    df = make_skewed_df(shuffling_spark, hot_key=7)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    lookup_df = df.select("key").distinct()
    numbered_df = number_rows(
        lookup_join(flaky_df, lookup_df, ["key"]), df.columns, "number"
    )
    assert tuples(numbered_df) == [
        (*row, number) for number, row in enumerate(tuples(df), start=1)
    ]


def test_duplicates_conflict_when_same_value_is_in_different_columns(spark):
    rows = [
        (1, None, 2.0),
        (1, 2.0, None),
        (2, None, 0.0),
        (2, None, -0.0),
        (3, None, None),
    ]
    deduplicated_df = collapse_copies(
        make_df(spark, rows, "key INT, a DOUBLE, b DOUBLE"), ["key"]
    )
    assert tuples(deduplicated_df.drop("a", "b")) == [
        (1, 2, True),
        (2, 2, False),
        (3, 1, False),
    ]


def test_scd2_tracks_nulls_and_does_not_split_versions_on_gaps(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 5, None),
        ("a", 6, "x"),
        ("b", 3, None),
    ]
    assert tuples(
        scd2.build_dimension(make_df(spark, rows, SNAPSHOTS_SCHEMA), HISTORY)
    ) == [
        (1, "a", "x", 1, 1, False),
        (2, "a", None, 2, 5, False),
        (3, "a", "x", 6, 6, True),
        (4, "b", None, 3, 3, True),
    ]


def test_scd2_merge_extends_closes_and_inserts_versions_idempotently(spark):
    initial_rows = [
        ("b", 1, "x"),
        ("b", 2, "x"),
        ("c", 1, "x"),
        ("c", 2, "y"),
        ("d", 1, "x"),
    ]
    updates_df = make_df(
        spark, [("a", 3, "x"), ("b", 4, "x"), ("c", 3, "x")], SNAPSHOTS_SCHEMA
    )
    target_df = scd2.build_dimension(
        make_df(spark, initial_rows, SNAPSHOTS_SCHEMA), HISTORY
    )
    merged_df = scd2.merge_dimension(target_df, updates_df, HISTORY)
    expected = [
        (1, "b", "x", 1, 4, True, "updated"),
        (2, "c", "x", 1, 1, False, "unchanged"),
        (3, "c", "y", 2, 2, False, "updated"),
        (4, "d", "x", 1, 1, True, "unchanged"),
        (5, "a", "x", 3, 3, True, "inserted"),
        (6, "c", "x", 3, 3, True, "inserted"),
    ]
    assert tuples(merged_df) == expected
    remerged_df = scd2.merge_dimension(merged_df.checkpoint(), updates_df, HISTORY)
    assert tuples(remerged_df) == [(*row[:-1], "unchanged") for row in expected]


def test_version_key_lookup_does_not_duplicate_or_drop_rows(spark):
    versions = [(1, "a", 1, 5), (2, "a", 4, 6), (3, "a", 9, 8)]
    rows = [("a", 1), ("a", 4), ("a", 4), ("a", 8), ("a", None), ("b", 1), (None, 1)]
    df = with_version_key(
        make_df(spark, rows, "name STRING, year INT"),
        make_df(spark, versions, "key INT, name STRING, first INT, last INT"),
        HISTORY,
    )
    expected = [
        (1, True),
        (2, True),
        (2, True),
        (None, True),
        (None, True),
        *[(None, False)] * 2,
    ]
    assert Counter(tuples(df)) == Counter(
        row + e for row, e in zip(rows, expected, strict=True)
    )


def test_overlap_counts_match_brute_force(spark):
    rng = Random(2)
    rows = [
        (rng.choice("aab"), rng.randrange(12), rng.randrange(12)) for _ in range(300)
    ]
    expected = [
        (
            key,
            lo,
            hi,
            count,
            sum(k == key and max(lo, a) <= min(hi, b) for k, a, b in rows) - 1,
        )
        for (key, lo, hi), count in sorted(Counter(rows).items())
        if lo <= hi
    ]
    intervals_df = make_df(spark, rows, "key STRING, lo INT, hi INT")
    assert tuples(count_overlaps(intervals_df, ["key"], "lo", "hi")) == expected


@pytest.mark.parametrize("slice_length", [1, 7, 1000])
def test_value_history_is_independent_of_time_bucket_size(spark, slice_length):
    rng, events, expected = Random(3), [], []
    for key in "ab":
        values = [
            (time, rng.choice([None, 1, 1, 1, 1, 2])) for time in range(0, 400, 2)
        ]
        starts = [
            next(run)
            for _, run in itertools.groupby(values, key=lambda event: event[1])
        ]
        ends = [*(time for time, _ in starts[1:]), None]
        events += [(key, *event) for event in values]
        expected += [
            (key, n + 1, value, time, ends[n]) for n, (time, value) in enumerate(starts)
        ]
    df = make_df(spark, events, "key STRING, time INT, value INT")
    history_df = value_history(
        df, ["key"], "time", "value", floor(col("time") / slice_length)
    )
    assert tuples(history_df) == expected


def test_previous_rank_includes_ranks_outside_top_k(spark):
    rows = [
        (1, "a", 3.0),
        (1, "b", 2.0),
        (1, "c", 2.0000001),
        (2, "c", 9.0),
        (2, "d", 8.0),
    ]
    totals_df = make_df(
        spark, [*rows, (4, "c", 1.0)], "year INT, name STRING, value DOUBLE"
    )
    assert tuples(
        top_per_period(totals_df, "year", "name", "value", k=2).drop("value")
    ) == [
        (1, "a", 1, None),
        (1, "b", 2, None),
        (2, "c", 1, 3),
        (2, "d", 2, None),
        (4, "c", 1, None),
    ]


def test_concentration_is_exact_with_ties_and_close_values(spark):
    rng = np.random.default_rng(4)
    groups = {
        "alone": [5.0],
        "close": rng.uniform(1, 1.002, 500),
        "equal": [0.1] * 10,
        "on the edge": [4.0, 1.0],
        "spread": rng.lognormal(0, 3, 500),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = concentration(
        make_df(spark, rows, "name STRING, value DOUBLE"), ["name"], "value", 0.8
    )
    cumulative = {
        name: np.sort(values)[::-1].cumsum() / sum(values)
        for name, values in groups.items()
    }
    expected = [
        (name, 1 + (shares.round(9) < 0.8).sum()) for name, shares in cumulative.items()
    ]
    assert tuples(result_df.select("name", "members_needed")) == expected


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = Random(5)
    nodes = rng.sample(range(700), 700)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[300:500]),
        *(tuple(rng.choices(nodes[500:], k=2)) for _ in range(150)),
    ]
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        component = groups[src] | groups[dst]
        groups.update(dict.fromkeys(component, component))
    expected = sorted(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    assert (
        tuples(component_roots(make_df(spark, edges, "one INT, other INT"))) == expected
    )


def test_connected_pairs_treat_equal_values_in_different_columns_as_distinct_nodes(
    spark,
):
    pairs_df = make_df(
        spark, [("ABC", "x"), ("b", "ABC"), ("c", "ABC")], "name STRING, code STRING"
    )
    groups = defaultdict(list)
    for name, _, group in tuples(
        label_connected_pairs(pairs_df, "name", "code", "group")
    ):
        groups[group].append(name)
    assert groups == {"ABC": ["ABC"], "b": ["b", "c"]}


def test_uniqueness_checks_ignore_null_keys_and_reject_all_duplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (None, "c"),
        (None, "d"),
        (4, None),
        (5, None),
    ]
    df = make_df(spark, rows, "id INT, code STRING")
    constraints = Constraints(
        not_null=("id",), primary_key=("id",), unique=(("code",),)
    )
    assert tuples(constraint_report(df, constraints)) == [
        ("not_null", "id", 2, None),
        ("primary_key", "id", 2, 1),
        ("unique", "code", 4, 2),
    ]
    assert tuples(filter_valid_rows(df, constraints)) == [(4, None), (5, None)]


def test_primary_key_must_be_declared_not_null():
    with pytest.raises(ValueError, match="not null"):
        Constraints(not_null=("a",), primary_key=("a", "b"))


def test_replace_by_key_updates_inserts_and_deletes(spark):
    schema = "id INT, value STRING"
    target_df = make_df(
        spark, [(None, "old"), (1, "old"), (1, "old"), (2, "old"), (3, "old")], schema
    )
    keys_df = make_df(spark, [(None,), (1,), (2,), (4,)], "id INT")
    replacements_df = make_df(spark, [(None, "new"), (1, "new"), (4, "new")], schema)
    merged_df = replace_by_key(target_df, keys_df, replacements_df)
    assert tuples(merged_df) == [(None, "new"), (1, "new"), (3, "old"), (4, "new")]


def test_reconcile_reports_missing_keys_and_differences_above_tolerance(spark):
    schema = "id INT, value DOUBLE"
    summary_df = make_df(
        spark, [(1, 1.0), (2, None), (3, 1.0), (4, None), (5, None)], schema
    )
    detail_df = make_df(
        spark, [(1, 1.05), (2, None), (3, 1.2), (4, 0.0), (6, 1.0)], schema
    )
    assert tuples(reconcile(summary_df, detail_df, ["id"], "value", tolerance=0.1)) == [
        (3, "differs", 1.0, 1.2),
        (4, "differs", None, 0.0),
        (5, "summary_only", None, None),
        (6, "detail_only", None, 1.0),
    ]
