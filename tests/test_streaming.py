"""Tests that stream output is independent of batching, arrival order, duplicates and restarts."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from starmart.cli import main
from starmart.equivalent_sql import load_statements
from starmart.plans.energy import FACT_KEYS
from starmart.plans.inputs import read_star
from starmart.sources.warehouse import Load
from starmart.streaming import extract, figures, revisions
from tests.comparing import assert_same_rows, run_sql, tuples
from tests.samples import (
    make_arrow_table,
    get_table_ddl,
    generate_edge_case_tables,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=1)
FEED = [
    Row(**row)
    for row in make_arrow_table(
        TABLES["observation_revisions"], get_table_ddl("observation_revisions")
    ).to_pylist()
]


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to a new inbox file, then run a stream until all available input is processed."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_process(
        start_stream,
        rows,
        table="observation_revisions",
        read_stream=revisions.read_feed,
    ):
        pq.write_table(
            make_arrow_table(rows, get_table_ddl(table)), inbox / f"{uuid4()}.parquet"
        )
        start_stream(read_stream(spark, str(inbox)), warehouse).awaitTermination()

    return write_and_process


def make_revision(revision_id, day, year, twh, share=None):
    revised_at = datetime(2026, 3, day)
    return (
        revision_id,
        "Arden",
        "ARD",
        year,
        "solar",
        twh,
        share,
        None,
        None,
        revised_at,
        revised_at,
        None,
    )


def get_expected_latest_observations():
    sorted_revisions = sorted(FEED, key=lambda row: (row.revised_at, row.revision_id))
    latest_by_key = {row[1:5]: row for row in sorted_revisions if None not in row[1:5]}
    return [row for row in latest_by_key.values() if row.electricity_twh is not None]


def test_streamed_observations_match_batch_load(warehouse, deliver, odd_dir):
    raw_rows = TABLES["energy_raw"]
    for batch in (raw_rows[:200], [], raw_rows[200:]):
        deliver(extract.follow_observations, batch, "energy_raw", extract.read_arrivals)
    expected = run_sql(load_statements()["source_observations"], odd_dir)

    # An orphan file from a failed task was never committed, so it must not be read.
    pq.write_table(
        expected, f"{warehouse.path(extract.LIVE_OBSERVATIONS.name)}/stray.parquet"
    )
    assert_same_rows(warehouse.read(extract.LIVE_OBSERVATIONS), expected)


def test_replay_after_crash_does_not_duplicate_keyed_revisions(
    spark, warehouse, deliver, odd_dir, monkeypatch
):
    start_stream = partial(revisions.follow_fact_keys, star=read_star(spark, odd_dir))
    original_publish = Load.publish

    def publish_and_crash(load):
        original_publish(load)
        raise OSError("lost before the stream saved its progress")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Load, "publish", publish_and_crash)
        deliver(start_stream, FEED[:400])
    deliver(start_stream, FEED[400:])

    keyed_df, rejected_df = map(
        warehouse.read, (revisions.KEYED_REVISIONS, revisions.REJECTED_REVISIONS)
    )
    expected = run_sql(load_statements()["keyed_revisions"], odd_dir).drop_columns(
        "remarks"
    )
    assert_same_rows(keyed_df.union(rejected_df).drop("status"), expected)
    assert keyed_df.count() == len(expected.select(FACT_KEYS).drop_null())


def test_daily_counts_deduplicate_revisions(warehouse, deliver):
    for batch in (FEED[:400], FEED[400:]):
        deliver(revisions.follow_daily_revisions, batch)
    flags_by_key = defaultdict(list)
    for row in set(FEED):
        is_late = row.received_at - row.revised_at > timedelta(hours=24)
        flags_by_key[row.revised_at.date(), row.source_code].append(
            (1, row.electricity_twh is None, is_late)
        )
    expected = [
        (*key, *map(sum, zip(*flags, strict=True)))
        for key, flags in flags_by_key.items()
    ]
    assert Counter(tuples(warehouse.read(revisions.DAILY_REVISIONS))) == Counter(
        expected
    )


def test_latest_figures_keep_latest_revision_per_key_unless_withdrawn(
    warehouse, deliver
):
    for batch in (FEED[:400], FEED[400:]):
        deliver(figures.follow_latest_figures, batch)
    expected = [
        (*r[1:5], r.revision_id, *r[5:7], r.revised_at)
        for r in get_expected_latest_observations()
    ]
    assert tuples(warehouse.read(figures.LATEST_FIGURES)) == sorted(expected)


def test_totals_apply_corrections_and_ignore_stale_revisions_after_withdrawal(
    warehouse, deliver
):
    deliver(
        figures.follow_group_totals,
        [make_revision(1, 2, 2020, 5.0), make_revision(2, 2, 2021, 1e18)],
    )
    deliver(
        figures.follow_group_totals,
        [make_revision(3, 9, 2020, None), make_revision(4, 2, 2021, 0.25)],
    )
    deliver(
        figures.follow_group_totals,
        [make_revision(5, 8, 2020, 7.0), make_revision(2, 2, 2021, 1e18)],
    )
    assert tuples(warehouse.read(figures.GROUP_TOTALS)) == [
        (2021, "Renewable", 1, 0.25)
    ]


def test_corrections_reassign_or_remove_cohort(warehouse, deliver):
    def apply_revisions(*rows):
        deliver(figures.follow_solar_cohorts, rows)
        return tuples(
            warehouse.read(figures.SOLAR_COHORTS).select("cohort_year", "passing_years")
        )

    assert apply_revisions(
        make_revision(1, 1, 2020, 1.0, 1.0), make_revision(2, 1, 2019, 1.0, 0.9)
    ) == [(2020, 1)]
    assert apply_revisions(make_revision(3, 2, 2019, 1.0, 3.0)) == [(2019, 2)]
    assert apply_revisions(make_revision(4, 3, 2019, 1.0, 0.5)) == [(2020, 1)]
    assert apply_revisions(make_revision(5, 4, 2020, None, 9.0)) == []


def test_stream_rejects_restart_with_different_threshold(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.cli.build_session", lambda: spark)
    inbox = (
        write_tables(tmp_path, observation_revisions=FEED)
        + "/observation_revisions.parquet"
    )
    main(
        ["follow", "solar_cohorts", "--inbox", inbox, "--warehouse", warehouse.location]
    )
    assert not warehouse.read(figures.SOLAR_COHORTS).isEmpty()
    with pytest.raises(ValueError, match="built with threshold=1.0"):
        figures.follow_solar_cohorts(
            revisions.read_feed(spark, inbox), warehouse, threshold=3.0
        )


@pytest.mark.parametrize(
    "follow",
    [
        figures.follow_latest_figures,
        figures.follow_group_totals,
        figures.follow_solar_cohorts,
    ],
)
def test_one_percent_batch_writes_under_five_percent_of_rows(
    spark, warehouse, deliver, follow
):
    def ingest_and_count_rows(day, country_ids):
        shared_fields = make_revision(0, day, 2020, 1.0, 2.0)[2:]
        deliver(
            follow,
            [(day * 10**6 + n, f"Country {n}", *shared_fields) for n in country_ids],
        )
        files = Path(warehouse.location, "live").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_root.glob("*/scratch-*"))
    assert ingest_and_count_rows(1, range(20_000)) * 1.05 > ingest_and_count_rows(
        2, range(0, 20_000, 100)
    )
    assert set(scratch_root.glob("*/scratch-*")) == paths_before
