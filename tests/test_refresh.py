"""Test the refresh end to end, from CSV files to exports, against hand-computed results."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starmart.cli import main
from starmart.plans import tables
from starmart.plans.inputs import read_stored_star
from starmart.plans.load import refresh
from starmart.plans.load.dimensions import country_dimension
from starmart.plans.load.staging import standardize_extract
from starmart.plans.maintenance.country_keys import country_dimension_merge
from starmart.plans.maintenance.releases import apply_release
from starmart.plans.reports import publishing
from starmart.plans.reports.generation import generation_by_group, renewable_evolution
from starmart.plans.reports.summary import read_latest_summary
from starmart.plans.reports.timings import TIMINGS
from starmart.sources.exports import export_path, read_export
from starmart.sources.warehouse import LoadRejectedError, Warehouse
from tests.comparing import assert_same_rows, tuples
from tests.samples import (
    EDGE_CSV,
    get_table_ddl,
    make_extract_rows,
    make_df,
    write_tables,
)

LOADED_AT = datetime(2026, 1, 1)

# Synthetic data: a country-year with two conflicting values, and a malformed line.
FLAWED_CSV = "year,iso_code,country,gdp\n2020,DUN,Dun,1\n2020,DUN,Dun,2\nx\n"

LATEST_BREAKDOWN = [
    (2022, "Arden", "Fossil", 60),
    (2022, "Arden", "Low Carbon", 30),
    (2022, "Arden", "Renewable", 10),
    (2022, "Borea", "Fossil", 30),
    (2022, "Borea", "Renewable", 10),
    (2022, "Cymra", "Fossil", 0),
    (2022, "Cymra", "Renewable", 0),
]


@pytest.fixture(scope="module", autouse=True)
def commands_share_the_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("starmart.cli.build_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    location = str(tmp_path_factory.mktemp("warehouse"))
    (csv_dir / "edge.csv").write_text(EDGE_CSV)
    (csv_dir / "late.csv").write_text(FLAWED_CSV)
    main(
        [
            "refresh",
            "--csv",
            str(csv_dir),
            "--warehouse",
            location,
            "--loaded-at",
            "2026-01-01",
        ]
    )
    return Warehouse(spark, location)


@pytest.fixture
def raw(spark):
    return make_df(spark, make_extract_rows(EDGE_CSV), get_table_ddl("energy_raw"))


def test_row_counts_are_recorded_for_each_layer(loaded):
    counts = dict(tuples(loaded.read(refresh.ROW_COUNTS)))
    assert [counts[table.name] for table in tables.LOADED_LAYERS] == [
        15,
        13,
        11,
        17,
        9,
        7,
        9,
        16,
    ]


def test_conflicts_and_malformed_lines_are_quarantined(loaded):
    conflicts_df = loaded.read(tables.CONFLICTS).select("country", "gdp")
    assert tuples(conflicts_df) == [("Dun", "1"), ("Dun", "2")]
    malformed_df = loaded.read(tables.MALFORMED_LINES).drop("file_name")
    assert tuples(malformed_df) == [(4, "field_count", "x")]


def test_date_dimension_distinguishes_current_year_from_latest_dataset_year(loaded):
    flagged_df = loaded.read(tables.DIM_DATE).where(
        "is_current_year OR is_latest_dataset_year"
    )
    assert tuples(flagged_df) == [
        (20230101, 2023, 2020, date(2023, 1, 1), False, True),
        (20260101, 2026, 2020, date(2026, 1, 1), True, False),
    ]


def test_band_change_creates_new_country_version(loaded):
    assert tuples(loaded.read(tables.DIM_COUNTRY).drop("iso_code")) == [
        (1, "Arden", "Até 1 milhão", "Baixo", 2018, 2018, False),
        (2, "Arden", "Até 1 milhão", "Médio", 2019, 2019, False),
        (3, "Arden", "Até 1 milhão", "Baixo", 2020, 2022, True),
        (4, "Borea", "10 a 100 milhões", "Unknown", 2019, 2019, False),
        (5, "Borea", "1 a 10 milhões", "Alto", 2020, 2022, True),
        (6, "Cymra", "Unknown", "Unknown", 2022, 2022, False),
        (7, "Cymra", "Acima de 100 milhões", "Unknown", 2023, 2023, True),
    ]


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (publishing.BREAKDOWN, LATEST_BREAKDOWN),
        (publishing.FACT_PERFORMANCE_REFERENCE, LATEST_BREAKDOWN),
        (publishing.SUMMARY_PERFORMANCE_REFERENCE, LATEST_BREAKDOWN),
        (
            publishing.RETENTION,
            [(2019, 0, 2, 2, 100), (2019, 1, 2, 0, 0), (2019, 3, 2, 1, 50)],
        ),
        (publishing.NULL_KEYS, [(0, 0, 0)]),
        (
            publishing.SOURCE_TOTALS,
            [
                ("Coal", "Fossil", 486),
                ("Nuclear", "Low Carbon", 30),
                ("Solar", "Renewable", 24),
            ],
        ),
    ],
)
def test_stored_reports(loaded, table, expected):
    assert tuples(loaded.read(table)) == expected


def test_country_without_generation_has_no_renewable_share(loaded):
    shares_df = loaded.read(publishing.SHARES).select(
        "country_name", "year", "renewable_share_pct"
    )
    assert [share for *_, share in tuples(shares_df)] == [0.5, 1, 0.5, 10, 4, 0, 25]


def test_ranking_export_is_sorted_descending_with_ties_broken_by_name(loaded):
    (file,) = Path(export_path(loaded, publishing.TOP_RENEWABLE_COUNTRIES)).glob(
        "*.csv"
    )
    assert file.read_text().splitlines() == [
        "year,country_name,renewable_twh",
        "2022,Arden,10.0",
        "2022,Borea,10.0",
        "2022,Cymra,0.0",
    ]


def test_jobs_run_on_loaded_warehouse(spark, loaded, tmp_path):
    output_path = str(tmp_path / "kpis")
    main(["run", "dashboard_kpis", "--data", loaded.location, "--output", output_path])
    assert tuples(spark.read.parquet(output_path)) == [
        (2022, 3, 140, 100 * 20 / 140, None)
    ]


def test_country_trend_excludes_non_renewable_sources(spark, loaded):
    trend_df = renewable_evolution(spark, loaded.location, country="Arden")
    solar_twh_by_year = {2018: 0.5, 2019: 1, 2020: 0.5, 2022: 10}
    assert tuples(trend_df) == [
        (year, "Solar", twh) for year, twh in solar_twh_by_year.items()
    ]


def test_sql_command_queries_loaded_warehouse(loaded, capsys):
    query = "SELECT max(created_at) FROM dw.fact_energy_generation"
    main(["sql", "--warehouse", loaded.location, query])
    assert "2026-01-01 00:00:00" in capsys.readouterr().out


def test_corrections_propagate_to_fact_summary_and_exports(
    spark, loaded, tmp_path, capsys
):
    corrections = [
        ("Arden", "ARD", 2022, "coal", 65.0),
        ("Arden", "ARD", 2022, "nuclear", None),
        ("Arden", "ARD", 2022, "wind", 2.0),
        ("Dun", "DUN", 2022, "wind", 1.0),
    ]
    common_fields = (None, None, None, LOADED_AT, LOADED_AT, None)
    revisions = [
        (i, *correction, *common_fields) for i, correction in enumerate(corrections)
    ]
    feed_path = str(tmp_path / "feed")
    make_df(spark, revisions, get_table_ddl("observation_revisions")).write.parquet(
        feed_path
    )
    copy_path = str(shutil.copytree(loaded.location, tmp_path / "copy"))

    main(["correct", "--feed", feed_path, "--warehouse", copy_path])
    arden = [(2022, "Arden", "Fossil", 65), (2022, "Arden", "Renewable", 12)]
    assert tuples(generation_by_group(spark, copy_path)) == arden + LATEST_BREAKDOWN[3:]
    assert (
        tuples(read_latest_summary(Warehouse(spark, copy_path)))
        == arden + LATEST_BREAKDOWN[3:]
    )
    schema = loaded.schema(publishing.BREAKDOWN)
    exported_df = read_export(Warehouse(spark, copy_path), publishing.BREAKDOWN, schema)
    assert tuples(exported_df) == arden + LATEST_BREAKDOWN[3:]
    assert "unknown_country" in capsys.readouterr().out


def test_incremental_release_matches_full_rebuild(spark, loaded, tmp_path):
    header, *old_lines = EDGE_CSV.splitlines()
    version_merge_line = "Arden,ARD,2019,1000000,1000,7,7,,,,"
    version_split_line = "Borea,BOR,2021,5,5,,,3,100,,"
    new_lines = [version_merge_line, version_split_line, "Elb,ELB,2027,5,5,1,100,,,,"]
    all_lines = [
        *(line for line in old_lines if not line.startswith("Arden,ARD,2019")),
        *new_lines,
    ]
    locations = {
        "release": shutil.copytree(loaded.location, tmp_path / "copy"),
        "refresh": tmp_path / "new",
    }
    for (command, location), lines in zip(
        locations.items(), (new_lines, all_lines), strict=True
    ):
        (file := tmp_path / f"{command}.csv").write_text("\n".join([header, *lines]))
        main(
            [
                command,
                "--csv",
                str(file),
                "--warehouse",
                str(location),
                "--loaded-at",
                "2026-01-01",
            ]
        )

    incremental, rebuilt = (
        Warehouse(spark, str(location)) for location in locations.values()
    )
    for table in (*publishing.REPORTS, tables.ANNUAL_SUMMARY, tables.DIM_DATE):
        assert_same_rows(incremental.read(table), rebuilt.read(table))
    assert_same_rows(
        *(read_export(wh, publishing.SHARES) for wh in (incremental, rebuilt))
    )
    row_count_dfs = (
        read_export(wh, refresh.ROW_COUNTS) for wh in (incremental, rebuilt)
    )
    assert_same_rows(*(df.where("object_name LIKE 'dw.%'") for df in row_count_dfs))
    columns = (
        "country_name",
        "year",
        "source_code",
        "electricity_twh",
        "start_year",
        "end_year",
    )
    assert_same_rows(
        *(read_stored_star(wh).flatten(*columns) for wh in (incremental, rebuilt))
    )

    first_run_dfs = [
        incremental.read(table) for table in (tables.DIM_COUNTRY, tables.FACT)
    ]
    replay_df = make_df(
        spark,
        make_extract_rows("\n".join([header, *new_lines])),
        get_table_ddl("energy_raw"),
    )
    apply_release(incremental, replay_df, LOADED_AT)
    for table, before_df in zip(
        (tables.DIM_COUNTRY, tables.FACT), first_run_dfs, strict=True
    ):
        assert_same_rows(incremental.read(table), before_df)


def test_dimension_jobs_preserve_fact_country_references_or_are_rejected(
    spark, loaded, tmp_path
):
    def collect_facts():
        return tuples(
            read_stored_star(wh_copy).flatten(
                "country_name", "year", "start_year", "source_code"
            )
        )

    wh_copy = Warehouse(spark, str(shutil.copytree(loaded.location, tmp_path / "copy")))
    before = collect_facts()
    changed_dir = write_tables(
        tmp_path, energy_raw=make_extract_rows(EDGE_CSV + "Aal,AAL,2010,1,1,,,,,,")
    )
    for data_dir in (wh_copy.location, changed_dir):
        country_dimension_merge(spark, data_dir, wh_copy.location, stored_through=2019)
        assert collect_facts() == before
    assert tuples(wh_copy.read(tables.DIM_COUNTRY))[-1][:2] == (8, "Aal")
    with pytest.raises(LoadRejectedError, match="load both together"):
        country_dimension(spark, changed_dir, wh_copy.location)
    assert collect_facts() == before


def test_benchmark_times_fact_and_aggregate_queries(loaded):
    main(["benchmark", "--warehouse", loaded.location, "--runs", "2"])
    timings_df = loaded.read(TIMINGS).where(
        "best_ms BETWEEN 0 AND avg_ms AND speedup > 0"
    )
    assert tuples(timings_df.select("query_name", "runs", "rows_returned")) == [
        ("aggregated_table", 2, len(LATEST_BREAKDOWN)),
        ("fact_original", 2, len(LATEST_BREAKDOWN)),
    ]


def test_jobs_and_folders_can_be_listed(loaded, capsys):
    main(["jobs"])
    assert "star_load" in capsys.readouterr().out
    main(["folders", "--warehouse", loaded.location])
    assert (
        export_path(loaded, publishing.TOP_RENEWABLE_COUNTRIES)
        in capsys.readouterr().out.splitlines()
    )


def test_extract_with_missing_columns_is_rejected(raw):
    with pytest.raises(ValueError, match="lacks the columns gdp, wind_electricity"):
        standardize_extract(raw.drop("wind_electricity", "gdp"))


def test_unknown_step_is_rejected(warehouse, raw):
    with pytest.raises(ValueError, match="no step 'facts'"):
        refresh.refresh_star(warehouse, raw, LOADED_AT, stop_after="facts")


def test_failed_refresh_commits_nothing_and_resumes_from_failed_step(
    warehouse, raw, monkeypatch
):
    def collect_countries():
        dfs = map(warehouse.read, (tables.DIM_COUNTRY, tables.ANNUAL_SUMMARY))
        return {row for df in dfs for row in tuples(df.select("country_name"))}

    def fail_after_partial_write(load, loaded_at):
        load.write(tables.FACT, load.read(tables.FACT).limit(1))
        raise OSError("storage went away")

    borea_df = raw.where(col("country") == "Borea")
    refresh.refresh_star(warehouse, borea_df, LOADED_AT, run_id="monday")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "store_fact", fail_after_partial_write)
        refresh.refresh_star(warehouse, raw, LOADED_AT, run_id="tuesday")
    assert collect_countries() == {("Borea",)}

    # Completed steps are skipped, so the resumed run does not need the extract.
    refresh.refresh_star(warehouse, raw.limit(0), LOADED_AT, run_id="tuesday")
    refresh.refresh_star(warehouse, borea_df, LOADED_AT, run_id="monday")
    assert warehouse.read(tables.FACT).count() == 16
    assert tuples(warehouse.read(tables.ANNUAL_SUMMARY, [2022])) == LATEST_BREAKDOWN
