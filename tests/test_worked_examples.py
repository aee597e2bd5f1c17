"""Tests that run jobs on small inputs against hand-calculated results. All data is synthetic."""

from datetime import date, datetime

import pytest

from starmart.jobs import all_jobs
from starmart.plans.energy import SOURCES
from tests.comparing import tuples
from tests.samples import make_extract_rows, make_line_rows, write_tables

JOBS = all_jobs()
SOURCE_KEYS = {source.code: source.key for source in SOURCES}
LOADED_AT = datetime(2026, 1, 1)
SMALL, LARGE = "Até 1 milhão", "1 a 10 milhões"

# Each date key equals its year. Brazil has surrogate keys 1 and 2; Arden has 3 and 4.
CALENDAR = [(year, year, year // 10 * 10) for year in range(1980, 2031)]
VERSIONS = [
    (1, "Brazil", "BRZ", SMALL, "Baixo", 1980, 2009, True),
    (2, "Brazil", "BRZ", LARGE, "Alto", 2012, 2030, False),
    (3, "Arden", "ARD", SMALL, "Baixo", 1980, 2030, True),
    (4, "Arden", "ARX", SMALL, "Médio", 1980, 2030, True),
]

EXTRACT = make_extract_rows("""\
country,iso_code,year,gdp,solar_electricity
A,AAA,2020,12.5,1
A,AAA,2020.0,+12.50,1e0
A,AAA,2021,,2
A,AAA,2021,7,4
A,AAA,2022,-3,NaN
World,,2020,inf,8
Bloc,AGG_X,2020,NA,16
A,AAA,2020.5,"1,5",32
NA,AAA,,n/a,64
""")


def fact(year, country_key, source, twh=None, share=None, population=None):
    source_key = SOURCE_KEYS.get(source, source)
    return year, country_key, source_key, twh, share, population, None, LOADED_AT


def make_revision(
    revision_id, year, twh=1.0, made=(2, 1), received=(2, 1), name="Brazil"
):
    timestamps = datetime(2026, *made), datetime(2026, *received)
    return (
        revision_id,
        name,
        "BRZ",
        year,
        "solar",
        twh,
        None,
        None,
        None,
        *timestamps,
        None,
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on the given tables and return its rows, with doubles rounded to six decimals."""

    def run_job(job_name, *facts, **tables):
        defaults = {
            "dim_date": CALENDAR,
            "dim_country": VERSIONS,
            "fact_energy_generation": facts,
        }
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path_factory.mktemp(job_name), **defaults | tables)
        )
        return [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in tuples(result_df)
        ]

    return run_job


def test_line_chart_sampling_intervals(run):
    wind = [fact(1990 + n, 1, "wind", n) for n in range(29)]
    solar = [
        fact(2001, 1, "solar", -3),
        fact(2002, 1, "solar", 31),
        fact(2019, 1, "solar"),
    ]
    rows = run("line_chart_data", *wind, *solar, fact(2002, 1, "coal", 99))
    assert [row for row in rows if row[1] == "Solar"] == [
        (2001, "Solar", -3, 40, -0.075, True, False),
        (2002, "Solar", 31, 40, 0.775, True, True),
    ]
    assert [row[0] for row in rows if row[1] == "Wind" and row[5]] == list(
        range(1990, 2019, 2)
    )
    assert sorted({row[0] for row in rows if row[6]}) == [*range(1990, 2018, 3), 2018]


def test_bar_chart_sorts_ascending_with_name_tiebreak_and_minimum_scale(run):
    facts = (
        fact(2020, 2, "wind", 0.3),
        fact(2020, 3, "wind", 0.1),
        fact(2020, 4, "solar", 0.2),
    )
    assert run(
        "bar_chart_data", *facts, fact(2019, 3, "wind", 9), fact(2020, 3, "coal", 9)
    ) == [
        (1, 2020, "Arden", 0.3, 0.3),
        (2, 2020, "Brazil", 0.3, 0.3),
    ]


def test_share_matrices_cover_thirty_years_up_to_latest_share_per_country(run):
    brazil_shares = [
        (1990, "coal", 90),
        (1991, "hydro", 30),
        (1991, "hydro", 50),
        (2020, "wind", -2),
    ]
    facts = [
        fact(year, 1, source, share=share) for year, source, share in brazil_shares
    ]
    facts += [fact(2025, 2, "gas", twh=5), fact(1985, 3, "oil", share=0.5)]
    assert run("average_source_shares", *facts) == [
        (1990, "Coal", 90),
        (1991, "Hydro", 40),
        (2020, "Wind", -2),
    ]
    assert run("share_heatmap", *facts) == [
        (1991, "Hydro", 1, 40, 1),
        (1991, "Wind", 2, 0, 0),
        (2020, "Hydro", 1, 0, 0),
        (2020, "Wind", 2, -2, 0),
    ]
    assert run("country_share_matrices", *facts) == [
        ("Arden", 1985, "Oil", 0.5, True, 0.5),
        ("Brazil", 1991, "Hydro", 40, True, 1),
        ("Brazil", 1991, "Wind", 0, False, 0),
        ("Brazil", 2020, "Hydro", 0, False, 0),
        ("Brazil", 2020, "Wind", -2, True, 0),
    ]


def test_downsampling_starts_at_28_points_and_scale_includes_dropped_points(run):
    long_series = [fact(1990 + n, 3, "wind", 100 if n == 27 else 5) for n in range(28)]
    short_series = [
        fact(1990 + n, 3, "coal", None if n == 27 else 0.5) for n in range(28)
    ]
    assert run("series_thinning", *long_series, *short_series) == [
        *(("Arden", "coal", year, 0.5, 0.5) for year in range(1990, 2017)),
        *(("Arden", "wind", year, 5, 0.05) for year in range(1990, 2017, 2)),
    ]


def test_growth_and_gap_filling_use_calendar_years(run):
    values = [
        (2010, 3, 0),
        (2011, 3, 2),
        (2012, 3, 1),
        (2012, 4, 3),
        (2013, 3, None),
        (2015, 3, 12),
    ]
    facts = [fact(year, key, "gas", twh) for year, key, twh in values]
    assert [row[2:] for row in run("yearly_growth", *facts)] == [
        (2010, 0, None, 0, 0),
        (2011, 2, None, 1, 2),
        (2012, 4, 2, 2, 6),
        (2015, 12, None, 6, 18),
    ]
    assert run("series_gap_fill", *facts) == [
        ("Arden", "gas", 2013, 2012, 2015, 6.666667),
        ("Arden", "gas", 2014, 2012, 2015, 9.333333),
    ]


def test_forecast_uses_ten_year_window_requires_three_points_and_clamps_at_zero(run):
    series = {
        "gas": {2010: 999, 2011: 2, 2016: 12, 2020: 20},
        "coal": {2000: 5, 2001: 3, 2002: 1},
        "oil": {2010: 1, 2019: 1, 2020: 1},
    }
    facts = [
        fact(y, 3, source, twh)
        for source, points in series.items()
        for y, twh in points.items()
    ]
    assert run("generation_trend_forecast", *facts) == [
        ("Arden", "coal", 3, -2, 2003, 0),
        ("Arden", "gas", 3, 2, 2021, 22),
    ]


def test_leading_source_changes_skip_years_without_leader_and_break_ties_by_code(run):
    values = [
        (2000, "wind", 1),
        (2001, "coal", 0),
        (2005, "wind", 3),
        (2005, "gas", 3),
        (2006, "gas", 1),
    ]
    assert run(
        "leading_source_changes", *(fact(y, 3, s, twh) for y, s, twh in values)
    ) == [("Arden", 2005, 2000, "wind", "gas", 3)]


def test_outlier_exceeds_five_times_median_of_at_least_two_neighbors(run):
    series = {
        "gas": {1999: 500, 2000: 1, 2003: 11, 2006: 3},
        "coal": {2000: 1, 2003: 10, 2006: 3},
        "oil": {2000: 0, 2003: 10, 2006: 0},
    }
    facts = [
        fact(y, 3, source, twh)
        for source, points in series.items()
        for y, twh in points.items()
    ]
    assert run("generation_outliers", *facts) == [("Arden", "gas", 2003, 11, 2, 2, 5.5)]


def test_spells_and_first_crossings_use_inclusive_one_percent_threshold(run):
    shares = [
        (2000, 0.9),
        (2000, 0.9),
        (2001, 1),
        (2002, 0),
        (2002, 4),
        (2003, 0.5),
        (2004, 2),
        (2007, 2),
    ]
    facts = [fact(year, 3, "solar", share=share) for year, share in shares]
    facts += [
        fact(2005, 3, "solar", twh=9),
        fact(2001, 1, "solar", share=3),
        fact(2001, 1, "oil", share=3),
    ]
    assert run("solar_threshold_spells", *facts) == [
        ("Arden", 1, 2001, 2002, "fell_below"),
        ("Arden", 2, 2004, 2004, "gap"),
        ("Arden", 3, 2007, 2007, "open"),
        ("Brazil", 1, 2001, 2001, "open"),
    ]
    assert run("first_crossings", *facts) == [
        ("Arden", "solar", 2001, 2),
        ("Brazil", "oil", 2001, 1),
        ("Brazil", "solar", 2001, 2),
    ]


def test_latest_share_uses_latest_year_of_entire_fact_table(run):
    facts = (
        fact(2020, 1, "wind", 1),
        fact(2020, 2, "nuclear", 2),
        fact(9999, 1, "wind", 5),
    )
    assert run("latest_renewable_share", *facts) == [(2020, "Brazil", 1, 3, 33.33)]
    assert run("latest_renewable_share", *facts, fact(2021, None, None)) == []


def test_pivot_and_rollup_distinguish_zero_from_null(run):
    facts = [
        fact(2019, 3, "wind", 0),
        fact(2020, 1, "wind", 2),
        fact(2020, 2, "wind", 3),
        fact(2020, 4, "oil"),
    ]
    assert run("generation_pivot", *facts) == [
        ("Arden", 2019, None, 0, *[None] * 7),
        ("Arden", 2020, *[None] * 9),
        ("Brazil", 2020, None, 5, *[None] * 7),
    ]
    assert run("decade_rollup", *facts) == [
        (None, None, None, 4, 2, 5),
        (None, "Fossil", None, 1, 1, None),
        (None, "Fossil", "Oil", 1, 1, None),
        (None, "Renewable", None, 3, 2, 5),
        (None, "Renewable", "Wind", 3, 2, 5),
        (2010, None, None, 1, 1, 0),
        (2010, "Renewable", None, 1, 1, 0),
        (2010, "Renewable", "Wind", 1, 1, 0),
        (2020, None, None, 3, 2, 5),
        (2020, "Fossil", None, 1, 1, None),
        (2020, "Fossil", "Oil", 1, 1, None),
        (2020, "Renewable", None, 2, 1, 5),
        (2020, "Renewable", "Wind", 2, 1, 5),
    ]


def test_reports_as_is_and_as_was_bands_and_counts_population_once(run):
    facts = (
        fact(2000, 1, "wind", 1, population=1e6),
        fact(2000, 1, "nuclear", 2, population=2e6),
        fact(2000, 3, "coal", 5, population=2e6),
        fact(2000, 4, "coal", 7, population=0),
    )
    assert run("generation_by_income_band", *facts) == [
        ("as_is", 2000, "Alto", 1, 3, 1),
        ("as_is", 2000, "Baixo", 1, 5, 0),
        ("as_is", 2000, "Médio", 1, 7, 0),
        ("as_was", 2000, "Baixo", 2, 8, 1),
        ("as_was", 2000, "Médio", 1, 7, 0),
    ]
    assert run("low_carbon_per_capita", *facts) == [(2000, SMALL, 2, 4e6, 2000, 750)]


def test_band_transitions_count_changes_and_distinct_countries_separately(run):
    band_changes = [(5, "Alto", 2010), (6, "Baixo", 2013), (7, "Alto", 2019)]
    versions = [
        *VERSIONS,
        *(
            (key, "Arden", "ARD", SMALL, band, y, y, False)
            for key, band, y in band_changes
        ),
    ]
    assert run("band_transitions", dim_country=versions) == [
        ("gdp_per_capita", 2010, "Alto", "Baixo", 1, 1),
        ("gdp_per_capita", 2010, "Baixo", "Alto", 3, 2),
        ("population", 2010, SMALL, LARGE, 1, 1),
    ]


def test_every_fact_is_flattened_or_reported_as_orphan(run):
    matched = [fact(2020, 1, "oil")] * 2
    orphans = [
        fact(None, 99, "oil", 1),
        *[fact(2020, None, "oil", 2)] * 2,
        fact(9999, 3, 77, 3),
    ]
    assert run("audit_orphans", *matched, *orphans) == [
        ("fact_to_dim_country", 3),
        ("fact_to_dim_date", 2),
        ("fact_to_dim_energy_source", 1),
    ]
    orphan_flags = [
        (True, True, False),
        *[(False, True, False)] * 2,
        (True, False, True),
    ]
    assert run("orphan_rows", *matched, *orphans) == [
        row + flags for row, flags in zip(orphans, orphan_flags, strict=True)
    ]
    flattened_row = (
        2020,
        2020,
        "Brazil",
        "BRZ",
        SMALL,
        "Baixo",
        "oil",
        "Fossil",
        None,
        None,
    )
    assert run("star_flatten", *matched, *orphans) == [flattened_row, flattened_row]


def test_share_consistency_audit_allows_five_point_tolerance(run):
    facts = [
        fact(2020, 3, "wind", 1, 30),
        fact(2020, 3, "coal", 3, 69.5),
        fact(2020, 4, "coal", 0, 50),
    ]
    assert run("audit_share_consistency", *facts) == [
        ("Arden", "ARD", 2020, "coal", 69.5, 75)
    ]


def test_coverage_counts_countries_that_start_and_stop_reporting(run):
    facts = [
        fact(2019, 1, "oil", 3),
        fact(2019, 3, "oil", 1),
        fact(2020, 4, "gas", 8),
        fact(2020, 2, "gas"),
    ]
    assert run("audit_reporting_coverage", *facts) == [
        (2019, 2, 2, 0, None),
        (2020, 1, 0, 1, 25),
    ]


def test_column_profile_distinguishes_missing_from_unparseable_values(run):
    profile = {
        column: stats
        for column, *stats in run("raw_column_profile", energy_raw=EXTRACT)
    }
    assert len(profile) == 21
    assert profile["year"] == [1, 7, 1, 0, 2020, 2022]
    assert profile["gdp"] == [2, 4, 3, 1, -3, 12.5]
    assert profile["population"] == [9, 0, 0, 0, None, None]


def test_extract_row_counts_and_generation_totals_reconcile(run):
    single_row_outcomes = (
        "bad_code",
        "loaded",
        "no_code",
        "no_country",
        "no_generation",
        "no_year",
        "repeat",
    )
    assert dict(run("load_loss_funnel", energy_raw=EXTRACT)) == dict.fromkeys(
        single_row_outcomes, 1
    ) | {"conflict": 2}
    assert run("duplicate_country_years", energy_raw=EXTRACT) == [
        ("A", "AAA", 2020, 2, 1, "", "merged"),
        ("A", "AAA", 2021, 2, 2, "gdp,solar_electricity", "quarantined"),
    ]
    totals = {
        code: sums for code, *sums in run("extract_reconciliation", energy_raw=EXTRACT)
    }
    assert (totals["solar"], totals["wind"]) == ([32, 24, 6, 1, 1], [0] * 5)


def test_point_in_time_join_includes_range_bounds_and_excludes_gaps(run):
    revisions = [
        make_revision(year, year) for year in (1979, 1980, 2009, 2009, 2010, 2012, 2031)
    ]
    extra_versions = [
        (5, "Brazil", "BRZ", SMALL, "Alto", 2012, 2012, False),
        (6, "Brazil", "BRZ", SMALL, "Alto", 2011, 2008, False),
    ]
    tables = {
        "observation_revisions": [*revisions, make_revision(1, 2000, name="brazil")],
        "dim_country": VERSIONS + extra_versions,
    }
    assert [row[:2] for row in run("point_in_time_join", **tables)] == [
        (1980, 1),
        (2009, 1),
        (2012, 2),
        (2012, 5),
    ]


def test_figures_as_of_filters_by_received_at_and_ranks_by_revised_at(run):
    revisions = [
        make_revision(1, 2020, 5.0, made=(3, 1), received=(3, 31)),
        make_revision(2, 2020, 7.0, made=(3, 1), received=(4, 1)),
        make_revision(3, 2020, 9.0, made=(2, 1), received=(5, 1)),
        make_revision(4, 2020, None, made=(8, 1), received=(8, 1)),
    ]
    assert run("figures_as_of", observation_revisions=revisions * 2) == [
        (date(2026, 4, 1), 2020, "solar", 1, 5),
        (date(2026, 7, 1), 2020, "solar", 1, 7),
    ]


def test_release_diff_ignores_absent_countries_and_number_formatting(run):
    header = "country,iso_code,year,solar_electricity,oil_electricity"
    old_rows = make_extract_rows(f"{header}\nA,AAA,1,1,5\nA,AAA,2,2,\nB,BBB,1,1,1")
    new_csv = (
        "year,country,iso_code,solar_electricity\n1,A,AAA,+1.0\n2,A,AAA,3\n3,A,AAA,0"
    )
    assert run(
        "release_diff",
        energy_raw=old_rows,
        energy_csv_lines=make_line_rows({"f": new_csv}),
    ) == [
        ("A", "AAA", 1, "oil", "removed", 5, None),
        ("A", "AAA", 2, "solar", "changed", 2, 3),
        ("A", "AAA", 3, "solar", "added", None, 0),
    ]


def test_version_repair_rekeys_fact_only_if_a_version_covers_its_year(run):
    facts = [
        fact(2009, 2, "oil"),
        fact(2010, 2, "oil"),
        fact(2012, 1, "oil"),
        fact(2013, None, "oil"),
    ]
    assert [row[:2] for row in run("fact_version_repair", *facts)] == [
        (2009, 1),
        (2010, 2),
        (2012, 2),
        (2013, None),
    ]


def test_history_repair_resolves_overlaps_by_highest_surrogate_key(run):
    ranges = [
        (7, "Baixo", 2010, 2000),
        (8, "Baixo", 2013, 2**31 - 1),
        (9, "Alto", 2004, 2005),
    ]
    versions = [
        (key, "Arden", "ARD", SMALL, *version, True) for key, *version in ranges
    ]
    facts = [
        fact(2004, 7, "oil", 1),
        fact(2005, 8, "oil", 2),
        fact(2011, 9, None),
        fact(1999, 7, "oil", 8),
    ]
    rows = run("country_history_repair", *facts, dim_country=versions)
    assert [(row[0], *row[4:]) for row in rows] == [
        (1, "Baixo", 2000, 2003, False, 0, None),
        (2, "Alto", 2004, 2005, False, 2, 3),
        (3, "Baixo", 2006, 2**31 - 1, True, 1, None),
    ]


def test_grain_repair_uses_latest_load_per_district_even_if_null(run):
    earlier = datetime(2026, 1, 1)
    later = datetime(2026, 1, 2)
    loads = [
        *[(1, 9.0, 90.0, 1.0, 1.0, earlier), (1, None, None, None, 2.0, later)],
        *[(2, 3.0, 10.0, 3.0, 3.0, earlier)] * 2,
        *[(None, 4.0, 30.0, 4.0, 4.0, earlier), (None, -1.0, 99.0, 5.0, 5.0, earlier)],
    ]
    rows = [*((1, 2, 3, *load) for load in loads), (1, None, 3, *loads[0])]
    assert run("fact_grain_repair", fact_district_generation=rows) == [
        (1, 2, 3, 7, 20, None, 2, later, 3, 3)
    ]
