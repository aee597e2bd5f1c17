"""Tests for column expressions. All malformed input is synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.functions.bands import Bands
from starmart.functions.numbers import (
    clamp,
    guarded_ratio,
    positive_or_null,
    rounded_percentage,
)
from starmart.functions.text import (
    nullify_tokens,
    parse_number,
    parse_year,
    split_record,
)
from starmart.functions.years import decade
from starmart.plans.energy import INCOME_BANDS, MISSING_TOKENS, POPULATION_BANDS
from tests.samples import make_df


def assert_maps(spark, function, data_type, cases):
    """Assert that ``function`` maps each ``cases`` key (a scalar or argument tuple) to its value."""
    rows = [key if isinstance(key, tuple) else (key,) for key in cases]
    df = make_df(
        spark, rows, ", ".join(f"c{index} {data_type}" for index in range(len(rows[0])))
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert {key: row[0] for key, row in zip(cases, results, strict=True)} == cases


def test_null_tokens_match_exactly(spark):
    cases = {"": None, "NA": None, "nan": None, None: None, "NAN": "NAN", " NA": " NA"}
    assert_maps(
        spark, lambda text: nullify_tokens(text, MISSING_TOKENS), "STRING", cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, " +12.50\t": 12.5, "-.5": -0.5, "7.": 7, "1E-2": 0.01, "3\n": 3}
    non_finite = ["NaN", "inf", "1e999", "-1e999"]
    invalid = [None, "", ".", "1,5", "2d", "0x1p3", "٣", "\xa01", *non_finite]
    assert_maps(spark, parse_number, "STRING", valid | dict.fromkeys(invalid))


def test_parse_year_accepts_only_integers_from_1_to_9999(spark):
    valid = {"2020": 2020, " 2020.0": 2020, "2.02e3": 2020, "1": 1, "9999": 9999}
    invalid = [None, "2020.5", "FY2020", "0", "-2020", "10000", "1e300", "2020f"]
    assert_maps(spark, parse_year, "STRING", valid | dict.fromkeys(invalid))


def test_split_record_returns_unquoted_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",""""': ["a,b", "", '"'],
        '"C:\\", x ': ["C:\\", " x "],
        '"Cut off, mid': None,
        'a,"b"c': None,
    }
    assert_maps(spark, split_record, "STRING", cases)


def test_split_record_handles_large_quoted_field(spark):
    line = '1,"' + 'say ""a,b"" ' * 50_000 + '"'
    assert_maps(spark, split_record, "STRING", {line: ["1", 'say "a,b" ' * 50_000]})


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.text('a," \\é𐌰'), min_size=1), min_size=20))
def test_split_record_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert_maps(spark, split_record, "STRING", dict(zip(lines, records, strict=True)))


def test_population_bands_include_upper_bound(spark):
    cases = {
        None: "Unknown",
        0.0: "Unknown",
        1e6: "Até 1 milhão",
        1e6 + 1: "1 a 10 milhões",
        1e8: "10 a 100 milhões",
        1e8 + 1: "Acima de 100 milhões",
    }
    assert_maps(
        spark,
        lambda value: POPULATION_BANDS.label(positive_or_null(value)),
        "DOUBLE",
        cases,
    )


def test_income_bands_include_lower_bound(spark):
    cases = {None: "Unknown", 4999.99: "Baixo", 5000.0: "Médio", 20000.0: "Alto"}
    assert_maps(spark, INCOME_BANDS.label, "DOUBLE", cases)


@pytest.mark.parametrize("edges", [(1, 2, 3), (2, 1), (1, 1)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError, match="ascending edges"):
        Bands(edges, ("low", "middle", "high"), upper_inclusive=True)


def test_guarded_ratio_requires_positive_operands(spark):
    cases = {(6.0, 3.0): 2, (6.0, 0.0): None, (0.0, 3.0): None, (-6.0, -3.0): None}
    assert_maps(spark, guarded_ratio, "DOUBLE", cases)


def test_percentages_round_half_away_from_zero(spark):
    cases = {
        (201.0, 20000.0): 1.01,
        (-201.0, 20000.0): -1.01,
        (1.0049999999995, 100.0): 1.01,
        (1.004999, 100.0): 1.0,
        (1.0, 0.0): None,
    }
    assert_maps(spark, rounded_percentage, "DOUBLE", cases)


def test_clamp_preserves_null(spark):
    cases = {-1.0: 0, 0.5: 0.5, 2.0: 1, None: None}
    assert_maps(spark, lambda value: clamp(value, 0.0, 1.0), "DOUBLE", cases)


def test_decades_round_down(spark):
    assert_maps(spark, decade, "INT", {2020: 2020, 2029: 2020, -1: -10})
