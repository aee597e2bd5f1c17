"""Small input tables for tests. All names and values, including malformed text, are synthetic."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.plans.energy import EXTRACT_COLUMNS, NUMBER_COLUMNS, SOURCES
from starmart.plans.inputs import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

# Thirteen rows covering band boundaries, year gaps, missing values and regional aggregates.
EDGE_CSV = """\
country,iso_code,year,population,gdp,solar_electricity,solar_share_elec,coal_electricity,\
coal_share_elec,nuclear_electricity,nuclear_share_elec
Arden,ARD,2018,1000000,4000000000,0.5,0.5,99.5,99.5,,
Arden,ARD,2019,1000000,5000000000,1,1,99,99,,
Arden,ARD,2020,1000000,4000000000,0.5,0.5,99.5,99.5,,
Arden,ARD,2022,1000000,4000000000,10,10,60,60,30,30
Borea,BOR,2019,10000001,NA,2,4,48,96,,
Borea,BOR,2020,10000000,200000000000,NaN,5,50,95,,
Borea,BOR,2022,10000000,200000000000,10,nan,30,75,,
Cymra,CYR,2022,0,1000,0,0,0,0,,
Cymra,CYR,2023,200000000,oops,,,,,,
World,,2022,8000000000,,20,14,90,64,30,21
Bloc,AGG_BLC,2022,11000000,,20,14,90,64,30,21
,XXX,2022,1,1,1,1,1,1,,
Arden,ARD,n/a,1,1,1,1,1,1,,
"""

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "Brazil",
    "brazil",
    " Brazil ",
    "A, B",
    'Say "hi"',
    "C:\\",
    "#1",
    "ﬁn",
    "𐌰z",
]
_CODES = ["BRZ", "BRZ", "brz", "Å𐌰 "]
_UNPARSEABLE_VALUES = [
    None,
    "",
    "NA",
    "NaN",
    "nan",
    "NAN",
    " ",
    "inf",
    "1e999",
    "1,5",
    "2d",
    "0x1p3",
    "٣",
]
_NUMBERS = ["0", "-0", "1", " 2.5\t", "+.5", "7.", "-3", "1E2", "0.999"]
_YEARS = [*range(2009, 2025), 1985, 1994, 1995]


def make_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema string."""
    fields = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def get_table_ddl(name: str) -> str:
    """Return the DDL schema string for an input table."""
    return SCHEMAS[name] or ", ".join(f"{column} STRING" for column in EXTRACT_COLUMNS)


def write_tables(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write three Parquet files per input table. All but the source dimension default to empty."""
    rows = {"dim_energy_source": source_rows(), **rows}
    for name in SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = make_arrow_table(rows.get(name, [])[part::3], get_table_ddl(name))
            pq.write_table(table, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def source_rows() -> list[tuple]:
    """Return the rows of the energy source dimension."""
    return [
        (*source[:4], source.key <= 5, source.group != "Fossil") for source in SOURCES
    ]


def make_line_rows(files: Mapping[str, str]) -> list[tuple]:
    """Build (file name, line number, line) rows from a mapping of file names to contents."""
    return [
        (name, line_no, line)
        for name, text in files.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    ]


def make_extract_rows(text: str) -> list[tuple]:
    """Parse CSV text with a header into raw extract rows of strings."""
    return [
        tuple(map(row.get, EXTRACT_COLUMNS))
        for row in csv.DictReader(io.StringIO(text))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random input tables with nulls, duplicates, ties, hot keys and edge-case strings."""
    random = Random(seed)
    versions = _generate_country_versions(random)
    tables = {
        "energy_raw": _with_duplicates(random, _generate_extract(random)),
        "energy_csv_lines": _generate_csv_lines(random),
        "dim_date": [(30000 - year, year, year // 10 * 10) for year in [*_YEARS, 2030]],
        "dim_country": versions,
        "fact_energy_generation": _with_duplicates(
            random, _generate_facts(random, len(versions))
        ),
        "observation_revisions": _with_duplicates(random, _generate_revisions(random)),
        "query_runs": _with_duplicates(random, _generate_benchmark_runs(random)),
    }
    shuffled = {name: random.sample(rows, len(rows)) for name, rows in tables.items()}
    facts = shuffled["fact_energy_generation"]
    district_facts = [
        (*row[:3], random.choice([None, None, 1, 2]), *row[3:]) for row in facts
    ]
    return shuffled | {"fact_district_generation": district_facts}


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of rows, and add skew by repeating one row to fill about a third of the table."""
    return (
        rows
        + random.sample(rows, len(rows) // 10)
        + [random.choice(rows)] * (len(rows) // 2)
    )


def _generate_extract(random: Random) -> list[tuple]:
    choice = random.choice
    years = [
        *map(str, _YEARS),
        "2020.0",
        " 2021 ",
        "2.022e3",
        "2020.5",
        "FY2020",
        "0",
        None,
    ]
    return [
        (
            choice([*EDGE_CASE_NAMES, *EDGE_CASE_NAMES, "NA", None]),
            choice([*_CODES, *_CODES, "nan", "AGG_X", None]),
            choice(years),
            choice(
                ["1e6", "1e6", "1e6", "1000001", "1e7", "1e8", "2e8", "0", "-1", None]
            ),
            choice(["5e9", "5e9", "5e9", "4999999999", "2e10", "0", "oops"]),
            *(
                choice(_UNPARSEABLE_VALUES + _NUMBERS * valid_weight)
                for _ in NUMBER_COLUMNS[2:]
            ),
        )
        for valid_weight in random.choices([0, 1, 4], k=300)
    ]


def _generate_csv_lines(random: Random) -> list[tuple]:
    layouts = {
        "plain.csv": (EXTRACT_COLUMNS, csv.QUOTE_MINIMAL),
        "quoted.csv": (
            random.sample(EXTRACT_COLUMNS, len(EXTRACT_COLUMNS)),
            csv.QUOTE_ALL,
        ),
        "drifted.csv": (
            ["Year", "a,b", *EXTRACT_COLUMNS[:9], "a,b", ""],
            csv.QUOTE_MINIMAL,
        ),
    }
    files = {
        "header_only.csv": "country,year",
        "broken_header.csv": 'country,"year\nArden,2020',
    }
    for name, (header, quoting) in layouts.items():
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
        writer.writerow(header)
        for row in _with_duplicates(random, _generate_extract(random)[:60]):
            writer.writerow(
                map(dict(zip(EXTRACT_COLUMNS, row, strict=True)).get, header)
            )
        files[name] = (
            buffer.getvalue() + '\n# note\n"Cut off, mid\n' + "," * len(header)
        )
    return [*make_line_rows(files), ("no_header.csv", 2, "Arden,2020")]


def _generate_country_versions(random: Random) -> list[tuple]:
    choice = random.choice
    start_years = random.choices(_YEARS, k=60)
    return [
        (
            key,
            choice([*EDGE_CASE_NAMES, "Brazil", "Brazil", "", "NA", "two\nlines"]),
            choice(_CODES),
            choice(["Unknown", "Até 1 milhão", "1 a 10 milhões"]),
            choice(["Unknown", "Baixo", "Médio", "Alto"]),
            start_year,
            start_year + choice([-2, 0, 1, 3, 12]),
            random.random() < 0.4,
        )
        for key, start_year in enumerate(start_years, start=1)
    ]


def _generate_measures(random: Random) -> tuple:
    """Generate measures as multiples of 1/8 so sums and ties are exact in any aggregation order."""
    choice = random.choice
    twh = choice(
        [None, 0.0, -1.5, 4.0, 900.0, *(random.randrange(80) / 8 for _ in range(7))]
    )
    return (
        twh,
        choice([None, 0.0, 0.875, 1.0, 12.5, 60.0, -2.0]),
        choice([None, 0.0, 1e6, 3e7]),
        5e9,
    )


def _generate_facts(random: Random, num_versions: int) -> list[tuple]:
    choice = random.choice
    return [
        (
            choice([*(30000 - year for year in _YEARS), 99999, None]),
            choice([*range(1, num_versions - 2), *[1] * 20, 0, 2**40, None, None]),
            choice([*range(1, 10), 1, 1, 10, None]),
            *_generate_measures(random),
            datetime(2026, 1, choice([5, 6])),
        )
        for _ in range(2500)
    ]


def _generate_revisions(random: Random) -> list[tuple]:
    choice, rows = random.choice, []
    for revision_id in range(600):
        natural_key = (
            choice([*EDGE_CASE_NAMES, "Nowhere", None]),
            choice([*_CODES, *_CODES, None]),
            choice([*_YEARS[8:], 2025, None]),
            choice(["solar", "solar", "solar", "coal", "nuclear", "Solar", None]),
        )
        day = datetime(2026, choice([3, 6, 9]), choice([7, 8, 9, 30]))
        revised_at = day + timedelta(hours=choice([0, 2.5, 12, 23.75]))
        delay = timedelta(hours=choice([-1, 0, 23.5, 24, 24.5, 48, 900]))
        natural_key = choice(
            [natural_key, natural_key, ("Brazil", "BRZ", 2020, "solar")]
        )
        measures = (choice([None, 1.0, 1.0, 2.5]), *_generate_measures(random)[1:])
        rows.append(
            (revision_id, *natural_key, *measures, revised_at, revised_at + delay, None)
        )
    return rows


def _generate_benchmark_runs(random: Random) -> list[tuple]:
    choice = random.choice
    return [
        (
            run_id,
            random.randrange(20),
            choice(["fact_original", "aggregated_table", "Fact_Original"]),
            random.randrange(3),
            datetime(2026, 1, 1),
            choice([None, 0.0, 0.0, 1.5, 8.0]),
            choice([None, 3, 4]),
        )
        for run_id in range(150)
    ]
