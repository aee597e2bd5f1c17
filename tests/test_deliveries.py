"""Tests for ingesting delivered CSV files. All malformed records are synthetic."""

import csv
import gzip
from random import Random

import pytest

from starmart.plans.load.landing import csv_ingest, csv_union_by_name
from starmart.plans.load.staging import cast_raw_columns
from starmart.sources.deliveries import (
    DeliveredFiles,
    Delivery,
    read_lines,
    read_records,
)
from tests.comparing import assert_same_rows, tuples
from tests.samples import get_table_ddl, make_df, make_line_rows

FILES = {
    "first.csv": 'a,b\n1,"x,y"\n1,"x,y"\n2\n3,4,5\n\n"6,7\nNA, NA',
    "second.csv": 'B,b,"a",b,c.d\n1.5,2,3,4, +7\n2,,1e3,n/a,',
    "third.csv": "a,e",
}


def make_delivery(spark, rows, delimiter=","):
    return Delivery(
        make_df(spark, rows, get_table_ddl("energy_csv_lines")), ("", "NA"), delimiter
    )


@pytest.fixture
def delivery(spark):
    return make_delivery(spark, [*make_line_rows(FILES), ("headless.csv", 9, "1,2")])


def test_parses_each_file_with_its_own_header(delivery):
    parsed_df = delivery.read(["a", "b", "c.d"])
    assert tuples(parsed_df) == [
        ("first.csv", None, " NA", None, []),
        ("first.csv", "1", "x,y", None, []),
        ("first.csv", "1", "x,y", None, []),
        ("second.csv", "1e3", None, None, [("B", "2"), ("b", "n/a")]),
        ("second.csv", "3", "2", " +7", [("B", "1.5"), ("b", "4")]),
    ]
    assert parsed_df.count() == parsed_df.select("a").count() == 5


def test_reports_every_malformed_line_with_reason(delivery):
    assert tuples(delivery.malformed_lines().select("line_no", "fault")) == [
        (4, "field_count"),
        (5, "field_count"),
        (6, "blank"),
        (7, "broken_quotes"),
        (9, "no_readable_header"),
    ]


def test_single_value_widens_inferred_column_type(delivery):
    types_df = delivery.column_types().where("file_name <> 'first.csv'")
    assert tuples(types_df.drop("column_name")) == [
        ("second.csv", 1, "DOUBLE", 2),
        ("second.csv", 2, "BIGINT", 1),
        ("second.csv", 3, "DOUBLE", 2),
        ("second.csv", 4, "STRING", 2),
        ("second.csv", 5, "BIGINT", 1),
        ("third.csv", 1, "STRING", 0),
        ("third.csv", 2, "STRING", 0),
    ]


def test_read_typed_merges_schemas_across_files(delivery):
    typed_df = delivery.read_typed().drop("other_columns")
    dtypes = {
        "B_2": "double",
        "a": "double",
        "b": "string",
        "c.d": "bigint",
        "e": "string",
    }
    assert typed_df.dtypes[1:] == list(dtypes.items())
    assert tuples(typed_df)[2:] == [
        ("first.csv", None, 1, "x,y", None, None),
        ("second.csv", 1.5, 3, "2", 7, None),
        ("second.csv", 2, 1000, None, None, None),
    ]


def test_read_typed_round_trips_conflicting_column_names_and_wide_schemas(
    spark, tmp_path
):
    files = {
        "a.csv": "year,file_name,other_columns,\n1,2,3,4",
        "b.csv": "year,Year,year_2\n5,6,7",
        "wide.csv": "\n".join(
            ",".join(f"{z}{n}" for n in range(8, 2108)) for z in ("z", "")
        ),
    }
    make_delivery(spark, make_line_rows(files)).read_typed().write.parquet(
        str(tmp_path / "typed")
    )
    stored_df = spark.read.parquet(str(tmp_path / "typed"))
    names = [
        "file_name",
        "_2",
        "Year_2",
        "file_name_2",
        "other_columns_2",
        "year",
        "year_2_2",
    ]
    assert stored_df.columns[:7] == names
    values = [
        (*row[1:-1], *(int(other.value) for other in row[-1]))
        for row in stored_df.collect()
    ]
    assert sorted(value for row in values for value in row if value) == list(
        range(1, 2108)
    )


def test_typed_and_raw_reads_produce_same_staged_values(spark, small_dir, empty_dir):
    typed_df = csv_union_by_name(spark, small_dir)
    string_df = typed_df.select(
        *(typed_df[name].cast("string") for name in typed_df.columns)
    )
    assert_same_rows(
        cast_raw_columns(string_df), cast_raw_columns(csv_ingest(spark, small_dir))
    )
    assert csv_union_by_name(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("delimiter", [";", "|", "\t"])
def test_supports_custom_delimiters(spark, delimiter):
    text = 'a_b\n1,5_x\n"y_z"_'.replace("_", delimiter)
    parsed_df = make_delivery(spark, make_line_rows({"file": text}), delimiter).read(
        ["a", "b"]
    )
    assert tuples(parsed_df.select("a", "b")) == [
        ("1,5", "x"),
        (f"y{delimiter}z", None),
    ]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    long_text = "\r\n".join(
        ["id,name", *(f"{n},é{n}" if n % 50 else "" for n in range(3000))]
    )
    (tmp_path / "long.csv").write_text(long_text, encoding="utf-8-sig", newline="")
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"name\nx\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    actual = tuples(read_lines(session, str(tmp_path)))
    expected = make_line_rows({"long.csv": long_text, "short.csv.gz": "name\nx"})
    assert [(name.rpartition("/")[2], *line) for name, *line in actual] == expected


def test_landing_from_path_matches_landing_from_numbered_lines(
    shuffling_spark, tmp_path
):
    files = FILES | {
        "long.csv": "b,a\n" + "b,a\n1,2\nx\n" * 900,
        "unreadable.csv": '"a\n1',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    line_delivery = Delivery(read_lines(session, str(tmp_path)))
    expected = [
        tuples(line_delivery.read(["a", "b"])),
        tuples(line_delivery.malformed_lines()),
    ]
    for delivery in (DeliveredFiles(session, str(tmp_path)), line_delivery):
        assert list(map(tuples, delivery.land(["a", "b"]))) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_records_preserves_multiline_quoted_fields(
    spark, tmp_path, monkeypatch, line_end
):
    random = Random(1)
    texts = [
        "".join(random.choices(['"', ",", "\n", "\r\n", "\\", "é "], k=n % 9))
        for n in range(300)
    ]
    records = [(str(n), text) for n, text in enumerate([*texts, "long\n" * 500])]
    with (tmp_path / "notes.csv").open("w", newline="") as file:
        rows = [
            ("id", "note"),
            *records[:99],
            ("too", "many\n1,2\n", "fields"),
            *records[99:],
        ]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    monkeypatch.setattr("starmart.sources.deliveries._BLOCK_LINES", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    parsed_df, malformed_df = Delivery(read_records(session, str(tmp_path))).land(
        ["id", "note"]
    )
    assert tuples(parsed_df.select("id", "note")) == sorted(
        (n, text or None) for n, text in records
    )
    assert tuples(malformed_df.select("line_text")) == [('too,"many\n1,2\n",fields',)]
