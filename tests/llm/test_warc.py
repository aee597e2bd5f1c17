"""WARC read and write round-trip tests. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col

from starmart.llm import warc
from starmart.llm.queries import archived_pages
from starmart.llm.statements import ARCHIVED_PAGES
from starmart.llm.warc_format import read_chunks, write_record
from tests.comparing import assert_same_rows, run_sql, tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.samples import make_df

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURED_AT = datetime(2026, 5, 1, tzinfo=UTC)
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:a>\r\nNote: two\r\n\tlines\r\n"
    b"WARC-Payload-Digest: sha1:WRONG\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
)


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def round_trip(pages, output_dir, **options):
    chunks = warc.page_chunks(pages, CAPTURED_AT, **options)
    files = warc.write_archives(chunks, str(output_dir), in_order=True)
    return warc.summarize_records(warc.read_archives(files)).select(
        warc.header("page-id"),
        warc.header("warc-type"),
        "payload_bytes",
        "digest_matches",
    )


def test_archived_pages_matches_sql_on_edge_cases(shuffling_spark, random, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n", prose(random, 400_000)] * 2 + [
        "hot"
    ] * 20
    urls = [None, "http://a/\r\nWARC-Type: revisit", "http://é/ x"]
    pages = [(100 - n, urls[n % 3], body) for n, body in enumerate(bodies)]
    make_df(shuffling_spark, pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    data_dir = str(tmp_path)
    assert_same_rows(
        archived_pages(shuffling_spark, data_dir), run_sql(ARCHIVED_PAGES, data_dir)
    )


def test_archived_pages_matches_sql_on_medium_dataset(spark, medium_dir):
    assert_same_rows(
        archived_pages(spark, medium_dir), run_sql(ARCHIVED_PAGES, medium_dir)
    )


def test_shuffled_chunks_round_trip_as_valid_record_with_running_digests(
    spark, tmp_path
):
    pages = make_df(spark, [(7, "http://a/", "héllo world")], PAGES_SCHEMA)
    chunks = warc.page_chunks(pages, CAPTURED_AT, chunk_bytes=2).repartition(3)
    files = warc.write_archives(chunks, str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    payload = "héllo world".encode()
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        header.endswith(b"Content-Length: %d" % (len(block) - 4))
        and b"2026-05-01T00:00:00Z" in header
    )
    assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(
        b"\r\n\r\n%b\r\n\r\n" % payload
    )

    result_df = warc.read_archives(files, chunk_bytes=5)
    assert tuples(result_df.select("chunk_no", "data", "is_last", "digest_so_far")) == [
        (n, payload[5 * n : 5 * n + 5], n == 2, sha1(payload[: 5 * n + 5]))
        for n in range(3)
    ]


@pytest.mark.parametrize(
    "content_type", ["video/mp4", "application/http; msgtype=response"]
)
def test_large_record_is_streamed_with_bounded_memory(tmp_path, content_type):
    chunk = bytes(1 << 16)
    path = tmp_path / "huge.warc.gz"
    tracemalloc.start()
    with path.open("wb") as sink:
        write_record(
            sink, {"Content-Type": content_type}, b"", 1 << 26, [chunk] * 1024, level=1
        )
    with gzip.open(path) as source:
        bytes_read = sum(len(row["data"]) for row in read_chunks(source, len(chunk)))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bytes_read == 1 << 26 and peak_memory < 1 << 22


def test_handles_small_payloads_null_keys_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    bodies = [(1, "ab"), (2, "ab"), (3, "abc"), (3, "abc"), (4, "abc"), (None, "abc")]
    pages = make_df(spark, [(key, None, body) for key, body in bodies], PAGES_SCHEMA)
    pages = with_conflicting_columns(pages, "payload", "headers", "first", "content")
    assert tuples(round_trip(pages, tmp_path / "some", min_revisit_bytes=3)) == [
        (None, "response", 3, True),
        *[("1", "response", 2, True), ("2", "response", 2, True)],
        *[("3", "response", 3, True)] * 2,
        ("4", "revisit", 3, True),
    ]
    assert round_trip(pages.limit(0), tmp_path / "none").isEmpty()


def test_files_roll_over_and_only_committed_files_are_read(spark, tmp_path):
    pages = make_df(spark, [(n, None, str(n)) for n in range(6)], PAGES_SCHEMA)
    chunks = warc.page_chunks(pages, CAPTURED_AT).coalesce(1)
    warc.write_archives(chunks, str(tmp_path), in_order=True, file_bytes=400)
    (tmp_path / "lost-attempt.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    files = warc.read_manifest(spark, str(tmp_path))
    assert tuples(files.select("records")) == [(2,)] * 3
    assert warc.read_archives(files).count() == 6
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks, str(tmp_path))


@pytest.mark.parametrize(
    ("head", "payload"),
    [
        (b"HTTP/1.1 200 OK\r\n\r\n", b"body\r\n\r\nmore"),
        (b"HTTP/1.0 200 OK\nServer: old\n\n", b"body"),
        (b"HTTP/1.1 304 Not Modified\r\n", b""),
        (b"", b"a body without a head\n" * 100_000),
        (b"", b""),
    ],
    ids=["usual", "line feeds", "unended head", "no head", "nothing"],
)
def test_http_message_splits_losslessly_into_head_and_payload(head, payload):
    sink = io.BytesIO()
    for _ in range(2):
        write_record(
            sink, {"Content-Type": "application/http"}, head, len(payload), [payload], 1
        )
    chunks = list(read_chunks(io.BytesIO(gzip.decompress(sink.getvalue())), 300_000))
    assert [chunk["http_head"] for chunk in chunks if chunk["chunk_no"] == 0] == [
        head
    ] * 2
    assert b"".join(chunk["data"] for chunk in chunks) == payload * 2
    assert chunks[-1]["digest_so_far"] == sha1(payload)


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    revisit = (
        b"WARC/1.1\nWARC-Type: revisit\nWARC-Refers-To: <urn:b>\nContent-Length: 0\n\n"
    )
    (tmp_path / "a b%41.warc").write_bytes(THIRD_PARTY_WARC + revisit)
    records = warc.summarize_records(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    assert tuples(
        records.select(warc.header("Note"), "payload_digest", "digest_matches")
    ) == [
        (None, None, None),
        ("two lines", sha1(b"hello"), False),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (THIRD_PARTY_WARC[:-6], "ends inside"),
        (b"<html>" + THIRD_PARTY_WARC, "Expected the start"),
        (THIRD_PARTY_WARC.replace(b": 5", b": -5"), "no valid Content-Length"),
    ],
)
def test_read_raises_on_corrupt_archive(spark, tmp_path, content, complaint):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).count()


@pytest.mark.parametrize(
    ("lost", "complaint"), [(1, "not in order"), (2, "miss its length")]
)
def test_write_rejects_record_with_missing_chunk(spark, tmp_path, lost, complaint):
    chunks = warc.page_chunks(
        make_df(spark, [(1, None, "abc")], PAGES_SCHEMA), CAPTURED_AT, chunk_bytes=1
    )
    with pytest.raises(PythonException, match=complaint):
        warc.write_archives(chunks.where(col("chunk_no") != lost), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))
