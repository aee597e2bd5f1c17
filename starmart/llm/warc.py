"""Read and write web archives as a table of chunks, so no task holds a whole record in memory.

A record is a sequence of rows with the same ``record_id`` and a ``chunk_no`` starting at 0. Each
row holds part of the payload in ``data`` and the total payload length in ``payload_bytes``; the
first also has the WARC ``headers`` and the ``http_head``. Reading adds ``digest_so_far``, the
running base32 SHA-1 up to and including the chunk. On the ``is_last`` chunk, this is the digest of
the full payload.

Tasks stream the archives through Arrow filesystems, which support shared directories, HDFS and the
common object stores.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    first,
    format_string,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    map_filter,
    map_from_arrays,
    map_values,
    max_by,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sha1,
    sha2,
    substring,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.batches import iter_batch_slices
from starmart.llm.expressions import let, null_to_empty
from starmart.llm.warc_format import read_chunks, write_record
from starmart.scratch import materialize

CHUNK_BYTES = 1 << 20
KEY_HEADER = "Page-ID"

_WRITE_COLUMNS = (
    "record_id",
    "chunk_no",
    "payload_bytes",
    "data",
    "headers",
    "http_head",
)
_READ_SCHEMA = (
    "record_id STRING, chunk_no INT, payload_bytes LONG, data BINARY, headers MAP<STRING, STRING>, "
    "http_head BINARY, is_last BOOLEAN, digest_so_far STRING, path STRING, record_no LONG"
)
_MANIFEST = "manifest"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The digits of Spark's base-32 conversion, and the standard base32 alphabet.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    key: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert each page to a chunked WARC record, with the page's key in its ``KEY_HEADER``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest key becomes a response, and the others become revisits of it with no payload. Null
    HTML becomes an empty payload and a null URL becomes 'about:blank'. A page with a null key is
    always a response. Duplicate rows are each written under the same record ID. Other columns are
    ignored.
    """
    df = pages.select(key, url_col, null_to_empty(html_col).cast("binary")).toDF(
        "key", "url", "payload"
    )
    df = df.withColumn("content", sha2("payload", 256))
    by_content = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.min("key").alias("first"), count("*").alias("n")
    ).where("n > 1")
    is_revisit = coalesce(col("key") != col("first"), lit(False))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("key", captured_at),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(
            lit("sha1:"), let(sha1("payload"), _hex_to_base32)
        ),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first", captured_at)),
        KEY_HEADER: col("key").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    records = df.join(materialize(originals), "content", "left").select(
        headers["WARC-Record-ID"].alias("record_id"),
        map_filter(header_map, lambda _, value: value.isNotNull()).alias("headers"),
        format_string(_HTTP_HEAD, length("payload")).cast("binary").alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    return _split_into_chunks(records, chunk_bytes)


def write_archives(
    chunks: DataFrame,
    archive_dir: str,
    in_order: bool = False,
    file_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Stream chunks to .warc.gz files of about ``file_bytes`` each in a new directory.

    Set ``in_order`` to skip the shuffle when each record's chunks are already consecutive, as in
    the direct output of ``page_chunks`` or ``read_archives``; only then are duplicate record IDs
    allowed. A record with missing chunks raises an error. Returns a manifest with each file's
    ``path``, ``records`` and ``bytes``, which Spark commits to the ``manifest`` subdirectory.
    Files from failed task attempts are not listed.
    """
    df = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        df = df.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _records(
            row
            for batch in iter_batch_slices(batches, "data")
            for row in batch.to_pylist()
        )
        for first_record in records:
            path = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
            file_stats = _write_file(
                path, chain([first_record], records), file_bytes, compression_level
            )
            yield pa.RecordBatch.from_pylist([{"path": path} | file_stats])

    manifest = df.mapInArrow(write_partition, "path STRING, records LONG, bytes LONG")
    manifest.write.parquet(f"{archive_dir}/{_MANIFEST}")
    return read_manifest(chunks.sparkSession, archive_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the list of files that ``write_archives`` committed to a directory."""
    return spark.read.parquet(f"{archive_dir}/{_MANIFEST}")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file in a directory or glob, for externally produced archives."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records from the plain or gzipped archive at each ``path`` as chunks.

    ``record_no`` is a record's zero-based index within its file. Memory use is bounded by the
    chunk size regardless of payload size: an HTTP message whose head exceeds one megabyte is
    treated entirely as payload. A truncated or malformed archive raises an error instead of
    silently dropping records.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(_read_file(path, chunk_bytes) for path in paths):
            rows.append(row)
            buffered_bytes += _ROW_BYTES + len(row["data"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths = files.select("path").dropna()
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, schema
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return each record's ``record_id``, ``headers``, ``payload_bytes`` and ``payload_digest``.

    The length and digest reflect the bytes actually read. A revisit inherits them, along with
    ``original_headers``, from the record it refers to; they are null if that record is missing.
    ``digest_matches`` checks the digest against the declared SHA-1, and is null if there is none.
    """
    boundary_chunks = chunks.where((col("chunk_no") == 0) | col("is_last"))
    records = materialize(
        boundary_chunks.groupBy("path", "record_no", "record_id", "payload_bytes").agg(
            first("headers", ignorenulls=True).alias("headers"),
            max_by("digest_so_far", "chunk_no").alias("payload_digest"),
        )
    )
    is_revisit = header("WARC-Type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).select(
        "record_id", "headers", "payload_bytes", "payload_digest"
    )
    originals = non_revisits.dropDuplicates(["record_id"]).withColumnsRenamed(
        {"record_id": "refers_to", "headers": "original_headers"}
    )
    revisits = records.where(is_revisit).select(
        "record_id", "headers", header("WARC-Refers-To").alias("refers_to")
    )
    resolved = revisits.join(materialize(originals), "refers_to", "left").drop(
        "refers_to"
    )
    declared_digest = nullif(
        regexp_extract(header("WARC-Payload-Digest"), "(?i)^sha1:(.*)", 1), lit("")
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True).withColumn(
        "digest_matches", upper(declared_digest) == col("payload_digest")
    )


def header(name: str, headers_col: str = "headers") -> Column:
    """Look up a WARC header case-insensitively, returning null if it is absent."""
    matches = map_filter(headers_col, lambda key, _: lower(key) == name.lower())
    return get(map_values(matches), 0)


def _record_id(key: str, captured_at: datetime) -> Column:
    """Build a name-based UUID, so IDs are stable on retry and revisits can derive the original's."""
    md5_hex = md5(concat_ws(" ", lit(captured_at.isoformat()), key, "content"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(sha1_hex.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    return translate(concat(*groups), *_BASE32_DIGITS)


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    def split_payload(payload: Column) -> Column:
        starts = sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(payload, start, chunk_bytes))

    chunks = records.withColumn("payload_bytes", length("payload").cast("long")).select(
        "*", posexplode(let(col("payload"), split_payload)).alias("chunk_no", "data")
    )
    first_chunk_fields = {
        name: when(col("chunk_no") == 0, col(name)) for name in _WRITE_COLUMNS[-2:]
    }
    return chunks.withColumns(first_chunk_fields).select(*_WRITE_COLUMNS)


def _assign_record_numbers(chunks: Iterable[dict]) -> Iterator[dict]:
    """Add ``record_no`` to each chunk, raising ``ValueError`` if a chunk is out of order."""
    record_no, expected = -1, None
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            record_no += 1
        elif (chunk["record_id"], chunk["chunk_no"]) != expected:
            raise ValueError(
                f"The chunks of record {chunk['record_id']} are not in order"
            )
        expected = chunk["record_id"], chunk["chunk_no"] + 1
        yield chunk | {"record_no": record_no}


def _records(chunks: Iterable[dict]) -> Iterator[Iterator[dict]]:
    return (
        record
        for _, record in groupby(
            _assign_record_numbers(chunks), lambda chunk: chunk["record_no"]
        )
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to an Arrow filesystem and path."""
    is_uri = ":/" in path
    return fs.FileSystem.from_uri(
        quote(path, safe="/:@") if is_uri else Path(path).absolute()
    )


def _write_file(
    path: str,
    records: Iterable[Iterator[dict]],
    file_bytes: int,
    compression_level: int,
) -> dict:
    """Write records to a temporary file until it reaches ``file_bytes``; rename it once complete."""
    filesystem, file_path = _resolve_filesystem(path)
    filesystem.create_dir(file_path.rpartition("/")[0])
    with filesystem.open_output_stream(f"{file_path}.open", None, CHUNK_BYTES) as sink:
        for record_count, record in enumerate(records, 1):
            first_chunk = next(record)
            data = (chunk["data"] or b"" for chunk in chain([first_chunk], record))
            http_head = first_chunk["http_head"] or b""
            write_record(
                sink,
                dict(first_chunk["headers"]),
                http_head,
                first_chunk["payload_bytes"],
                data,
                compression_level,
            )
            file_stats = {"records": record_count, "bytes": sink.tell()}
            if file_stats["bytes"] >= file_bytes:
                break
    filesystem.move(f"{file_path}.open", file_path)
    return file_stats


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        filesystem.open_input_stream(file_path), CHUNK_BYTES
    ) as source:
        for chunk in _assign_record_numbers(read_chunks(source, chunk_bytes)):
            yield chunk | {"path": path}
