"""Read and write WARC 1.1 records on a byte stream, one payload chunk at a time."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_MAX_HTTP_HEAD_BYTES = 1 << 20
_GZIP_WBITS = zlib.MAX_WBITS | 16


def write_record(
    sink: BinaryIO,
    headers: Mapping[str, str],
    http_head: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
    level: int,
) -> None:
    """Write one record as a separate gzip member, so that other tools can seek to it."""
    fields = {
        name: value
        for name, value in headers.items()
        if name.lower() != "content-length"
    }
    fields["Content-Length"] = str(len(http_head) + payload_bytes)
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    escaped = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    sink.write(compressor.compress(_LINE_END.join(escaped) + http_head))
    for chunk in chunks:
        payload_bytes -= len(chunk)
        sink.write(compressor.compress(chunk))
    if payload_bytes:
        raise ValueError(
            f"The chunks of a record miss its length by {payload_bytes} bytes"
        )
    sink.write(compressor.compress(2 * _LINE_END) + compressor.flush())


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield one row per payload chunk of each record. An empty payload still yields one row."""
    while line := source.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(source, chunk_bytes)
        elif line.strip():
            raise ValueError(
                f"Expected the start of a WARC record, but found {line[:40]!r}"
            )


def _read_record(source: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _read_headers(source)
    get_header = {name.lower(): value for name, value in headers.items()}.get
    record_id = get_header("warc-record-id")
    length = get_header("content-length", "")
    if not length.isdecimal():
        raise ValueError(f"Record {record_id} has no valid Content-Length")
    is_http = get_header("content-type", "").lower().startswith("application/http")
    http_head, read_ahead = (
        _read_http_head(source, int(length)) if is_http else (b"", b"")
    )
    payload_bytes = int(length) - len(http_head)
    buffer = io.BytesIO(read_ahead)

    first_chunk_fields = {"headers": list(headers.items()), "http_head": http_head}
    digest = hashlib.sha1()
    for chunk_no, offset in enumerate(range(0, payload_bytes or 1, chunk_bytes)):
        expected_bytes = min(chunk_bytes, payload_bytes - offset)
        data = buffer.read(expected_bytes)
        data += source.read(expected_bytes - len(data))
        if len(data) < expected_bytes:
            raise ValueError(f"The archive ends inside record {record_id}")
        digest.update(data)
        yield (first_chunk_fields if chunk_no == 0 else {}) | {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "payload_bytes": payload_bytes,
            "data": data,
            "is_last": offset + expected_bytes == payload_bytes,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }


def _read_headers(source: BinaryIO) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and comma-joining repeated fields."""
    headers, name = {}, ""
    while (line := source.readline()).rstrip(_LINE_END):
        content = line.decode(errors="replace").rstrip("\r\n")
        if content[0] in " \t" and name:
            headers[name] += f" {content.strip()}"
        else:
            name, _, value = (part.strip(" \t") for part in content.partition(":"))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _read_http_head(source: BinaryIO, block_bytes: int) -> tuple[bytes, bytes]:
    """Return a block's HTTP head and any payload bytes read while scanning for its end.

    The head ends at a blank line or at the end of the block. If neither occurs within the head
    size limit, assume the server sent no head and treat the whole block as payload.
    """
    head = bytearray()
    max_bytes = min(block_bytes, _MAX_HTTP_HEAD_BYTES)
    while line := source.readline(max_bytes - len(head)):
        head += line
        if line in (_LINE_END, b"\n") or len(head) == block_bytes:
            return bytes(head), b""
    return b"", bytes(head)
