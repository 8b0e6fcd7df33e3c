"""Read and write WARC records (ISO 28500)."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tieout.llm.archive_files import list_archives, reading
from tieout.llm.batches import Columns, rows_to_column_batches, map_partitions
from tieout.sources.paths import Location, SharedPath

HTTP_RESPONSE = "application/http; msgtype=response"

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = f"""
    path string, {", ".join(f"{name} string" for name in _NAMED_HEADERS)},
    http_head string, payload_bytes long, intact boolean, payload binary
"""


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the blank line) and its payload."""
    match = _HEADER_TERMINATOR.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def gzip_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", level, wbits=31
    )


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercased names) and content block."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should start here: {line[:60]!r}")
        headers, name = {}, ""
        while line := file.readline().decode(errors="replace").rstrip():
            if line[0] in " \t" and name:
                headers[name] += " " + line.lstrip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                headers[name] = value.lstrip()
        length = int(headers["content-length"])
        if len(block := file.read(length)) < length:
            raise ValueError("the file ends within a WARC record")
        yield headers, block


def read_warc(
    spark: SparkSession, directory: Location, payloads: bool = True
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under `directory`, one row per record.

    Returns the file's `path`, the headers `record_id`, `record_type`, `url`, `date`,
    `content_type`, `payload_digest` and `refers_to` (null if absent), `http_head`, `payload_bytes`
    (the size of the payload stored in the record itself), `intact` (whether its SHA-1 digests
    match), and `payload` (null unless `payloads` is set). Files are streamed record by record. A
    truncated file raises an error. The result is empty if there are no files.
    """

    def iter_rows(path: str) -> Iterator[tuple]:
        with reading(path) as file:
            for headers, block in parse_records(file):
                is_http = headers.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                yield (
                    path,
                    *map(headers.get, _NAMED_HEADERS.values()),
                    head.decode("latin-1"),
                    len(payload),
                    _has_valid_digests(headers, block, payload),
                    payload if payloads else None,
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return rows_to_column_batches(row for path in paths for row in iter_rows(path))

    return map_partitions(
        list_archives(SharedPath(spark, directory), "warc"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _has_valid_digests(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> bool:
    checks = [(headers.get("warc-block-digest", ""), block)]
    if headers.get("warc-type") != "revisit":
        checks.append((headers.get("warc-payload-digest", ""), payload))
    return all(
        expected == digest(content)
        for expected, content in checks
        if expected.startswith("sha1:")
    )
