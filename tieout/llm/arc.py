"""Reader for ARC files, the web crawl format that preceded WARC.

A record is a header line followed by a block whose byte length is the header's last field. The first
record describes the file and starts with the format version, which determines the header fields.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header line fields. Version 2 adds result code, checksum, location, offset and file name.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>.*?) "
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb"(?P<length>\d{1,15})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,15})\r?\n"
    ),
}
FILEDESC_PREFIX = "filedesc:"
MAX_LINE_BYTES = 1 << 22
_READ_BYTES = 1 << 24


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. `offset` is its byte offset in the decompressed file; `date` is in UTC."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    block: bytes


@dataclass(frozen=True)
class CorruptRecord:
    offset: int
    problem: str


def read_arc(file: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield records in file order. After a corrupt record, resume at the next valid header line."""
    versions, offset, resyncing = (2, 1), 0, False
    try:
        while line := file.readline(MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if line.startswith(FILEDESC_PREFIX.encode()):
                versions = (2, 1)
            header = _parse_header(line, versions)
            if header is None:
                if line.strip() and not resyncing:
                    resyncing = True
                    yield CorruptRecord(start, "unreadable header line")
                continue
            *fields, length = header
            block, resyncing = _read(file, length), False
            offset += len(block)
            if len(block) < length:
                yield CorruptRecord(start, "the file ends within the declared length")
                return
            record = ArcRecord(start, *fields, block)
            if record.url.startswith(FILEDESC_PREFIX) and block[:2] in (b"1 ", b"2 "):
                versions = (int(block[:1]),)
            yield record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRecord(offset, "broken compression")


def _parse_header(
    line: bytes, versions: tuple[int, ...]
) -> tuple[str, str, str, datetime, int] | None:
    if not line.rstrip()[-1:].isdigit():
        return None
    match = next(
        filter(None, (_HEADER_PATTERNS[v].fullmatch(line) for v in versions)), None
    )
    if not match:
        return None
    # Some crawlers wrote timestamps without seconds, or with milliseconds.
    digits = match["date"].decode().ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None
    url, ip, content_type = (
        _escape_non_printable(match[name]) for name in ("url", "ip", "type")
    )
    return url.replace(" ", "%20"), ip, date, content_type, int(match["length"])


def _escape_non_printable(field: bytes) -> str:
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _read(file: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length can't cause a huge allocation."""
    chunks = []
    while length and (chunk := file.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
