"""ARC and WARC tests. The archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib
from io import BytesIO

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import LONG_TEXT
from tieout.llm.arc import CorruptRecord, read_arc
from tieout.llm.arc_to_warc import convert_arc_folder
from tieout.llm.warc import read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# Only the declared length distinguishes this payload from subsequent records.
EDGE_CASE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://c.test/ 192.0.2.9 19990101000000 text/html 3\nabc"


def make_arc_record(
    version: int, url: str, block: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} text/plain{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_records(version: int, *records: tuple) -> list[bytes]:
    file_header = (
        "filedesc://old.arc",
        f"{version} 0 Test crawl\nURL IP-address\n".encode(),
    )
    return [make_arc_record(version, *record) for record in (file_header, *records)]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("old crawl %20")
    v1_records = make_arc_records(
        1,
        ("http://a.test/late copy", HTTP_HEADER + EDGE_CASE_PAYLOAD, "20010203040506"),
        ("http://a.test/empty", HTTP_HEADER, "199901020304"),
        ("dns:a.test", b"a.test. 60 IN A 192.0.2.1"),
    )
    v2_records = make_arc_records(
        2,
        ("http://b.test/original", HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("http://b.test/long", HTTP_HEADER + LONG_TEXT.encode()),
        *[("http://b.test/twice", HTTP_HEADER + b"x")] * 2,
        ("http://b.test/empty", HTTP_HEADER, "20050101000000"),
    )
    (crawl_dir / "é #1").mkdir()
    (crawl_dir / "same.arc").write_bytes(b"".join(v1_records))
    (crawl_dir / "é #1" / "same.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    (crawl_dir / "notes.txt").write_text("no archive")
    return crawl_dir


def test_arc_v1_and_v2_convert_to_equivalent_warc_records(any_spark, crawl, tmp_path):
    report = convert_arc_folder(any_spark, crawl, tmp_path / "warc").collect()
    counts = {row.file: (row.records, row.revisits, row.damage) for row in report}
    assert counts == {"same.arc": (4, 1, []), "é #1/same.arc.gz": (6, 2, [])}

    records = read_warc(any_spark, tmp_path / "warc").collect()
    assert (
        all(row.intact for row in records)
        and len({row.record_id for row in records}) == 10
    )
    urls = {row.record_id: row.url for row in records}
    actual = {
        (r.url, r.record_type, r.date, urls.get(r.refers_to)) for r in records if r.url
    }
    assert actual == {
        (
            "http://a.test/late%20copy",
            "revisit",
            "2001-02-03T04:05:06Z",
            "http://b.test/original",
        ),
        ("http://a.test/empty", "response", "1999-01-02T03:04:00Z", None),
        ("dns:a.test", "resource", "1996-11-04T14:21:03Z", None),
        ("http://b.test/original", "response", "1996-11-04T14:21:03Z", None),
        ("http://b.test/long", "response", "1996-11-04T14:21:03Z", None),
        ("http://b.test/twice", "response", "1996-11-04T14:21:03Z", None),
        (
            "http://b.test/twice",
            "revisit",
            "1996-11-04T14:21:03Z",
            "http://b.test/twice",
        ),
        (
            "http://b.test/empty",
            "revisit",
            "2005-01-01T00:00:00Z",
            "http://a.test/empty",
        ),
    }
    by_url = {row.url: row for row in records}
    original = by_url["http://b.test/original"]
    revisit = by_url["http://a.test/late%20copy"]
    digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()
    )
    assert (original.payload, original.payload_digest) == (EDGE_CASE_PAYLOAD, digest)
    assert (revisit.payload, revisit.payload_digest, revisit.http_head) == (
        b"",
        digest,
        HTTP_HEADER.decode(),
    )
    assert by_url["http://b.test/long"].payload == LONG_TEXT.encode()


def test_revisit_ordering_and_min_size_are_configurable(spark, crawl, tmp_path):
    convert_arc_folder(
        spark, crawl, tmp_path, first_by=F.col("url"), min_revisit_bytes=2
    )
    revisits_df = read_warc(spark, tmp_path, payloads=False).filter(
        "record_type = 'revisit'"
    )
    assert [row.url for row in revisits_df.collect()] == ["http://b.test/original"]


def test_output_is_deterministic_seekable_and_never_overwritten(spark, crawl, tmp_path):
    def convert_and_read(name: str) -> dict[str, bytes]:
        convert_arc_folder(spark, crawl, tmp_path / name)
        return {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}

    files = convert_and_read("first")
    assert files == convert_and_read("second") and len(files) == 2
    first_member = zlib.decompressobj(wbits=31).decompress(min(files.values()))
    assert first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert first_member.count(b"WARC-Record-ID") == 1
    with pytest.raises(FileExistsError):
        convert_and_read("first")


def test_read_arc_reports_corrupt_records_and_continues():
    records = make_arc_records(
        1, ("http://a.test/1", b"one"), ("http://a.test/2", b"two")
    )
    invalid_date_record = make_arc_record(
        1, "http://a.test/", b"lost", "19961399000000"
    )
    content = b"".join([*records[:2], invalid_date_record, records[2], records[2][:-3]])
    _, first, skipped, second, truncated = read_arc(BytesIO(content))
    assert (first.block, second.block) == (b"one", b"two")
    assert skipped == CorruptRecord(
        len(records[0] + records[1]), "unreadable header line"
    )
    assert truncated.problem == "the file ends within the declared length"
    *_, corrupt = read_arc(
        gzip.GzipFile(fileobj=BytesIO(gzip.compress(b"".join(records))[:-12]))
    )
    assert corrupt.problem == "broken compression"


def test_read_warc_detects_corrupted_byte(spark, crawl, tmp_path):
    convert_arc_folder(spark, crawl, tmp_path / "warc")
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "warc").iterdir()
    )
    (tmp_path / "changed").mkdir()
    (tmp_path / "changed" / "plain.warc").write_bytes(
        content.replace(b"60 IN A", b"61 IN A")
    )
    corrupt_df = read_warc(spark, tmp_path / "changed").filter("not intact")
    assert [row.url for row in corrupt_df.collect()] == ["dns:a.test"]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc_folder(spark, tmp_path / "arc", tmp_path / "warc").isEmpty()
    assert read_warc(spark, tmp_path / "warc").isEmpty()
