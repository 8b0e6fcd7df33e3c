"""Convert a folder of ARC files to WARC, deduplicating payloads.

Tasks stream each file twice: once to index the captures and once to rewrite them. Between the passes,
Spark finds the first capture of each payload. Only the index is shuffled, never the payloads.
"""

import ipaddress
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.arc import FILEDESC_PREFIX, ArcRecord, CorruptRecord, read_arc
from tieout.llm.archive_files import list_archives, reading, writing
from tieout.llm.batches import (
    Columns,
    arrow_schema,
    rows_to_column_batches,
    map_partitions,
)
from tieout.llm.warc import HTTP_RESPONSE, digest, split_http, gzip_record
from tieout.operators.joins import lookup_join
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import materialize, stores_only_result

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_CAPTURES_SCHEMA = """
    file string, offset long, url string, date string, http_head string,
    payload_bytes long, payload_hash binary
"""
_REPORT_SCHEMA = """
    file string, warc_file string, records long, revisits long,
    damage array<struct<offset: long, problem: string>>
"""


def convert_arc_folder(
    spark: SparkSession,
    source: Location,
    target: Location,
    first_by: Column | None = None,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one `.warc.gz` to the new folder `target` for each ARC file under `source`.

    File descriptions become `warcinfo` records, HTTP captures `response`, and all others `resource`.
    Record IDs derive from the file name and record offset, so reruns produce identical bytes. Among
    HTTP captures with identical payloads of at least `min_revisit_bytes`, all but the first become
    `revisit` records that refer to it. Captures are ordered by `first_by`, an expression over `url`,
    `date` and `http_head` that defaults to `date`, with nulls last and ties broken by file and offset.

    Empty payloads and duplicate records get no special handling. Each task holds one record in memory
    at a time. Returns one row per `file` with its `warc_file`, the number of `records` and `revisits`
    written, and the corrupt records skipped (`damage`). The result is empty if there are no files.
    """
    source = SharedPath(spark, source)
    target = SharedPath(spark, target)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    target.make_folder()
    conversion = _Conversion(
        source.qualified, target.qualified, gzip_level, arrow_schema(_REPORT_SCHEMA)
    )
    first_by = F.col("date") if first_by is None else first_by
    return _convert(
        list_archives(source, "arc"), conversion, first_by, min_revisit_bytes
    )


@stores_only_result
def _convert(
    archives: DataFrame,
    conversion: "_Conversion",
    first_by: Column,
    min_revisit_bytes: int,
) -> DataFrame:
    files = archives.select(
        F.substr("path", F.lit(len(conversion.source) + 2)).alias("file")
    )
    sort_key = F.struct(
        F.isnull(first_by), first_by.alias("rank"), "file", "offset", "url", "date"
    )
    captures = materialize(
        map_partitions(files, conversion.index, _CAPTURES_SCHEMA)
        .filter(F.col("payload_bytes") >= min_revisit_bytes)
        .select("payload_hash", sort_key.alias("place"))
    )
    originals = (
        captures.groupBy("payload_hash")
        .agg(F.min("place").alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    revisits = (
        lookup_join(captures, originals, ["payload_hash"], "inner")
        .filter(F.col("place") != F.col("original"))
        .withColumn("original", F.col("original").dropFields("rank"))
        .select("place.file", "place.offset", "original")
    )
    # Repartition explicitly: task cost depends on file size, which Spark can't infer from these rows.
    num_tasks = max(files.count(), 1)
    work_df = files.unionByName(revisits, allowMissingColumns=True).repartition(
        num_tasks, "file"
    )
    return work_df.groupBy("file").applyInArrow(
        lambda group: conversion.rewrite(group), _REPORT_SCHEMA
    )


@dataclass(frozen=True)
class _Conversion:
    """Executor-side indexing and rewriting. Each `file` is a path relative to `source`."""

    source: str
    target: str
    level: int
    report: pa.Schema

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        files = (file for batch in batches for file in batch["file"].to_pylist())
        return rows_to_column_batches(
            capture for file in files for capture in self._captures(file)
        )

    def rewrite(self, revisits: pa.Table) -> pa.Table:
        file = revisits["file"][0].as_py()
        originals = {
            row["offset"]: row["original"] for row in revisits.drop_null().to_pylist()
        }
        stem = file.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        name = f"{stem}-{sha256(file.encode()).hexdigest()[:16]}.warc.gz"
        num_records, errors = 0, []
        with reading(f"{self.source}/{file}") as arc, writing(
            f"{self.target}/{name}"
        ) as warc:
            for record in read_arc(arc):
                if isinstance(record, CorruptRecord):
                    errors.append((record.offset, record.problem))
                    continue
                headers, block = _to_warc_record(
                    record, file, name, originals.get(record.offset)
                )
                warc.write(gzip_record(headers, block, self.level))
                num_records += 1
        return pa.table(
            [[file], [name], [num_records], [len(originals)], [errors]],
            schema=self.report,
        )

    def _captures(self, file: str) -> Iterator[tuple]:
        with reading(f"{self.source}/{file}") as arc:
            for record in read_arc(arc):
                if isinstance(record, ArcRecord) and _is_http(record):
                    head, payload = split_http(record.block)
                    metadata = (
                        file,
                        record.offset,
                        record.url,
                        _format_timestamp(record),
                    )
                    # SHA-1 collisions can be crafted, so deduplicate payloads on SHA-256.
                    yield *metadata, head.decode("latin-1"), len(payload), sha256(
                        payload
                    ).digest()


def _to_warc_record(
    record: ArcRecord, file: str, warc_file: str, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file, record.offset),
        "WARC-Date": _format_timestamp(record),
        "Content-Type": record.content_type if "/" in record.content_type else None,
    }
    if record.url.startswith(FILEDESC_PREFIX):
        return headers | {"WARC-Filename": warc_file}, record.block

    head, payload = (
        split_http(record.block) if _is_http(record) else (b"", record.block)
    )
    headers |= {
        "WARC-Type": "response" if head else "resource",
        "Content-Type": HTTP_RESPONSE if head else headers["Content-Type"],
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": _valid_ip_or_none(record.ip),
        "WARC-Payload-Digest": digest(payload),
    }
    if original is None:
        return headers, record.block
    return (
        headers
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["file"], original["offset"]),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        },
        head,
    )


def _is_http(record: ArcRecord) -> bool:
    return record.url.lower().startswith(
        ("http:", "https:")
    ) and record.block.startswith(b"HTTP/")


def _record_id(file: str, offset: int) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'arc:{file}#{offset}').urn}>"


def _format_timestamp(record: ArcRecord) -> str:
    return f"{record.date.isoformat()}Z"


def _valid_ip_or_none(ip: str) -> str | None:
    try:
        return None if ipaddress.ip_address(ip).is_unspecified else ip
    except ValueError:
        return None
