"""Publish DataFrames as named CSV files that round-trip losslessly through the import.

Regardless of size, each file is published as a directory of that name. Its `part-*` files each
start with the header, and their rows are ordered by part number. Tasks write the parts in parallel
to a staging directory, and each file is then published with a single rename. Replaced files are
archived in `_superseded/`, which imports ignore.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.functions.names import CSV_SUFFIX, decode_file_name
from tieout.sources.paths import OwnFolder, SharedPath

SUPERSEDED = "_superseded"

# Nulls are written as empty fields and empty strings as `""`. Quotes are doubled; no trimming.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# The reader distinguishes empty strings from nulls only if `nullValue` is an unused sentinel.
_READ_OPTIONS = _WRITE_OPTIONS | {
    "nullValue": "\0null\0",
    "emptyValue": "",
    "mode": "FAILFAST",
}

_UNSAFE_IN_NAMES = set('/\\:%*?[]{}"<>|') | set(map(chr, range(32)))


@dataclass(frozen=True)
class DeliveryNames:
    """Naming scheme for deliveries: `<group>_<unix time>.csv`, or `<unix time>.csv` if ungrouped.

    Publishing replaces every CSV file in the directory.
    """

    unix_time: int
    # The import doesn't support multiline records.
    allows_line_breaks: ClassVar[bool] = False

    def title(self, group: str | None) -> str:
        return _join_name_parts(_escape_file_stem(group), str(self.unix_time))

    def replaces(self, name: str) -> bool:
        return name.endswith(CSV_SUFFIX)


@dataclass(frozen=True)
class ReportNames:
    """Naming scheme for reports: `<report>_<group>.csv`.

    Publishing replaces all of the report's files, or just the file for `only_group` if set.
    """

    report: str
    only_group: str | None = None
    allows_line_breaks: ClassVar[bool] = True

    def title(self, group: str | None) -> str:
        return _join_name_parts(self.report, _escape_file_stem(group))

    def replaces(self, name: str) -> bool:
        if self.only_group is None:
            return name.startswith(self.report) and name.endswith(CSV_SUFFIX)
        return name == self.title(self.only_group) + CSV_SUFFIX


def publish_csv(
    df: DataFrame,
    folder: SharedPath,
    columns: Sequence[str],
    naming: DeliveryNames | ReportNames,
    *,
    order: Sequence[str] = (),
    per: str | None = None,
    groups: Iterable[str] = (),
) -> DataFrame:
    """Write `columns` as CSV, replacing the previous output, and return the published rows.

    With `per`, each value of that column gets its own file, named after the lowercased value. Each
    of `groups` gets a file even if it has no rows. Files are sorted by `order`, nulls last; without
    `order` there is no shuffle. A value that the import couldn't read raises `ValueError` and
    leaves the previous output in place.
    """
    with OwnFolder(folder, "_staging") as staging_dir:
        group_dirs = _write_groups(
            df, staging_dir / "groups", columns, naming, order, per
        )
        for group in groups if per else [None]:
            if group not in group_dirs:
                group_dirs[group] = staging_dir.unique_child("header")
                (group_dirs[group] / f"part-00000{CSV_SUFFIX}").write_text(
                    ",".join(columns) + "\n"
                )

        archive_dir = (folder / SUPERSEDED).unique_child(
            f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        )
        for name in filter(naming.replaces, folder.names()):
            (folder / name).move_to(archive_dir / name)
        published, stem_counts = {}, Counter()
        for group in sorted(group_dirs):
            # Add a suffix to avoid name collisions between groups that differ only in case.
            stem_counts[stem := naming.title(group)] += 1
            name = (
                stem
                + (f"~{stem_counts[stem]}" if stem_counts[stem] > 1 else "")
                + CSV_SUFFIX
            )
            group_dirs[group].move_to(folder / name)
            published[name] = group
    published_df = _read_files(
        folder, list(published), df.select(columns).schema, naming
    )
    if per is None or per in columns:
        return published_df.select(columns)
    # The lookup has one row per published file, so it is small enough to broadcast.
    lookup_df = schemas.string_dataframe(
        folder.spark, _file=list(published), **{per: list(published.values())}
    )
    return published_df.join(F.broadcast(lookup_df), "_file").select(*columns, per)


def _write_groups(
    df: DataFrame,
    target: SharedPath,
    columns: Sequence[str],
    naming: DeliveryNames | ReportNames,
    order: Sequence[str],
    per: str | None,
) -> dict[str | None, SharedPath]:
    """Write `df` as CSV partitioned by group and return the directory of each non-empty group."""
    # Hex makes any value a valid directory name. The key is non-nullable, so Spark keeps our sort.
    partition_key = F.concat_ws("", F.lit("x"), F.hex(per)) if per else F.lit("x")
    out_df = df.withColumn("group", partition_key)
    metrics = Observation()
    if order:
        out_df = out_df.orderBy("group", *map(F.asc_nulls_last, order))
    if not naming.allows_line_breaks:
        string_cols = (
            name for name in columns if df.schema[name].dataType == schemas.TEXT
        )
        text = F.concat_ws(",", *string_cols)
        out_df = out_df.observe(
            metrics, F.min(F.when(text.contains("\n"), text)).alias("broken")
        )
    writer = out_df.select(*columns, "group").write.options(**_WRITE_OPTIONS)
    writer.options(**_no_checksum_options(target)).partitionBy("group").csv(str(target))

    def decode_group(name: str) -> str | None:
        return bytes.fromhex(name.removeprefix("group=x")).decode() if per else None

    group_dirs = {decode_group(name): target / name for name in target.folder_names()}
    if (
        group_dirs
        and not naming.allows_line_breaks
        and (multiline_text := metrics.get["broken"])
    ):
        raise ValueError(
            f"a delivered file can't hold the line break in {multiline_text!r}"
        )
    return group_dirs


def _no_checksum_options(target: SharedPath) -> dict[str, str]:
    """Return options to skip local checksum files, which stop Spark from reading an edited file."""
    if not target.qualified.startswith("file:"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _read_files(
    folder: SharedPath,
    files: list[str],
    schema: StructType,
    naming: DeliveryNames | ReportNames,
) -> DataFrame:
    """Read the published files, adding each row's file name as `_file`."""
    if not files:
        return schemas.empty_dataframe(
            folder.spark, schemas.schema(*schema, _file=schemas.TEXT)
        )
    reader = folder.spark.read.schema(schema).options(**_READ_OPTIONS)
    df = reader.csv(folder.exactly(files), multiLine=naming.allows_line_breaks)
    parent = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return df.withColumn("_file", decode_file_name(parent))


def _escape_file_stem(group: str | None) -> str:
    """Lowercase `group` and percent-encode unsafe file name characters and a leading `.` or `_`."""
    stem = "".join(
        quote(c, safe="") if c in _UNSAFE_IN_NAMES else c for c in (group or "").lower()
    )
    return f"%{ord(stem[0]):02X}{stem[1:]}" if stem.startswith((".", "_")) else stem


def _join_name_parts(*parts: str) -> str:
    return "_".join(filter(None, parts))
