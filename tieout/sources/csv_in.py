"""Parse input CSV files into typed rows with a file name, line number and rejection reason.

Each line after the header is an independent record. Files are read as text, so large files can be
split across tasks, and are validated strictly: an invalid line is retained with its reason.
A file written by multiple tasks may arrive as a directory of the same name. Its `part-*` files each
start with a header, and their lines are ordered by part number.
"""

import re
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.functions.csv_fields import field_text, split_fields
from tieout.functions.money import parse_amount
from tieout.functions.names import CSV_SUFFIX, decode_file_name, is_csv
from tieout.functions.times import parse_day, parse_time
from tieout.operators.joins import lookup_join
from tieout.operators.sizes import coalesce_if_small
from tieout.schemas import (
    BAD_LINES,
    BANK,
    CSV_LINES,
    SYSTEM,
    empty_dataframe,
    string_dataframe,
)
from tieout.shipping import ship_library
from tieout.sources.paths import Location, SharedPath
from tieout.sources.scratch import materialize, materialize_with_metrics, scratch_folder
from tieout.sources.task_files import resolve

HEADER_LINE = 1
PART_PREFIX = "part-"
# Spark skips files whose names start with `_` or `.`, and Hadoop can't open names with a colon.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[_.]|:")


@dataclass(frozen=True)
class TypedField:
    """A nullable field whose non-null values must parse; `reason` is reported on failure."""

    parse: Callable[[Column], Column]
    reason: str


@dataclass(frozen=True)
class CsvLayout:
    """The column layout of system or bank files. The first column is the non-nullable key."""

    side: str
    columns: tuple[str, ...]
    typed: Mapping[str, TypedField]

    @property
    def key(self) -> str:
        return self.columns[0]


SYSTEM_LAYOUT = CsvLayout(
    SYSTEM,
    ("trxid", "amount", "type", "transactiontime"),
    {
        "amount": TypedField(parse_amount, "amount"),
        "transactiontime": TypedField(parse_time, "date"),
    },
)
BANK_LAYOUT = CsvLayout(
    BANK,
    ("uniqueidentifier", "amount", "date"),
    {
        "amount": TypedField(parse_amount, "amount"),
        "date": TypedField(parse_day, "date"),
    },
)


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse a DataFrame of (`filename`, `line_no`, `line`), skipping headers and non-CSV files.

    Adds the layout's columns and `reason`, which is null for a valid line and otherwise the first
    failed check among 'fields', 'key', 'amount' and 'date'.
    """
    return _with_fields(_data_lines(lines_df), layout)


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows with their file name and line number."""
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def bad_lines(parsed_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the raw lines that cause their file to be rejected, each with its reason."""
    invalid_df = parsed_df.filter(F.isnotnull("reason"))
    return invalid_df.withColumn("side", F.lit(layout.side)).select(BAD_LINES.names)


def rejected_files(bad_lines_df: DataFrame) -> DataFrame:
    """Return each file's count of invalid lines, and the line number and reason of the first."""
    by_file = coalesce_if_small(bad_lines_df).groupBy("side", "filename")
    return by_file.agg(
        F.count("*").alias("bad_lines"),
        F.min("line_no").alias("first_bad_line"),
        F.min_by("reason", "line_no").alias("first_reason"),
    )


def _data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(
        is_csv(F.col("filename")) & (F.col("line_no") != HEADER_LINE)
    )


def _with_fields(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    # Exploding a one-element array keeps Spark from inlining the split into downstream filters.
    split_df = lines_df.withColumn(
        "_fields", F.explode(F.array(split_fields(F.col("line"))))
    )
    fields_df = split_df.withColumns(
        {
            f"_{name}": field_text(F.get("_fields", i))
            for i, name in enumerate(layout.columns)
        }
    )
    exprs = {name: F.col(f"_{name}") for name in layout.columns}
    exprs |= {name: field.parse(exprs[name]) for name, field in layout.typed.items()}

    is_well_formed = F.col("_fields").isNotNull() & (
        F.size("_fields") == len(layout.columns)
    )
    reason = F.when(~is_well_formed, "fields").when(F.col(layout.key).isNull(), "key")
    for name, field in layout.typed.items():
        reason = reason.when(
            F.col(f"_{name}").isNotNull() & F.col(name).isNull(), field.reason
        )
    typed_df = fields_df.withColumns(exprs)
    return typed_df.select(*lines_df.columns, *layout.columns, reason.alias("reason"))


@dataclass(frozen=True)
class ParsedLines:
    """The parsed lines of a delivery, and whether any of them is invalid.

    `rows` matches the output of `parse_lines`, except that `line` is set only for invalid lines and
    an extra `sound` column is true when the source file has no invalid lines.
    """

    layout: CsvLayout
    rows: DataFrame
    any_bad: bool


class Delivery:
    """A point-in-time listing of input CSV files, including empty ones.

    Each of `places` is a single file or a directory of `.csv` files. If given, `only` restricts
    the listing to those file names.
    """

    def __init__(
        self, spark: SparkSession, *places: Location, only: Container[str] | None = None
    ):
        self.spark = spark
        self._places = places
        self._folders = {}
        for path in (SharedPath(spark, location) for location in places):
            folder, names = _csv_files(path)
            for name in names:
                if only is None or name in only:
                    if (
                        self._folders.setdefault(name, folder).location
                        != folder.location
                    ):
                        raise ValueError(f"two delivered files are called {name}")

    def __str__(self) -> str:
        return ", ".join(map(str, self._places))

    @classmethod
    def required(
        cls,
        spark: SparkSession,
        places: Location | Sequence[Location] | None,
        input_name: str,
    ) -> "Delivery":
        """List the files at one or more required paths, using `input_name` in the error message."""
        places = places if isinstance(places, list | tuple) else [places]
        if not (places and all(places)):
            raise ValueError(f"{input_name} is required")
        return cls(spark, *places)

    @property
    def names(self) -> list[str]:
        """The file names in import order."""
        return sorted(self._folders)

    def lines(self, layout: CsvLayout) -> ParsedLines:
        """Parse and number the lines in a single scan of the files, without sorting the lines.

        Each task assigns consecutive IDs to its lines. Once these are materialized, a line's number
        is its offset within its input split plus the line counts of the file's preceding splits.
        """
        if not self._folders:
            empty_df = parse_lines(empty_dataframe(self.spark, CSV_LINES), layout)
            return ParsedLines(
                layout, empty_df.withColumn("sound", F.lit(True)), any_bad=False
            )
        copy_dir = scratch_folder(self.spark)
        parsed_df = _with_fields(self._scan(copy_dir), layout)
        bad_line = F.when(F.col("reason").isNotNull(), F.make_valid_utf8("line"))
        staged_df = materialize(parsed_df.withColumn("line", bad_line))
        splits_df, metrics = materialize_with_metrics(
            _split_offsets(staged_df, _filename(copy_dir)),
            F.bool_and("sound").alias("sound"),
        )
        numbered_df = (
            lookup_join(staged_df, splits_df, ["_path", "_split"], "inner")
            .filter(F.col("_ordinal") >= F.col("_first"))
            .withColumn("line_no", F.col("_ordinal") + F.col("_offset"))
            .select("filename", "line_no", "line", *layout.columns, "reason", "sound")
        )
        return ParsedLines(layout, numbered_df, any_bad=metrics["sound"] is False)

    def _scan(self, copy_dir: SharedPath) -> DataFrame:
        """Read each line with its path, its split's byte offset and a per-task consecutive ID."""
        paths, copy_paths = [], {}
        for name, folder in self._folders.items():
            if _UNREADABLE_NAME_PATTERN.search(name):
                escaped = re.sub(
                    r"^[_.]|[:%]", lambda match: f"%{ord(match[0]):02X}", name
                )
                copy_paths |= _map_copy_paths(folder / name, copy_dir / escaped)
                folder, name = copy_dir, escaped
            paths += folder.exactly([name])
        if copy_paths:
            _copy_on_executors(self.spark, copy_paths)
        value = F.col("value")
        line = F.when(
            value.endswith("\r"), F.left(value, F.length(value) - 1)
        ).otherwise(value)
        return self.spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_ordinal"),
            line.alias("line"),
        )


def _filename(copy_dir: SharedPath) -> Column:
    """Derive the original file name from `_path`, which may be a part file or in `copy_dir`."""
    basename, parent = (
        F.split_part("_path", F.lit("/"), F.lit(index)) for index in (-1, -2)
    )
    is_part = basename.startswith(PART_PREFIX) & is_csv(parent)
    name = decode_file_name(F.when(is_part, parent).otherwise(basename))
    return F.when(
        F.col("_path").contains(copy_dir.name), decode_file_name(name)
    ).otherwise(name)


def _csv_files(path: SharedPath) -> tuple[SharedPath, list[str]]:
    """Return the containing directory and the names of the CSV files at `path`."""
    if not path.exists():
        raise FileNotFoundError(f"no such folder or file: {path}")
    names = path.names()
    has_csv_suffix = path.name.endswith(CSV_SUFFIX)
    if has_csv_suffix and (
        path.is_file() or any(name.startswith(PART_PREFIX) for name in names)
    ):
        return path.parent, [path.name]
    if path.is_file():
        raise ValueError(f"{path} is neither a folder nor a {CSV_SUFFIX} file")
    return path, [name for name in names if name.endswith(CSV_SUFFIX)]


def _map_copy_paths(source: SharedPath, target: SharedPath) -> dict[str, str]:
    """Map source paths to target paths for a single file or for a directory's part files."""
    if source.is_file():
        return {source.qualified: target.qualified}
    part_names = (name for name in source.names() if name.startswith(PART_PREFIX))
    return {(source / name).qualified: (target / name).qualified for name in part_names}


def _copy_on_executors(spark: SparkSession, copy_paths: Mapping[str, str]) -> None:
    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (source_fs, source), (target_fs, target) = map(resolve, row.values())
                target_fs.create_dir(target.rpartition("/")[0])
                copy_files(source, target, source_fs, target_fs)
            yield batch

    ship_library(spark)
    paths_df = string_dataframe(
        spark, source=list(copy_paths), target=list(copy_paths.values())
    )
    copied_df = paths_df.repartition(len(copy_paths)).mapInArrow(
        copy_partition, paths_df.schema
    )
    copied_df.write.format("noop").mode("overwrite").save()


def _split_offsets(staged_df: DataFrame, filename: Column) -> DataFrame:
    """Compute each input split's `filename`, `_first` data line ID, `_offset` and `sound` flag."""
    first_id = F.min("_ordinal") + (F.col("_split") == 0).cast("int")
    by_split = coalesce_if_small(staged_df).groupBy("_path", "_split")
    splits_df = by_split.agg(
        first_id.alias("_first"),
        (F.max("_ordinal") + 1 - first_id).alias("_lines"),
        (F.max(F.when(F.isnotnull("reason"), F.col("_ordinal"))) >= first_id).alias(
            "_has_bad"
        ),
    )
    file_window = Window.partitionBy("filename")
    running_total = F.sum("_lines").over(
        file_window.orderBy(F.length("_path"), "_path", "_split")
    )
    # There is only one row per input split, so a single partition is enough.
    csv_df = (
        splits_df.coalesce(1)
        .withColumn("filename", filename)
        .filter(is_csv(F.col("filename")))
    )
    return csv_df.select(
        "_path",
        "_split",
        "filename",
        "_first",
        (running_total - F.col("_lines") + HEADER_LINE + 1 - F.col("_first")).alias(
            "_offset"
        ),
        (~F.max("_has_bad").over(file_window).eqNullSafe(True)).alias("sound"),
    )
