"""List archives with Spark and stream them within tasks on any file system that Arrow supports."""

import gzip
import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import DataFrame

from tieout.sources.paths import SharedPath
from tieout.sources.task_files import resolve

BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def list_archives(folder: SharedPath, extension: str) -> DataFrame:
    """Return the `path` of each matching file under `folder`, plain or gzipped, partitioned by size.

    Names starting with `_` or `.` are skipped as incomplete, including temp files from `writing`.
    """
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    filtered_reader = reader.option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    )
    return filtered_reader.load(folder.escaped).select("path")


@contextmanager
def reading(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it is gzipped."""
    fs, path = resolve(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), BUFFER_BYTES
    ) as file:
        yield gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == _GZIP_MAGIC else file


@contextmanager
def writing(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to `uri` on success.

    A task retried after executor loss writes to the same final path, so no records are duplicated.
    """
    fs, path = resolve(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as file:
            yield file
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
