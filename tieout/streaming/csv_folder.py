"""A streaming source that lists the CSV file names in a folder.

Spark's built-in file source skips names that start with `_` or `.`, and fails on names containing
a colon. This source uses the same rule as the batch import: include every name ending in `.csv`.
"""

import sys
from collections.abc import Iterator
from hashlib import sha256

from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tieout.functions.names import CSV_SUFFIX
from tieout.sources.paths import SharedPath
from tieout.sources.task_files import resolve

# Spark polls Python sources in a process that receives no shipped modules, so pickle them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[resolve.__module__])


def stream_csv_filenames(folder: SharedPath) -> DataFrame:
    """Return a stream that emits every CSV `filename` in the folder when the listing changes."""
    if not folder.exists():
        raise FileNotFoundError(f"no such folder: {folder}")
    folder.spark.dataSource.register(CsvFolder)
    return folder.spark.readStream.load(
        format=CsvFolder.name(), folder=folder.qualified
    )


class CsvFolder(DataSource):
    def schema(self) -> str:
        return "filename string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderListingReader(self.options["folder"])


class _FolderListingReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        return {"listing": sha256("/".join(self._names()).encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self.folder)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return zip(self._names())

    def _names(self) -> list[str]:
        filesystem, path = resolve(self.folder)
        names = (
            entry.base_name for entry in filesystem.get_file_info(FileSelector(path))
        )
        return sorted(name for name in names if name.endswith(CSV_SUFFIX))
