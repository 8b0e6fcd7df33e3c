"""Distribute this library to the executors, for tasks that run its Python code."""

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tieout.sources.paths import OwnFolder
from tieout.sources.scratch import shared_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those added later."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, files(__package__), __package__)
        folder = OwnFolder(shared_folder(spark), "library").remove_at_exit()
        zip_path = folder / f"{folder.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.qualified)
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
