"""Paths and small metadata files on any file system Spark supports. Not used for row data."""

import os
import re
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the local disk, HDFS or an object store, accessed through Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession, location: "Location"):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, so it resolves the same on every node."""
        return self._fs.makeQualified(self._path).toString()

    def unique_child(self, prefix: str) -> "SharedPath":
        """Return a unique child path made of `prefix` and a UUID."""
        return self / f"{prefix}-{uuid4().hex}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    @property
    def escaped(self) -> str:
        """This path with glob characters escaped, so that Spark readers treat it literally."""
        return _escape_glob(self.location)

    def glob(self, pattern: str) -> str:
        """Return a glob for Spark readers that matches `pattern` within this directory."""
        return f"{self.escaped}/{pattern}"

    def exactly(self, names: Iterable[str]) -> list[str]:
        """Return a glob-escaped path for Spark readers for each of `names` in this directory."""
        return [self.glob(_escape_glob(name)) for name in names]

    def names(self) -> list[str]:
        """List this directory's entry names in byte order, or return [] if it doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def folder_names(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def _entries(self) -> list:
        return list(self._fs.listStatus(self._path)) if self.exists() else []

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def move_to(self, target: "SharedPath") -> None:
        """Rename to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def create_once(self, text: str) -> bool:
        """Atomically create this file if absent. Only one of any concurrent callers gets True."""
        with OwnFolder(self.parent, "_draft") as temp_dir:
            temp_file = temp_dir / self.name
            temp_file.write_text(text)
            try:
                if self.qualified.startswith("file:"):
                    # A local rename would overwrite another writer's file; a hard link fails.
                    os.link(
                        *(
                            path.qualified.removeprefix("file:")
                            for path in (temp_file, self)
                        )
                    )
                else:
                    temp_file.move_to(self)
            except OSError:
                if self.exists():
                    return False
                raise
        return True


Location = str | os.PathLike | SharedPath


class OwnFolder(SharedPath):
    """A unique temporary directory created by this run. The library deletes no other paths."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent.unique_child(prefix))
        self.make_folder()

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> "OwnFolder":
        self._fs.deleteOnExit(self._path)
        return self


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
