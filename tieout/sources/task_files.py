"""File system access from Python workers, where Hadoop's FileSystem is unavailable."""

from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve(qualified: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a `SharedPath.qualified` location."""
    scheme, _, rest = qualified.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
