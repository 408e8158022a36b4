"""File utilities that work on any file system accessible to Spark."""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# By default, a file stream ignores files modified more than a week before the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_arrow_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it, for Python tasks, which cannot use the Hadoop API."""
    return FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(qualified_path, safe="/:@"))
    )


def compute_sha256(file: pa.NativeFile) -> str:
    """Compute a file's SHA-256 digest in constant memory, then rewind the file."""
    digest = hashlib.sha256()
    while block := file.read(1 << 20):
        digest.update(block)
    file.seek(0)
    return digest.hexdigest()


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, in the form Spark reports for input files."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``folder``."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._matches(folder, pattern)
        ]

    def last_name(self, folder: str, pattern: str) -> str | None:
        matches = self._matches(folder, pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        staging_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.reveal(staging_path, path)

    def reveal(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path. Raises ``FileExistsError`` if that path exists."""
        self._system.mkdirs(self._path(path).getParent())
        if self.exists(path) or not self._system.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"{path} was written by another job")

    def _matches(self, folder: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{literal_path(folder)}/{pattern}"))
            or []
        )
