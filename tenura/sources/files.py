"""Metadata and small-file operations on any Hadoop-compatible file system."""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of directory entries matching a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def extent(self) -> tuple[int, int]:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def stamp(self) -> str:
        """Hash the path, modification time, file count and size to detect replaced content."""
        status = self._system.getFileStatus(self._path)
        metadata = (
            status.getPath().toString(),
            status.getModificationTime(),
            *self.extent(),
        )
        return sha256(repr(metadata).encode()).hexdigest()[:32]

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a small UTF-8 file in this directory."""
        self.create_file(name, content.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory."""
        temp_file = self / f".draft-{uuid4().hex}"
        target_file = self / name
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target_file.exists() or not self._system.rename(
            temp_file._path, target_file._path
        ):
            raise FileExistsError(f"{target_file.path} was written by another job")
