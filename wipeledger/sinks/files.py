"""File operations for publishing output to any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def size_of(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def names_in(self, directory: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(
                f"{target} exists already; is another run writing there?"
            )
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Yield a unique directory for staging output before it is moved into place, and delete it on exit."""
        staging_dir = f"{self._root}/_staging-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)
