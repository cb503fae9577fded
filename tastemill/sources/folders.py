"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the names of a directory's entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def remove(self, path: str) -> None:
        """Recursively delete a path. Callers must only pass paths that they named and wrote in this run."""
        self._system.delete(self._path(path), True)
