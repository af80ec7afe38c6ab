"""Read and write small control files on any file system accessible to the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopStorage:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the file and directory names matching a glob pattern, sorted by path."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._path(pattern))
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last path matching a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if len(matches) else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        destination = self._path(target)
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise FileExistsError(target)
