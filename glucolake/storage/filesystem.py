"""Hadoop file system operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession

# Hadoop URI scheme -> Arrow URI scheme, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI for Arrow file systems, which tasks use to open individual files."""
        scheme, address = self.uri.split(":", 1)
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(address, safe='/:@')}"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not publish {self.uri}")

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    @contextmanager
    def temporarily(self) -> Iterator[str]:
        """Create this folder, which must not exist yet, yield its URI and delete it when the block exits."""
        self.create_temporary()
        try:
            yield self.uri
        finally:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)
