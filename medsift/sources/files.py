"""File system operations that DataFrame readers and writers do not provide."""

import re
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# Moved files keep their modification time, and by default streams skip files over a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class FileSystemClient:
    """Small-file client for the file system of ``location``, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI of a path."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def arrow_uri(self, path: str) -> str:
        """Return the URI in the format Arrow file systems expect, for use inside Spark tasks."""
        return re.sub(r"^s3a:", "s3:", quote(self.uri(path), safe="%/:@"))

    def is_folder(self, path: str) -> bool:
        """Return True if the path exists and is a folder."""
        return self._system.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.is_folder(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Fail if it already exists."""
        if self._system.exists(self._path(folder)):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file atomically."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Fail if the target already exists."""
        path = self._path(target)
        self._system.mkdirs(path.getParent())
        if self._system.exists(path) or not self._system.rename(
            self._path(source), path
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Callers must only pass paths they created in this run."""
        self._system.delete(self._path(path), True)
