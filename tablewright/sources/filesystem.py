"""Small-file I/O and directory listings on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tablewright.errors import InputError


class Location:
    """A path on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise an ``InputError`` that includes ``description``."""
        if not self.exists():
            raise InputError(f"{description} not found: {self.path}")
        return self

    def last_name(self, pattern: str) -> str | None:
        """Return the last name, in sorted order, of the directory entries that match a glob, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def names(self, pattern: str) -> list[str]:
        """List the names of the directory entries that match a glob."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the directory entries that match a glob."""
        return len(self._matches(pattern))

    def _matches(self, pattern: str) -> Sequence[Any]:
        return self._files.globStatus((self / pattern)._path) or ()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_json(self, content: Any) -> bool:
        """Create this JSON file atomically. If it already exists, leave it unchanged and return False.

        Only one concurrent writer succeeds on file systems where a rename never overwrites its target, such as HDFS.
        Local disks and object stores do not guarantee this, so callers must serialize their writes there.
        """
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(json.dumps(content))
        return not self.exists() and self._files.rename(temp_file._path, self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self / f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(temp_dir._path)
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
