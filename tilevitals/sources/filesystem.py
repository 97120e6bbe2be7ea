"""Directory listing and small marker file I/O through Spark's configured file systems."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on any storage that the session can access: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, in the form Spark reports file paths."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted names of direct children. Intended for version directories, not data directories."""
        if not self.exists():
            return []
        # A long-running stream has too many versions to fetch individually, so format them as `{a,b,...}` in the JVM.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{self.qualified().rstrip('/')}/")[1:]
        )

    def some_names(self, limit: int) -> list[str]:
        """Return the names of up to `limit` direct children without listing the entire directory."""
        if not self.is_folder():
            return []
        scheme, _, local_path = self.qualified().partition(":")
        if scheme == "file":
            with os.scandir(local_path) as entries:
                return [entry.name for entry in islice(entries, limit)]
        entries = self._system.listStatusIterator(self._path)
        return [
            entries.next().getPath().getName()
            for _ in range(limit)
            if entries.hasNext()
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete a scratch directory. Use only on one the caller has just created with a unique name."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)

    def create(self, content: bytes = b"", replace: bool = False) -> None:
        """Write a file. Fails if it already exists, unless `replace` is set."""
        stream = self._system.create(self._path, replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def open_in_task(address: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a `qualified` URI. Tasks cannot access Spark's Hadoop file systems."""
    scheme, _, path = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
