"""Folder operations on any Spark-accessible file system that supports atomic directory renames."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def full_path(self) -> str:
        """Return the fully qualified, unencoded path, as Spark reports it for files in this folder."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small new file to this folder and return its URI."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).uri()

    def suffixes(self, prefix: str) -> list[str]:
        """Return the child names that start with ``prefix``, with the prefix removed."""
        children = self._files.listStatus(self._location) if self.exists() else []
        names = (child.getPath().getName() for child in children)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    @contextmanager
    def commit(self, name: str) -> Iterator["Folder"]:
        """Yield a hidden staging folder, then atomically rename it to ``name`` on success."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        try:
            yield staging
            if target.exists():
                raise FileExistsError(
                    f"Another run has written {target.path} in the meantime"
                )
            if not self._files.rename(staging._location, target._location):
                raise OSError(f"Could not move {staging.path} to {target.path}")
        except Exception:
            staging.delete()
            raise

    def delete(self) -> None:
        """Delete this folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._location, True)

    def scratch(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted on application exit."""
        scratch = self / f"{prefix}-{uuid.uuid4().hex}"
        scratch.create()
        self._files.deleteOnExit(scratch._location)
        return scratch

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
