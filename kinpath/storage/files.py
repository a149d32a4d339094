"""Folder operations that Spark's reader and writer lack, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(
        self, spark: SparkSession, path: str, fs: JavaObject | None = None
    ) -> None:
        self._spark = spark
        self.path = str(path)
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = fs or self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self._spark.sparkContext._gateway._gateway_client)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}", self._files)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def absolute_path(self) -> str:
        """The unescaped ``uri``, as expected by Spark's readers and writers."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def has_files(self) -> bool:
        return self.exists() and self._files.listFiles(self._path, True).hasNext()

    def create(self) -> Folder:
        self._files.mkdirs(self._path)
        return self

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a regular expression."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string to avoid a Py4J call per entry.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return re.findall(rf"/({pattern})[,}}]", listing)

    def numbers(self, column: str) -> list[int]:
        """List the partition values of the ``column=n`` subfolders in ascending order."""
        names = self.names(rf"{re.escape(column)}=-?\d+")
        return sorted(int(name.partition("=")[2]) for name in names)

    def unpublished(self) -> list[str]:
        """List the paths of staging folders that ``publish`` has not committed."""
        return [f"{self.path}/{name}" for name in self.names("_pending-[0-9a-f]{32}")]

    def rename_to(self, target: Folder) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create the subfolder ``name``; do nothing if it already exists.

        ``write_fn`` writes to a staging folder, hidden from Spark's readers by its leading
        underscore, which is then committed with a single rename.
        """
        target = self / name
        if not target.exists():
            staging = self / f"_pending-{uuid.uuid4().hex}"
            write_fn(staging.path)
            staging.rename_to(target)


class TemporaryFolder(Folder):
    """A new, uniquely named folder. This is the only kind of folder the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
