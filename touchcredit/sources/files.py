"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop("Path")
        self._files = self._path(location).getFileSystem(self._settings)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _qualified(self, path: str) -> JavaObject:
        return self._files.makeQualified(self._path(path))

    def absolute(self, path: str) -> str:
        return self._qualified(path).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if there is no such folder."""
        if not self.is_folder(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, *, replace: bool = False) -> None:
        """Write a text file atomically. Fails if the path exists, unless `replace` is set."""
        if not replace and self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path, replace=replace)

    def rename(self, source: str, target: str, *, replace: bool = False) -> None:
        """Rename a file atomically, overwriting an existing target only if `replace` is set."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._qualified(source), self._qualified(target), options)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under `parent` and delete it recursively on exit."""
        folder = f"{parent}/tmp-{uuid4().hex}"
        self._files.mkdirs(self._path(folder))
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)
