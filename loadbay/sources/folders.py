"""Utilities for small files and folders on any file system accessible to the Spark session."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from loadbay.errors import WriteConflictError


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return child names in descending order, or an empty list if the folder is missing."""
        return sorted(self.descendants(1), reverse=True)

    def descendants(self, depth: int) -> list[str]:
        """Return relative paths of the files and folders exactly ``depth`` levels below here."""
        hadoop = self.spark._jvm.org.apache.hadoop
        root = self.uri.rstrip("/")
        statuses = self._files.globStatus(
            hadoop.fs.Path(escape_glob(root) + "/*" * depth)
        )
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        as_sequence = self.spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray
        paths = as_sequence(hadoop.fs.FileUtil.stat2Paths(statuses)).mkString("\0")
        return [
            "/".join(path.split("/")[-depth:]) for path in paths.split("\0") if path
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            self._files.delete(temp_file._path, False)
            raise WriteConflictError(f"{self} was created by another writer")

    def move_into(self, folder: "Location") -> "Location":
        """Move this path into a folder on the same file system."""
        destination = folder / self.name
        self._files.mkdirs(folder._path)
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"cannot move {self} into {folder}")
        return destination

    def session_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        self._files.deleteOnExit(folder._path)
        return folder

    def task_file_system(self) -> Callable[[], tuple[FileSystem, str]]:
        """Return a factory that Python tasks call to get the PyArrow file system and path."""
        uri = quote(re.sub(r"\As3[an]:", "s3:", self.uri), safe="/:@")
        return lambda: FileSystem.from_uri(uri)

    def remove(self) -> None:
        """Delete a folder recursively. Only the code that created it in this run may call this."""
        self._files.delete(self._path, True)

    @contextmanager
    def draft_folder(self, keep: bool = True) -> Iterator["Location"]:
        """Yield a new staging subfolder path, deleted on failure or if ``keep`` is false."""
        folder = self / uuid.uuid4().hex
        succeeded = False
        try:
            yield folder
            succeeded = True
        finally:
            if not (keep and succeeded):
                folder.remove()
