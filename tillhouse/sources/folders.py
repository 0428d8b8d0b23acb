"""Lightweight file operations for any file system or object store that Spark supports."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory identified by URI. Credentials come from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(uri)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def subfolder(self, name: str) -> Folder:
        """Return the named subdirectory, which need not exist."""
        child = copy(self)
        child.uri = f"{self.uri}/{name}"
        return child

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark ignores."""
        statuses = self._files.listStatus(self._path(""))
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetch all paths as one string to avoid a JVM round trip per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, name: str, data: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(data)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory; `new_name` must not already exist."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.uri}.")


class ScratchFolder(Folder):
    """A randomly named temporary directory under `parent`. The caller handles cleanup."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/job-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path(""), True)
