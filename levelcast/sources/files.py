"""File listing and small JSON file I/O on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or local disk, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def total_size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def require(self, description: str) -> "SharedPath":
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self}")
        return self

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, fetched from the JVM in a single call."""
        if (
            statuses := self._fs.globStatus(self._new_path(self._path, pattern))
        ) is None:
            return []
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(filter(None, joined_paths.split("\0")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def try_move_to(self, target: "SharedPath") -> bool:
        """Rename this path to ``target`` and return whether it succeeded.

        If ``target`` is an existing folder, its contents are preserved and this path may be moved inside it.
        """
        return self._fs.rename(self._path, target._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self.try_move_to(target):
            raise OSError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any, indent: int | None = 2) -> None:
        content = json.dumps(document, indent=indent).encode()
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchFolder(SharedPath):
    """A folder with a unique random name. Only this class supports deletion, so callers delete only what they created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex[:12]}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)
