"""Utilities for listing, renaming and small-file I/O on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A Hadoop file system path for listing and metadata operations. Use Spark for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def parent(self) -> "Location":
        return Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def mounted_path(self) -> str | None:
        """Return the local OS path, or ``None`` if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        return [entry.getPath().getName() for entry in self._sorted_entries()]

    def names_like(self, pattern: str) -> list[str]:
        """Return the entry names matching a glob, including hidden ones that Spark ignores."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path, glob_filter)
        ]

    def depth(self) -> int:
        """Return the number of components in the fully qualified path."""
        return self._system.makeQualified(self._path).depth()

    def last(self) -> "Location | None":
        """Return the last entry in ``names``, if any, without fetching the others from the JVM."""
        entries = self._sorted_entries()
        return self / entries[-1].getPath().getName() if entries else None

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target's parent directory must exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically so readers never see a partial write. Fail if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(
            self.spark, f"{parent_dir or '.'}/_{name}.{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def _sorted_entries(self) -> Sequence:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return self._system.globStatus(self._path_class(f"{escaped_path}/[^._]*")) or []


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted on ``release`` or application exit."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def release(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def __enter__(self):
        return self

    def __exit__(self, *_) -> None:
        self.release()


class CheckpointFolder(Location):
    """The directory backing a DataFrame that this application has just checkpointed."""

    def __init__(self, checkpointed_df: DataFrame):
        rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
        super().__init__(checkpointed_df.sparkSession, rdd.getCheckpointFile().get())

    def release(self) -> None:
        self._system.delete(self._path, True)
