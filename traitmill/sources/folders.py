"""Directory and JSON metadata file utilities for any file system accessible to the cluster."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A location on the local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, relative_path: str) -> Folder:
        """Return a subfolder, rejecting path traversal since names may come from configuration."""
        if any(part in ("", ".", "..") for part in relative_path.split("/")):
            raise ValueError(
                f"{relative_path!r} does not name a folder below {self.path}"
            )
        return Folder(self.spark, f"{self.path.rstrip('/')}/{relative_path}")

    @cached_property
    def hadoop_path(self) -> Any:
        """This folder as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        """The Hadoop ``FileSystem`` that holds this folder."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.file_system.exists(self.hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON metadata file, such as a job's progress."""
        stream = self.file_system.create((self / name).hadoop_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file. Return ``None`` if it is missing or was left empty by an interrupted write."""
        file_path = (self / name).hadoop_path
        if not self.file_system.exists(file_path):
            return None
        stream = self.file_system.open(file_path)
        try:
            return json.loads(stream.readAllBytes() or "null")
        finally:
            stream.close()

    def add_numbered_note(self, content: Any) -> None:
        """Append an entry to this folder's metadata log. Existing entries are immutable, so a crash cannot corrupt them."""
        latest_version = max(
            (int(name.removesuffix(".json")) for name in self.names()), default=-1
        )
        self.write_note(f"{latest_version + 1:06d}.json", content)

    def numbered_notes(self) -> Iterator[Any]:
        """Iterate over the metadata log entries, newest first, skipping incomplete writes."""
        return (
            entry
            for name in reversed(self.names())
            if (entry := self.read_note(name)) is not None
        )
