"""File operations for tables and logs, on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        # Use the raw file system on local disk, or Hadoop would write a checksum file for every log entry.
        self._system = (
            fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that every process resolves it the same way."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding hidden (temporary) files, or [] if it does not exist."""
        folder_path = self._path(folder)
        if not self._system.exists(folder_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(folder_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def move(self, source: str, target: str) -> None:
        """Move `source` with a single rename. Raise `FileExistsError` if `target` already exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def write_records(self, path: str, records: Iterable[Mapping]) -> None:
        """Atomically create a small JSON Lines file."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        text = "".join(
            json.dumps(record, default=lambda value: value.isoformat()) + "\n"
            for record in records
        )
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_records(self, path: str) -> list[dict]:
        stream = self._system.open(self._path(path))
        try:
            return [
                json.loads(line) for line in bytes(stream.readAllBytes()).splitlines()
            ]
        finally:
            stream.close()

    def new_folder(self, parent: str) -> WorkFolder:
        path = f"{parent}/{uuid.uuid4().hex}"
        return WorkFolder(
            path, discard=lambda: self._system.delete(self._path(path), True)
        )


class NumberedFiles:
    """Small, sequentially numbered files, sharded into subfolders of 1,000 numbers to keep listings short."""

    def __init__(self, files: FileSystem, folder: str):
        self._files = files
        self._folder = folder

    def path(self, number: int, label: str) -> str:
        return f"{self._folder}/{number // 1000:09d}/{number:012d}.{label}.json"

    def highest(self) -> int:
        """Return the highest file number in use, or 0 if there are no files."""
        for shard in reversed(
            [name for name in self._files.names(self._folder) if name.isdigit()]
        ):
            if names := self._files.names(f"{self._folder}/{shard}"):
                return int(names[-1].partition(".")[0])
        return 0


@dataclass(frozen=True)
class WorkFolder:
    """A uniquely named temporary folder. The library never deletes anything else."""

    path: str
    discard: Callable[[], object]

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()
