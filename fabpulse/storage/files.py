"""Basic file operations for any storage supported by the Hadoop FileSystem API.

Only data created by this process is ever deleted. Other replaced data is archived in the dataset's
``_replaced`` directory, which readers ignore and from which it can be restored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# Object stores implement moves as copies, so the caller is only waiting on I/O.
_MAX_PARALLEL_MOVES = 16


class FileSystemClient:
    """Inspects and moves paths and writes small files using a session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _entries(self, path: str) -> list[Any]:
        fs, hadoop_path = self._locate(path)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def _remove(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def is_mounted(self, path: str) -> bool:
        """Return whether ``path`` is on the local file system rather than HDFS or an object store."""
        fs, _ = self._locate(path)
        return fs.getUri().getScheme() == "file"

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in ``path``, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(path))

    def folders(self, path: str, depth: int = 1) -> list[str]:
        """Return the relative paths of non-hidden directories ``depth`` levels below ``path``."""
        names = (
            entry.getPath().getName()
            for entry in self._entries(path)
            if entry.isDirectory()
        )
        visible = sorted(name for name in names if not name.startswith(("_", ".")))
        if depth == 1:
            return visible
        return [
            f"{parent}/{name}"
            for parent in visible
            for name in self.folders(f"{path}/{parent}", depth - 1)
        ]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def write_new(self, path: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a directory within one file system, merging it into ``target`` if that exists.

        Object stores move one file at a time, so an interrupted move leaves files in both places.
        Retrying completes the move.
        """
        fs, target_path = self._locate(target)
        if not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(self._path(source), target_path):
                raise OSError(f"could not move {source} to {target}")
        elif not self.is_file(target):
            for name in self.names(source):
                self.move(f"{source}/{name}", f"{target}/{name}")

    def move_all(self, source: str, target: str, subdirs: Iterable[str]) -> None:
        """Move ``subdirs`` from ``source`` to ``target`` in parallel, skipping missing ones."""

        def move_if_exists(subdir: str) -> None:
            if self.exists(f"{source}/{subdir}"):
                self.move(f"{source}/{subdir}", f"{target}/{subdir}")

        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(move_if_exists, subdirs))

    def set_aside(self, dataset_path: str, *subdirs: str) -> None:
        """Archive any existing ``subdirs`` under ``_replaced``, which readers ignore."""
        self.move_all(
            dataset_path, f"{dataset_path}/_replaced/{uuid.uuid4().hex}", subdirs
        )


class OwnedFolder:
    """A directory that this process created and can therefore safely delete."""

    def __init__(self, fs: FileSystemClient, path: str) -> None:
        if fs.exists(path):
            raise FileExistsError(path)
        fs.make_folder(path)
        self._files = fs
        self.path = path

    def track(self, subdir: str, destination: str) -> PublishedFolder:
        """Record the file names in ``subdir`` before it is moved to ``destination``."""
        names = self._files.names(f"{self.path}/{subdir}")
        return PublishedFolder(self._files, destination, names)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files._remove(self.path)


@dataclass(frozen=True)
class PublishedFolder:
    """A directory written by this process to a location shared with other writers."""

    files: FileSystemClient
    path: str
    names: list[str]

    def remove_if_untouched(self) -> None:
        """Delete the directory if its listing is unchanged. Spark never reuses file names."""
        if self.names and self.files.names(self.path) == self.names:
            self.files._remove(self.path)
