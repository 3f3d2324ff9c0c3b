"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime, timezone
from itertools import islice
from typing import NamedTuple

from pyspark.sql import SparkSession

_MOVE_THREADS = 16
_MAX_PENDING_MOVES = 10_000


class StoredFile(NamedTuple):
    path: str
    size: int


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as it appears in directory listings."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def data_files(self, path: str) -> Iterator[StoredFile]:
        """Recursively yield the data files at or under a path, skipping hidden and metadata files as Spark does."""
        for status in self._fs.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if posixpath.basename(entry_path).startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.data_files(entry_path)
            else:
                yield StoredFile(entry_path, status.getLen())

    def modified(self, folder: str) -> datetime:
        """Return the latest modification time of the files directly in a folder.

        File times are used because folders in an object store have no modification time.
        """
        files = (
            status
            for status in self._fs.listStatus(self._path(folder))
            if status.isFile()
        )
        millis = max((file.getModificationTime() for file in files), default=0)
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting. The target's parent folder must exist."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, moves: Iterable[tuple[str, str]]) -> int:
        """Run (source, target) moves concurrently and return the number of paths moved.

        If a target already exists, its move is treated as completed by a previous attempt and skipped.
        """
        moves, moved_count = iter(moves), 0
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            while chunk := list(islice(moves, _MAX_PENDING_MOVES)):
                for folder in {posixpath.dirname(target) for _, target in chunk}:
                    self.make_folder(folder)
                moved_count += sum(pool.map(self._move_unless_done, chunk))
        return moved_count

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def _move_unless_done(self, move: tuple[str, str]) -> bool:
        try:
            self.move(*move)
        except FileExistsError:
            return False
        return True


class Bookmark:
    """A monotonically increasing offset that tracks a step's progress. Each advance is stored as an empty file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark, folder)
        self._folder = folder

    def position(self) -> int:
        return max(
            (int(name) for name in self._storage.names(self._folder) if name.isdigit()),
            default=0,
        )

    def advance(self, position: int) -> None:
        if position > self.position():
            self._storage.write_text(f"{self._folder}/{position}", "")
