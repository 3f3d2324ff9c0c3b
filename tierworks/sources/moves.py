"""File operations that run on Spark executors and access storage through Arrow."""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.sources.storage import Storage


def resolve_executor_uri(storage: Storage, folder: str) -> str | None:
    """Return the URI that executors can use to access an existing folder, or None if they cannot access it.

    Arrow supports fewer file systems than Hadoop and does not share its credentials.
    """
    uri = quote(re.sub("^s3a:", "s3:", storage.qualify(folder)), safe=":/@")
    try:
        filesystem, path = FileSystem.from_uri(uri)
        return (
            uri if filesystem.get_file_info(path).type == FileType.Directory else None
        )
    except (OSError, pa.ArrowException):
        return None


def move_files(moves_df: DataFrame, source_folder: str, target_folder: str) -> int:
    """Move each file from ``source`` to ``target``, relative to the given folders, and return the number moved.

    On an object store a move is a copy, so the work is distributed across executors when they can access the storage.
    If the target exists or the source is missing, an earlier attempt completed the move and it is skipped.
    """
    storage = Storage(moves_df.sparkSession, source_folder)
    storage.make_folder(target_folder)
    source_uri = resolve_executor_uri(storage, source_folder)
    target_uri = resolve_executor_uri(storage, target_folder)
    if not (source_uri and target_uri):
        rows = moves_df.toLocalIterator()
        return storage.move_all(
            (f"{source_folder}/{row.source}", f"{target_folder}/{row.target}")
            for row in rows
        )

    def move_file(filesystem: FileSystem, source: str, target: str) -> bool:
        if [info.type for info in filesystem.get_file_info([source, target])] != [
            FileType.File,
            FileType.NotFound,
        ]:
            return False
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(source, target)
        return True

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, source_root), (_, target_root) = FileSystem.from_uri(
            source_uri
        ), FileSystem.from_uri(target_uri)
        for batch in batches:
            path_pairs = [
                (f"{source_root}/{row['source']}", f"{target_root}/{row['target']}")
                for row in batch.to_pylist()
            ]
            if filesystem.type_name == "local":
                # Move Hadoop's .crc files too: a stale one would cause checksum errors for the next file of that name.
                for pair in path_pairs:
                    move_file(
                        filesystem,
                        *("{}/.{}.crc".format(*posixpath.split(path)) for path in pair),
                    )
            yield pa.record_batch(
                {"moved": [move_file(filesystem, *pair) for pair in path_pairs]}
            )

    repartitioned_df = moves_df.repartition(
        moves_df.sparkSession.sparkContext.defaultParallelism, "source"
    )
    return (
        repartitioned_df.mapInArrow(move_batches, "moved boolean")
        .select(F.count_if("moved"))
        .first()[0]
    )
