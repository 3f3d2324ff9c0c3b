"""Rebuild landing files from captured lines so that a delivery can be replayed."""

import posixpath
import uuid
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.sources.lines import CHUNK_DIR_PREFIX
from tierworks.sources.moves import resolve_executor_uri
from tierworks.sources.storage import Storage

# Suffixes that make Spark treat a file as compressed or as a copy in progress.
_RESERVED_SUFFIXES = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
    "_COPYING_",
)


def restore_files(
    lines_df: DataFrame,
    folder: str,
    subfolder: Column | None = None,
    piece_lines: int = 100_000,
) -> None:
    """Write landing lines in order to ``<subfolder>/<chunk>/<file name>`` under ``folder``, which must not exist.

    Files longer than ``piece_lines`` are split into chunks with the same file name, so no task holds more lines than
    that at once. The original line numbers are preserved when the chunks are loaded.
    """
    storage = Storage(lines_df.sparkSession, folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    storage.make_folder(folder)

    chunk_dir = F.concat(
        F.lit(CHUNK_DIR_PREFIX),
        F.expr(f"string((line_no - 1) DIV {piece_lines} * {piece_lines})"),
    )
    path = F.concat_ws(
        "/",
        F.lit(subfolder).cast("string"),
        chunk_dir,
        encode_file_name(F.col("file_name")),
    )
    output_df = lines_df.select(path.alias("path"), "line_no", "raw_line")
    if uri := resolve_executor_uri(storage, folder):
        _write_from_tasks(output_df, uri)
    else:
        _write_and_rename(output_df, storage, folder)


def encode_file_name(file_name: Column) -> Column:
    """URL-encode a file name for any file system, adding a tilde where Spark would skip or decompress the file."""
    encoded = F.replace(F.url_encode(file_name), F.lit("*"), F.lit("%2A"))
    return F.regexp_replace(
        encoded, rf"^(?=[_.]|$)|(?<=\.(?i:{'|'.join(_RESERVED_SUFFIXES)}))$", "~"
    )


def decode_file_name(file_name: Column) -> Column:
    """Decode a file name produced by ``encode_file_name``."""
    return F.url_decode(F.replace(file_name, F.lit("~")))


def _write_from_tasks(df: DataFrame, uri: str) -> None:
    """Write files from executors. Each is written to a temporary path and then renamed, so task retries are safe."""

    def write_file(chunk: pa.Table) -> pa.Table:
        filesystem, root = FileSystem.from_uri(uri)
        parent, name = posixpath.split(f"{root}/{chunk['path'][0]}")
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path) as file:
            for lines in chunk.sort_by("line_no")["raw_line"].chunks:
                file.write(
                    pc.binary_join(
                        pa.ListArray.from_arrays([0, len(lines)], lines), "\n"
                    )[0].as_buffer()
                )
                file.write(b"\n")
        filesystem.move(temp_path, f"{parent}/{name}")
        return chunk.select(["path"]).slice(0, 1)

    df.groupBy("path").applyInArrow(write_file, "path string").write.save(
        format="noop", mode="append"
    )


def _write_and_rename(df: DataFrame, storage: Storage, folder: str) -> None:
    """Write part files and rename each one, since Spark's writer cannot set file names. This is the slower fallback."""
    staging_dir = f"{folder}/_parts"
    sorted_df = df.repartition("path").sortWithinPartitions("path", "line_no")
    sorted_df.drop("line_no").write.partitionBy("path").text(staging_dir)

    def get_target_path(part_path: str) -> str:
        return (
            f"{folder}/{unquote(posixpath.dirname(part_path).rpartition('/path=')[2])}"
        )

    storage.move_all(
        (part.path, get_target_path(part.path))
        for part in storage.data_files(staging_dir)
    )
    # Only the now-empty partition folders created by the write above remain.
    storage.remove(staging_dir)
