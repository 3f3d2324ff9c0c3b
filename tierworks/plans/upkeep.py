"""Table maintenance. Each rewrite atomically replaces whole commit folders, so an interruption loses no data."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.operators.joins import lookup_join
from tierworks.operators.skew import HASH_ENTRY_BYTES, fits_broadcast
from tierworks.plans.lakehouse import Lakehouse
from tierworks.session import materialize
from tierworks.sources.table import COMPACT, Commit, Table

TARGET_FILE_BYTES = 128 << 20

# A commit whose average file size reaches this fraction of the target is not worth compacting.
_MIN_FILL_RATIO = 0.75


def compact(silver: Table, target_bytes: int = TARGET_FILE_BYTES) -> Commit | None:
    """Compact small files to about ``target_bytes`` each. Return None if that would not reduce the file count.

    Rows are unchanged. Spark lists the files and its scan bin-packs them by size, so there is no shuffle.
    """
    if not (active_paths := silver.paths()):
        return None
    files_df = silver.spark.read.load(
        active_paths, "binaryFile", recursiveFileLookup=True
    )
    commit_stats = files_df.groupBy(_extract_commit_folder("path")).agg(
        F.sum("length").alias("bytes"), F.count("*").alias("files")
    )
    candidates = commit_stats.where(
        F.col("bytes") / F.col("files") < _MIN_FILL_RATIO * target_bytes
    ).collect()
    target_file_count = max(
        1, math.ceil(sum(row.bytes for row in candidates) / target_bytes)
    )
    if target_file_count >= sum(row.files for row in candidates):
        return None
    paths = _paths_in_commit_folders(silver, {row.folder for row in candidates})
    return silver.finish(
        silver.stage(
            COMPACT,
            silver.read_paths(paths).coalesce(target_file_count),
            replaced=paths,
        )
    )


def remove_replayed_loads(silver: Table) -> Commit | None:
    """Deduplicate replayed bronze loads, keeping the first append of each. Return None if there are no replays.

    Loads are identified by ingestion time rather than content, so duplicates sent by the source are preserved.
    """
    if not silver.commits():
        return None
    by_load = silver.read().groupBy("bronze_ingestion_time")
    append_times = by_load.agg(
        F.min("silver_ingestion_time").alias("_first"),
        F.max("silver_ingestion_time").alias("_last"),
    )
    replayed_loads = materialize(append_times.where("_last > _first").drop("_last"))
    can_broadcast = fits_broadcast(replayed_loads.count(), HASH_ENTRY_BYTES)
    is_replay = F.expr("coalesce(silver_ingestion_time > _first, false)")

    def with_first_append_time(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(replayed_loads), "bronze_ingestion_time", "left")
        return lookup_join(df, replayed_loads, "bronze_ingestion_time", "left")

    paths = find_paths_containing(
        silver, with_first_append_time(with_file_path(silver.read())).where(is_replay)
    )
    if not paths:
        return None
    affected_df = silver.read_paths(paths)
    return silver.replace(
        paths,
        with_first_append_time(affected_df)
        .where(~is_replay)
        .select(*affected_df.columns),
    )


def replace_where(
    table: Table, condition: Column, replacement_df: DataFrame | None = None
) -> Commit | None:
    """Delete rows matching ``condition`` and insert ``replacement_df`` if given. Only affected commits are rewritten."""
    paths = (
        find_paths_containing(table, with_file_path(table.read()).where(condition))
        if table.commits()
        else []
    )
    if not paths and replacement_df is None:
        return None
    retained_df = table.read_paths(paths).where(~condition.eqNullSafe(True))
    return table.replace(
        paths,
        (
            retained_df
            if replacement_df is None
            else retained_df.unionByName(replacement_df)
        ),
    )


def with_file_path(df: DataFrame) -> DataFrame:
    return df.select("*", "_metadata.file_path")


def find_paths_containing(table: Table, df: DataFrame) -> list[str]:
    """Return the table paths of the commits containing these rows, using ``file_path``. Collects one row per commit."""
    return _paths_in_commit_folders(
        table,
        {
            row.folder
            for row in df.select(_extract_commit_folder("file_path"))
            .distinct()
            .collect()
        },
    )


def obsolete_paths(lake: Lakehouse, retain_since: datetime) -> list[str]:
    """Return the paths not referenced by any table version since ``retain_since``. Deletion is left to the caller."""
    return [
        path
        for table in lake.stored_tables()
        for path in table.obsolete_paths(table.version_at(retain_since))
    ]


def _extract_commit_folder(path_col: str) -> Column:
    return F.regexp_extract(path_col, r".*/(commit-[^/]+)/", 1).alias("folder")


def _paths_in_commit_folders(table: Table, folders: set[str]) -> list[str]:
    return [
        path
        for path in table.paths()
        if path.removeprefix(f"{table.location}/").partition("/")[0] in folders
    ]
