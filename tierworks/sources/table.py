"""Versioned Parquet tables with atomic commits, each stored in its own folder.

A write goes to ``commit-<number>-<kind>-<label>`` and is committed once the hidden marker of the same name is gone.
Data files are written once, in place, and only the marker is renamed, so an object store copies no data.
Failed writes leave the table unchanged, readers get snapshot isolation, and earlier versions stay readable.
Each label is committed at most once, which makes retries idempotent.

A table supports one writer at a time and any number of readers.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierworks.session import tuned
from tierworks.sources.storage import Storage

# A compaction replaces files without changing any rows.
APPEND = "append"
OVERWRITE = "overwrite"
REPLACE = "replace"
COMPACT = "compact"

_COMMIT_FOLDER_PATTERN = re.compile(
    r"\.?commit-(?P<number>\d+)-(?P<kind>[a-z]+)-(?P<label>[\w-]+)", re.ASCII
)
_REPLACED_PATHS_FILE = "_replaces.json"
# Even a small write can span many partitions, so limit AQE coalescing to keep one task from opening every file.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
# An append adds a single load, but other commits rewrite much of the table, which justifies stronger compression.
_REWRITE_CODEC = "zstd"
# Each row group is read by a single task, and at the default size it would hold millions of well-compressed rows.
_ROW_GROUP_BYTES = 32 << 20


@dataclass(frozen=True)
class Commit:
    """A single write. Once committed, its number is the table version it created."""

    number: int
    kind: str
    label: str
    folder: str

    @property
    def is_hidden(self) -> bool:
        return posixpath.basename(self.folder).startswith(".")


class Table:
    """A versioned table at ``location``. Writes must include every column in ``schema``; extra columns are allowed."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.storage = Storage(spark, location)
        self.location = self.storage.qualify(location)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.own_folders: set[str] = set()
        # Partitions are nested under multiple commit folders, which Spark would otherwise treat as separate tables.
        partition_options = {
            "basePath": self.location,
            "ignoreInvalidPartitionPaths": "true",
        }
        self.read_options = (
            partition_options if partition_by else {"recursiveFileLookup": "true"}
        )

    def append(
        self, df: DataFrame, label: str | None = None, files_by: Sequence[str] = ()
    ) -> Commit:
        """Append ``df`` unless ``label`` is already committed. ``files_by`` columns only affect the file layout."""
        return self.finish(self.stage(APPEND, df, label, files_by=files_by))

    def overwrite(self, df: DataFrame, label: str | None = None) -> Commit:
        """Overwrite the table with ``df`` unless ``label`` is already committed. ``df`` may read from this table."""
        return self.finish(self.stage(OVERWRITE, df, label))

    def replace(
        self, paths: Sequence[str], df: DataFrame | None, label: str | None = None
    ) -> Commit:
        """Replace only the given files or folders with ``df``, or drop them from the table if ``df`` is None."""
        return self.finish(self.stage(REPLACE, df, label, replaced=paths))

    def stage(
        self,
        kind: str,
        df: DataFrame | None,
        label: str | None = None,
        replaced: Sequence[str] = (),
        files_by: Sequence[str] = (),
    ) -> Commit:
        """Write a commit's files, which stay invisible to readers until ``finish`` is called."""
        if label and (existing_commit := self.find(label)):
            return existing_commit
        if df is not None:
            self._check_columns(df)
        number = 1 + max((attempt.number for attempt in self.attempts()), default=0)
        label = label or uuid.uuid4().hex[:12]
        name = f"commit-{number:08d}-{kind}-{label}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )

        folder = f"{self.location}/{name}"
        rel_paths = [path.removeprefix(f"{self.location}/") for path in replaced]
        self.storage.write_text(f"{self.location}/.{name}", json.dumps(rel_paths))
        if df is None:
            self.storage.make_folder(folder)
        else:
            default_codec = None if kind == APPEND else _REWRITE_CODEC
            codec = df.sparkSession.conf.get(
                "spark.sql.parquet.compression.codec", default_codec
            )
            writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            with tuned(
                df.sparkSession, _PARALLEL_WRITE_CONF if self.partition_by else {}
            ):
                writer.parquet(
                    folder,
                    partitionBy=[*self.partition_by, *files_by],
                    compression=codec,
                )
        self.own_folders.add(folder)
        return Commit(number, kind, label, folder)

    def finish(self, staged: Commit) -> Commit:
        marker_path = f"{self.location}/.{posixpath.basename(staged.folder)}"
        if self.storage.exists(marker_path):
            self.storage.move(marker_path, f"{staged.folder}/{_REPLACED_PATHS_FILE}")
        return staged

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of commit number ``version``."""
        return self.read_paths(self.paths(version))

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self.read_paths([commit.folder for commit in commits])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or folders of the table."""
        if not paths:
            return self._no_rows()
        df = (
            self.spark.read.options(**self.read_options)
            .schema(self.schema)
            .parquet(*paths)
        )
        return df.select(*self.schema.names) if self.partition_by else df

    def read_all_columns(self) -> DataFrame:
        """Read the table with schemas merged across commits. Extra columns are null where a commit lacks them."""
        paths = self.paths()
        sample_files = [
            file.path
            for path in paths
            for file in islice(self.storage.data_files(path), 1)
        ]
        merged_schema = (
            self.spark.read.parquet(*sample_files, mergeSchema=True).schema
            if sample_files
            else []
        )
        schema = StructType(
            [
                *self.schema,
                *(
                    field
                    for field in merged_schema
                    if field.name not in self.schema.names
                ),
            ]
        )
        return Table(self.spark, self.location, schema, self.partition_by).read_paths(
            paths
        )

    def stream_paths(
        self, paths: Sequence[str], max_batch_bytes: int = 1 << 40
    ) -> DataFrame:
        """Read the given files or folders as a stream. Files already recorded in the checkpoint are skipped."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(
            self.pattern(paths or ["nothing"]), recursiveFileLookup=True
        )

    def pattern(self, paths: Sequence[str]) -> str:
        """Build a single glob pattern matching the given files or folders of the table."""
        return f"{self.location}/{{{','.join(path.removeprefix(f'{self.location}/') for path in paths)}}}"

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        attempts = self.attempts()
        uncommitted_numbers = {
            attempt.number for attempt in attempts if attempt.is_hidden
        }
        return [
            attempt for attempt in attempts if attempt.number not in uncommitted_numbers
        ]

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up a version, starting from its most recent overwrite."""
        commits = [
            commit
            for commit in self.commits()
            if version is None or commit.number <= version
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == OVERWRITE),
            default=0,
        )
        return commits[start:]

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with the given label, if any."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def paths(self, version: int | None = None) -> list[str]:
        """Return the minimal list of folders and files containing exactly the rows of a version."""
        live_commits = self.live_commits(version)
        replaced = set(self._replaced_by(live_commits))
        partially_replaced = {
            path[:i] for path in replaced for i, char in enumerate(path) if char == "/"
        }

        def iter_live_paths(path: str) -> Iterator[str]:
            if path in replaced:
                return
            if path not in partially_replaced:
                yield path
                return
            for name in self.storage.names(path):
                if not name.startswith(("_", ".")):
                    yield from iter_live_paths(f"{path}/{name}")

        return [
            path for commit in live_commits for path in iter_live_paths(commit.folder)
        ]

    def obsolete_paths(self, oldest_version: int) -> list[str]:
        """Return the paths not referenced by ``oldest_version`` or any later version.

        These hold overwritten or replaced data, and orphan files from writes that failed before that version.
        The storage owner should delete them in the order returned.
        """
        live = self.live_commits(oldest_version)
        live_numbers = {commit.number for commit in live}
        earlier_attempts = (
            attempt
            for attempt in self.attempts()
            if live and attempt.number < live[-1].number
        )
        unreferenced_paths = [
            attempt.folder
            for attempt in earlier_attempts
            if attempt.number not in live_numbers
        ]
        return unreferenced_paths + list(
            filter(self.storage.exists, self._replaced_by(live))
        )

    def version_at(self, as_of: datetime) -> int:
        """Return the latest version at ``as_of`` based on file modification times, or 0 before the first commit."""
        candidates = (
            commit
            for commit in reversed(self.commits())
            if self.storage.modified(commit.folder) <= as_of
        )
        return next((commit.number for commit in candidates), 0)

    def discard_obsolete(self) -> list[str]:
        """Delete data in ``own_folders`` that the latest version does not reference. Earlier versions are lost.

        Data written by previous runs is never deleted. Those paths are returned for the storage owner to clean up.
        """
        skipped_paths = []
        for path in self.obsolete_paths(
            max((commit.number for commit in self.commits()), default=0)
        ):
            if path in self.own_folders:
                # Keep the folder itself to preserve the commit's label and its list of replaced paths.
                for name in set(self.storage.names(path)) - {_REPLACED_PATHS_FILE}:
                    self.storage.remove(f"{path}/{name}")
            elif any(path.startswith(f"{folder}/") for folder in self.own_folders):
                self.storage.remove(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def attempts(self) -> list[Commit]:
        """Return all write attempts, committed or not, oldest first. A hidden marker sorts after its folder."""
        matches = filter(
            None,
            map(_COMMIT_FOLDER_PATTERN.fullmatch, self.storage.names(self.location)),
        )
        attempts = (
            Commit(
                int(m["number"]), m["kind"], m["label"], f"{self.location}/{m.string}"
            )
            for m in matches
        )
        return sorted(attempts, key=lambda attempt: (attempt.number, attempt.is_hidden))

    def _replaced_by(self, commits: Sequence[Commit]) -> Iterator[str]:
        for commit in commits:
            if commit.kind in (REPLACE, COMPACT):
                rel_paths = json.loads(
                    self.storage.read_text(f"{commit.folder}/{_REPLACED_PATHS_FILE}")
                )
                yield from (f"{self.location}/{path}" for path in rel_paths)

    def _check_columns(self, df: DataFrame) -> None:
        actual_fields = {field.simpleString() for field in df.schema}
        if missing := [
            field.simpleString()
            for field in self.schema
            if field.simpleString() not in actual_fields
        ]:
            raise ValueError(
                f"rows for {self.location} lack the columns {', '.join(missing)}"
            )

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
