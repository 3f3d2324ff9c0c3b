"""Landing zones: each ``*.json`` file is ingested once and archived to history after its rows are committed."""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierworks.functions.json_text import is_blank
from tierworks.operators.skew import fits_broadcast
from tierworks.schemas import TEXT, columns
from tierworks.session import materialize, tuned
from tierworks.sources import lines
from tierworks.sources.batches import drain
from tierworks.sources.lines import Load
from tierworks.sources.moves import move_files
from tierworks.sources.storage import Bookmark, Storage
from tierworks.sources.table import Table

_MANIFEST_SCHEMA = columns(lines.SPLITS_SCHEMA, load=TEXT)
# A manifest entry holds a path (limited to 1,024 bytes on object stores), a file name and a few numbers.
_MANIFEST_ENTRY_BYTES = 1500
# Opening a file is cheap compared with parsing JSON. Spark's default of 4 MB would pack only 32 small files into
# each task, and each task would then write a small file to bronze.
_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "128k"}


class LandingZone:
    """A landing ``folder`` of JSON Lines files, optionally in subfolders.

    Files must appear atomically, for example by being renamed to ``*.json`` after upload, and must not change. The
    ``state_folder`` holds ingestion progress and a manifest with one entry for each file split that a load has read.
    """

    _READ_OPTIONS = {"lineSep": "\n"}

    def __init__(
        self, spark: SparkSession, folder: str, history_folder: str, state_folder: str
    ):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self.folder = self._storage.qualify(folder)
        self.history = history_folder
        self._checkpoints = f"{state_folder}/checkpoints"
        self._receipts = Table(spark, f"{state_folder}/receipts", _MANIFEST_SCHEMA)
        self._archived = Bookmark(spark, f"{state_folder}/archived")

    def drain(
        self, handler: Callable[[Load], object], files_per_load: int | None = None
    ) -> None:
        """Pass new files to ``handler`` in one load or ``files_per_load`` at a time. No-op if the folder is missing."""
        if not self._storage.exists(self.folder):
            return
        reader = self._spark.readStream.options(
            pathGlobFilter="*.json",
            recursiveFileLookup="true",
            # By default, Spark ignores files more than a week older than the latest, which would skip restored files.
            maxFileAge="36500d",
            **self._READ_OPTIONS,
        )
        if files_per_load:
            reader = reader.option("maxFilesPerTrigger", files_per_load)
        # Only unprocessed files remain after archiving, so start a new checkpoint each time. This limits the list
        # of seen files to one increment and allows file names to be reused.
        checkpoint = f"{self._checkpoints}/{self._archived.position()}"
        stream_df = lines.with_file_metadata(reader.load(self.folder, "text"))
        with tuned(self._spark, _OPEN_COST_CONF):
            drain(
                stream_df,
                checkpoint,
                lambda df, label: handler(
                    self._load(lines.with_monotonic_id(df), label)
                ),
            )

    def archive(self, committed_labels: Collection[str]) -> int:
        """Move the files of the given loads to ``history/<label>/`` and return the number moved.

        Zero-byte files, which produce no rows in any load, are also archived.
        """
        last_archived = self._archived.position()
        pending_commits = [
            commit
            for commit in self._receipts.commits()
            if commit.number > last_archived
        ]
        if not pending_commits:
            return 0
        files_df = self._files_of(
            self._receipts.read_commits(pending_commits), committed_labels
        )
        moved_count = move_files(
            files_df.selectExpr("in_landing AS source", "in_history AS target"),
            self.folder,
            self.history,
        )
        moved_count += self._archive_empty_files()
        self._archived.advance(pending_commits[-1].number)
        return moved_count

    def bring_back(self, load_labels: Collection[str]) -> int:
        """Restore the given loads' archived files to ``<folder>/<label>/`` for reingestion and return the number moved."""
        if not load_labels or not self._storage.exists(self.history):
            return 0
        files_df = self._files_of(self._receipts.read(), load_labels)
        return move_files(
            files_df.selectExpr("in_history AS source", "in_history AS target"),
            self.history,
            self.folder,
        )

    def _files_of(
        self, manifest_df: DataFrame, load_labels: Collection[str]
    ) -> DataFrame:
        """Return the ``in_landing`` and ``in_history`` paths of the given loads' files, relative to those folders."""
        depth = len(list(filter(None, self.folder.split("/"))))
        relative_path = F.regexp_replace(
            lines.url_to_path("file_path"), rf"\A(?:[^/]+/+){{{depth}}}", ""
        )
        path_cols = relative_path.alias("in_landing"), F.concat_ws(
            "/", "load", relative_path
        ).alias("in_history")
        return (
            manifest_df.where(F.col("load").isin(list(load_labels)))
            .select(*path_cols)
            .distinct()
        )

    def _archive_empty_files(self) -> int:
        """Archive zero-byte JSON files. Only the few files remaining after the main archive step are listed."""
        remaining_files = self._storage.data_files(self.folder)
        empty_paths = [
            file.path
            for file in remaining_files
            if not file.size and file.path.endswith(".json")
        ]
        target_folder = f"{self.history}/empty-{uuid.uuid4().hex[:12]}"
        return self._storage.move_all(
            (path, target_folder + path.removeprefix(self.folder))
            for path in empty_paths
        )

    def _load(self, batch_df: DataFrame, label: str) -> Load:
        """Build a load of numbered lines. A micro-batch has stable splits, so it needs no materializing between passes."""
        manifest_df, metrics = self._write_receipts(batch_df, label)
        if fits_broadcast(metrics["splits"], _MANIFEST_ENTRY_BYTES):
            manifest_df = F.broadcast(manifest_df)
        non_blank_df = batch_df.where(~is_blank(F.col("raw_line")))
        return Load(
            lines.number_lines(non_blank_df, manifest_df),
            metrics["filled_lines"] or 0,
            label,
        )

    def _write_receipts(
        self, batch_df: DataFrame, label: str
    ) -> tuple[DataFrame, dict[str, int]]:
        observation = Observation()
        split_stats = lines.compute_split_stats(batch_df).withColumn(
            "load", F.lit(label)
        )
        observed_df = split_stats.observe(
            observation,
            F.count("*").alias("splits"),
            F.sum("filled_lines").alias("filled_lines"),
        )
        return (
            self._receipts.read_commits([self._receipts.append(observed_df)]),
            observation.get,
        )


class ExportLandingZone(LandingZone):
    """A landing folder of files that each hold one JSON array. Files are not splittable, so each is read by one task."""

    _READ_OPTIONS = {"wholetext": "true"}

    def _load(self, batch_df: DataFrame, label: str) -> Load:
        # Exports are many small files, so materializing their text is cheaper than reopening them for each pass below.
        batch_df = materialize(batch_df)
        self._write_receipts(batch_df, label)
        documents_df = batch_df.withColumns(
            {
                "file_name": lines.url_to_file_name("file_path"),
                "raw_text": F.col("raw_line"),
            }
        )
        return Load.of(lines.split_documents(documents_df), label)
