"""Lakehouse layout: the storage location and catalog name of each table."""

import hashlib
from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tierworks.layers.gold import GOLD_TABLES, GoldSpec
from tierworks.schemas import QUARANTINE_SCHEMA, SOURCES, Source
from tierworks.sources.catalog import NamedTable, PublishedTable
from tierworks.sources.landing import ExportLandingZone, LandingZone
from tierworks.sources.storage import Bookmark, Storage
from tierworks.sources.table import Table


class Lakehouse:
    """Entry point to the tables under ``root``. All state is persisted, so a new instance resumes where another stopped.

    Tables are registered in the catalog under ``database``, whose default name is derived from the root. Gold tables
    use their own names and the others are prefixed with their layer, e.g. ``silver_devices``. Each instance
    represents one run and tracks the directories it wrote.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualify(root)
        self.database = (
            database or f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._own_folders: dict[str, set[str]] = defaultdict(set)

    def table(
        self, path: str, schema: StructType, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return the table at ``path``, relative to the root. It is empty until its first write."""
        table = Table(self.spark, f"{self.root}/{path}", schema, partition_by)
        table.own_folders = self._own_folders[table.location]
        return table

    def stored_tables(self) -> list[Table]:
        """Return every table in storage with an empty schema, which is sufficient for file maintenance."""
        layers = ("bronze", "silver", "quarantine", "gold", "state")
        paths = (
            f"{layer}/{name}"
            for layer in layers
            for name in self._storage.names(f"{self.root}/{layer}")
        )
        return [self.table(path, StructType()) for path in paths]

    def bronze(self, source: Source) -> NamedTable:
        return self._named("bronze", source, source.bronze_schema)

    def silver(self, source: Source) -> NamedTable:
        return self._named("silver", source, source.silver_schema)

    def quarantine(self, source: Source) -> NamedTable:
        return self._named("quarantine", source, QUARANTINE_SCHEMA)

    def gold(self, spec: GoldSpec) -> PublishedTable:
        return PublishedTable(
            self.database,
            spec.name,
            self.table(f"gold/{spec.name}", spec.schema, spec.partition_by),
        )

    def catalog_entries(self) -> dict[tuple[str, str], PublishedTable]:
        """Return the ten catalog tables, keyed by (layer, table name)."""
        layers = {
            "bronze": self.bronze,
            "silver": self.silver,
            "quarantine": self.quarantine,
        }
        entries = {
            (layer, source.table): get_table(source).entry
            for layer, get_table in layers.items()
            for source in SOURCES
        }
        return entries | {("gold", spec.name): self.gold(spec) for spec in GOLD_TABLES}

    def inbox(self, landing_root: str, source: Source) -> LandingZone:
        """Return the landing zone for JSON Lines files in ``<landing_root>/<source>``.

        Files are archived to ``<landing_root>/history/<source>``.
        """
        return LandingZone(self.spark, *self._inbox_folders(landing_root, source.name))

    def export_inbox(self, landing_root: str, source: Source) -> ExportLandingZone:
        """Return the landing zone for JSON array files in ``<landing_root>/<source>_exports``."""
        return ExportLandingZone(
            self.spark, *self._inbox_folders(landing_root, f"{source.name}_exports")
        )

    def bookmark(self, name: str) -> Bookmark:
        """Return the bookmark that tracks the progress of a batch step."""
        return Bookmark(self.spark, f"{self.root}/progress/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.root}/progress/streams/{name}-{self.bookmark(f'restarts/{name}').position()}"

    def restart_stream(self, name: str) -> None:
        """Switch a table's stream to a new checkpoint location so that it reprocesses all input."""
        restarts = self.bookmark(f"restarts/{name}")
        restarts.advance(restarts.position() + 1)

    def _named(self, layer: str, source: Source, schema: StructType) -> NamedTable:
        location = f"{self.root}/{layer}/{source.table}"
        name = f"{layer}_{source.table}"
        table = NamedTable(self.spark, location, schema, self.database, name)
        table.own_folders = self._own_folders[table.location]
        return table

    def _inbox_folders(self, landing_root: str, name: str) -> tuple[str, str, str]:
        return (
            f"{landing_root}/{name}",
            f"{landing_root}/history/{name}",
            f"{self.root}/progress/landing/{name}",
        )
