"""Keyed tables maintained by upserts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierworks.sources.table import Commit, Table


@dataclass(frozen=True)
class KeyedTable:
    """A table of current state per key. ``combine`` reduces any union of existing and new rows to one row per key.

    A batch's keys are spread across all files, so each upsert rewrites the full table as a new version. Every stored
    version holds exactly one row per key.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def upsert(self, changes: DataFrame, label: str | None = None) -> Commit:
        """Update existing keys and insert new ones, unless the batch ``label`` has already been applied."""
        return self.table.overwrite(
            self.combine(self.table.read().unionByName(changes)), label
        )

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)
