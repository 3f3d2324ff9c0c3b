"""Tables registered in the Spark catalog so that analysts can query them by name."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierworks.sources.table import Commit, Table


class PublishedTable:
    """An external catalog table whose location points to the latest of its stored ``versions``.

    Publishing writes the new files and then switches the location in one atomic catalog update. Readers see either
    the old or the new version, and a failed write changes nothing. A version that spans several folders uses a glob
    as its location. Spark expands the glob itself, so readers do not need this library.
    """

    def __init__(self, database: str, table: str, versions: Table):
        self.spark = versions.spark
        self.database = database
        self.name = f"`{database}`.{table}"
        self.versions = versions

    def register(self) -> None:
        """Create the catalog entry if it is missing and point it at the latest version. No stored file is modified."""
        location = _sql_string_literal(self._newest_location())
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")
            return
        database_location = _sql_string_literal(
            posixpath.dirname(posixpath.dirname(self.versions.location))
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {database_location}"
        )
        # Disable partition management so that the table discovers its partitions from storage. Partitions tracked
        # in the catalog would have to be swapped one by one, and repaired whenever the table is re-registered.
        ddl_session = self.spark.newSession()
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        options = ", ".join(
            f"{name} {_sql_string_literal(value)}"
            for name, value in self.versions.read_options.items()
        )
        definition = f"({self.versions.schema.toDDL()}) USING parquet OPTIONS ({options}) LOCATION {location}"
        if self.versions.partition_by:
            definition += f" PARTITIONED BY ({', '.join(self.versions.partition_by)})"
        ddl_session.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def unregister(self) -> None:
        """Drop the catalog entry but keep the files. Managed tables are rejected, since dropping one deletes its data."""
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} is not an external table")
        self.spark.sql(f"DROP TABLE {self.name}")

    def publish(self, df: DataFrame, label: str | None = None) -> Commit:
        """Overwrite the whole table, unless ``label`` has already been published."""
        commit = self.versions.overwrite(df, label)
        self.register()
        return commit

    def insert(self, df: DataFrame) -> Commit:
        """Append ``df`` and publish the new version. Existing files are not modified."""
        commit = self.versions.append(df)
        self.register()
        return commit

    def read(self) -> DataFrame:
        """Read the table from the catalog with columns in schema order, registering it first if needed."""
        if not self.spark.catalog.tableExists(self.name):
            self.register()
        return self.spark.table(self.name).select(*self.versions.schema.names)

    def _newest_location(self) -> str:
        paths = self.versions.paths() or [self.versions.replace([], None).folder]
        return paths[0] if len(paths) == 1 else self.versions.pattern(paths)


class NamedTable(Table):
    """A table whose catalog ``entry`` is updated after every commit."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        database: str,
        name: str,
    ):
        super().__init__(spark, location, schema)
        self.entry = PublishedTable(database, name, self)

    def finish(self, staged: Commit) -> Commit:
        super().finish(staged)
        self.entry.register()
        return staged


def _sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
