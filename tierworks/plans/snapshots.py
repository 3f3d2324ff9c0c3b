"""Daily snapshots of the partnerships table and their retention."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierworks.functions.dates import utc_date
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import BIGINT, DATE, TEXT, columns
from tierworks.session import materialize

_SNAPSHOT_SCHEMA = columns(date=DATE, payment_method=TEXT, purchases_per_user_id=BIGINT)


def partnerships_by_load_date(subscriptions: DataFrame) -> DataFrame:
    """Compute the partnerships table as of the end of each silver load date, in a single scan of silver."""
    load_date = utc_date("silver_ingestion_time").alias("loaded")
    daily_counts = materialize(
        subscriptions.groupBy(load_date, "payment_method").count()
    )
    load_dates = daily_counts.agg(F.collect_set("loaded")).scalar()
    window = Window.partitionBy("payment_method").orderBy("loaded")
    running_totals = daily_counts.withColumns(
        {
            "purchases_per_user_id": F.sum("count").over(window),
            "changed": F.lead("loaded").over(window),
        }
    )
    # Forward-fill each payment method's running total across load dates until its next purchases.
    effective_dates = F.filter(
        "load_dates",
        lambda day: (day >= F.col("loaded"))
        & F.coalesce(day < F.col("changed"), F.lit(True)),
    )
    return (
        running_totals.withColumn("load_dates", load_dates)
        .withColumn("date", F.explode(effective_dates))
        .select(*_SNAPSHOT_SCHEMA.names)
    )


class PartnershipSnapshots:
    """Daily snapshots of the partnerships table, partitioned by ``date``."""

    def __init__(self, lake: Lakehouse):
        self.table = lake.table(
            "gold/partnerships_snapshots", _SNAPSHOT_SCHEMA, ("date",)
        )

    def write(self, snapshots: DataFrame) -> None:
        """Overwrite only the date partitions present in ``snapshots``."""
        dates = {day for (day,) in snapshots.select("date").distinct().collect()}
        replaced_paths = [path for day, path in self._partitions() if day in dates]
        num_partitions = self.table.spark.sparkContext.defaultParallelism
        self.table.replace(
            replaced_paths,
            snapshots.select(*_SNAPSHOT_SCHEMA.names).repartition(
                num_partitions, "date"
            ),
        )

    def expire(self, retention_days: int = 30) -> list[str]:
        """Drop all snapshots except the latest date and the ``retention_days - 1`` calendar dates before it.

        Files of expired and overwritten snapshots are deleted only if this run wrote them. Files from earlier runs
        are removed from the table but not from storage, and their paths are returned for the storage owner to delete.
        """
        if retention_days < 1:
            raise ValueError("keep_days must be at least 1")
        partitions = list(self._partitions())
        latest_date = max((day for day, _ in partitions), default=None)
        if expired_paths := [
            path
            for day, path in partitions
            if (latest_date - day).days >= retention_days
        ]:
            self.table.replace(expired_paths, None)
        return self.table.discard_obsolete()

    def read(self) -> DataFrame:
        return self.table.read()

    def _partitions(self) -> Iterator[tuple[date, str]]:
        for path in self.table.paths():
            is_partition = path.rpartition("/")[2].startswith("date=")
            for partition_path in (
                [path] if is_partition else self.table.storage.glob(f"{path}/date=*")
            ):
                yield date.fromisoformat(
                    partition_path.rpartition("=")[2]
                ), partition_path
