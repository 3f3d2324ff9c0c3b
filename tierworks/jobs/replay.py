"""Utilities for replaying a dataset into a new lakehouse in its original arrival order."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.layers.audit import Audit
from tierworks.operators.frames import union_tagged
from tierworks.operators.joins import lookup_join
from tierworks.plans.ingest import import_history
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import SOURCES, Source
from tierworks.session import run_concurrently, new_scratch_path
from tierworks.sources.dataset import read_lines, read_records
from tierworks.sources.deliveries import restore_files
from tierworks.sources.storage import Storage

# A fixed run time and fixed cutoffs between old and new landing/silver data keep the jobs reproducible.
DEFAULT_AUDIT = Audit(datetime(2024, 3, 5, 6, tzinfo=timezone.utc))
LANDING_CUTOFF = datetime(2024, 3, 4, tzinfo=timezone.utc)
SILVER_CUTOFF = datetime(2024, 2, 23, tzinfo=timezone.utc)


def create_empty_lakehouse(spark: SparkSession) -> Lakehouse:
    """An empty lakehouse below ``spark.checkpoint.dir``."""
    return Lakehouse(spark, new_scratch_path(spark, "lakehouse"))


def create_lakehouse_with_history(
    spark: SparkSession, data_dir: str, sources: Sequence[Source]
) -> Lakehouse:
    """Create a lakehouse and seed its silver layer with the dataset's records."""
    lake = create_empty_lakehouse(spark)

    def seed_silver(source: Source) -> None:
        import_history(lake, source, read_records(spark, data_dir, source), "history")

    run_concurrently(spark, [partial(seed_silver, source) for source in sources])
    return lake


def batch_number(timestamp_col: str, cutoffs: Sequence[datetime]) -> Column:
    """Return the zero-based batch index: the number of cutoffs at or before ``timestamp_col``."""
    return sum(
        ((F.col(timestamp_col) >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )


def split_into_batches(
    df: DataFrame, timestamp_col: str, *cutoffs: datetime
) -> list[DataFrame]:
    """Split ``df`` into batches at ascending cutoffs. Rows exactly at a cutoff go into the later batch."""
    boundary_conditions = [
        F.lit(True),
        *(F.col(timestamp_col) >= cutoff for cutoff in cutoffs),
        F.lit(False),
    ]
    return [df.where(start & ~end) for start, end in pairwise(boundary_conditions)]


def align_to_file_arrival(lines: DataFrame) -> DataFrame:
    """Set each landing line's ``arrived_at`` to the latest arrival time in its file."""
    file_arrival_times = lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at")
    )
    return lookup_join(lines.drop("arrived_at"), file_arrival_times, "file_name")


def union_source_reports(
    spark: SparkSession, build_report: Callable[[Source], DataFrame]
) -> DataFrame:
    """Build both sources' reports concurrently and union them with a leading ``source`` column."""
    reports = run_concurrently(
        spark, [partial(build_report, source) for source in SOURCES]
    )
    return union_tagged(
        "source", {source.name: df for source, df in zip(SOURCES, reports, strict=True)}
    )


class LandingReplay:
    """Replay the dataset's files into a landing zone at ``root``, in batches split at ``cutoffs``.

    With ``whole_files``, a file whose line arrival times span a cutoff is delivered entirely in the later batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        sources: Sequence[Source],
        cutoffs: Sequence[datetime] = (),
        whole_files: bool = False,
    ):
        self.root = new_scratch_path(spark, "landing")

        def stage_batches(source: Source) -> StagedBatches:
            batches = StagedBatches(spark, f"{self.root}/{source.name}")
            lines = read_lines(spark, data_dir, source)
            batches.hold_files(
                align_to_file_arrival(lines) if whole_files else lines,
                batch_number("arrived_at", cutoffs),
            )
            return batches

        self._deliveries = run_concurrently(
            spark, [partial(stage_batches, source) for source in sources]
        )

    def deliver_next(self) -> None:
        """Move each source's next batch into its landing directory. Nothing is moved after the last batch."""
        for batches in self._deliveries:
            batches.release_next()


class StagedBatches:
    """Stage input in a single pass, then release it into ``target_dir`` one numbered batch at a time."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self._folder = target_dir
        self._held = new_scratch_path(spark, "held")
        self._storage = Storage(spark, target_dir)
        self._storage.make_folder(target_dir)
        self._released = 0

    def hold_files(self, lines: DataFrame, batch_id: Column) -> None:
        """Reconstruct landing files from their lines and stage them by batch."""
        restore_files(
            lines, self._held, F.concat(F.lit("batch="), batch_id.cast("string"))
        )

    def hold_stream(
        self, df: DataFrame, batch_id: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Stage the selected columns as Parquet and return a streaming DataFrame of released batches."""
        df.select(*columns, batch_id.alias("batch")).write.parquet(
            self._held, partitionBy="batch"
        )
        reader = df.sparkSession.readStream.schema(df.select(*columns).schema)
        return reader.parquet(self._folder, recursiveFileLookup=True)

    def release_next(self) -> None:
        """Move the next batch into the target directory. An empty batch only advances the batch counter."""
        batch_dir = f"batch={self._released}"
        if self._storage.exists(f"{self._held}/{batch_dir}"):
            self._storage.move(
                f"{self._held}/{batch_dir}", f"{self._folder}/{batch_dir}"
            )
        self._released += 1
