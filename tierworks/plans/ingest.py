"""Exactly-once ingestion from landing through bronze into silver and quarantine."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.layers.audit import Audit
from tierworks.layers.bronze import to_bronze
from tierworks.layers.silver import (
    conform_imported_records,
    repair_iso_timestamps,
    to_quarantine,
    to_silver,
    find_new_records,
)
from tierworks.operators.skew import task_count
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import Source
from tierworks.session import run_concurrently
from tierworks.sources.landing import LandingZone
from tierworks.sources.lines import Load
from tierworks.sources.table import APPEND, Commit


def append_bronze(
    lake: Lakehouse, source: Source, load: Load, audit: Audit, add_columns: bool = False
) -> Commit:
    """Append a load to bronze. See ``to_bronze`` for ``add_columns``."""
    return lake.bronze(source).append(
        to_bronze(load, source, audit, add_columns), load.label
    )


def promote_to_silver(
    lake: Lakehouse,
    source: Source,
    audit: Audit,
    only_unseen: bool = False,
    after_append: Callable[[], None] = lambda: None,
) -> list[Commit]:
    """Split each new bronze load into silver and quarantine, and return the silver commits.

    Both writes use the load's label as an idempotency key, so neither is repeated after a failure before the bookmark
    advances. With ``only_unseen``, records are deduplicated against silver, which makes redelivery safe.
    """
    bookmark = lake.bookmark(f"silver/{source.table}")
    last_processed = bookmark.position()
    silver_commits = []
    for commit in lake.bronze(source).commits():
        if commit.kind == APPEND and commit.number > last_processed:
            silver_commits.append(
                _promote_load(lake, source, commit, audit, only_unseen)
            )
            after_append()
            bookmark.advance(commit.number)
    return silver_commits


def ingest(
    lake: Lakehouse, source: Source, load: Load, audit: Audit, only_unseen: bool = False
) -> DataFrame:
    """Ingest one load and return its silver rows, whether written by this attempt or an earlier one."""
    label = append_bronze(lake, source, load, audit).label
    promote_to_silver(lake, source, audit, only_unseen)
    silver = lake.silver(source)
    return silver.read_commits([silver.find(label)])


def archive(lake: Lakehouse, source: Source, landing_zone: LandingZone) -> int:
    """Move files already ingested into bronze to the history directory and return the number moved."""
    return landing_zone.archive(
        {commit.label for commit in lake.bronze(source).commits()}
    )


def import_history(
    lake: Lakehouse,
    source: Source,
    records: DataFrame,
    label: str,
    by_load: bool = False,
) -> Commit:
    """Append silver records from another system, preserving their ingestion times. Missing columns are set to null.

    With ``by_load``, each silver load is written to separate files, as if appended by its own nightly run.
    """
    silver = lake.silver(source)
    conformed_df = conform_imported_records(records, source)
    if not by_load:
        return silver.append(conformed_df, label)
    # Write loads in parallel, spreading a large load across as many tasks as it has input partitions.
    keyed_df = conformed_df.withColumns(
        {
            "load": F.unix_micros("silver_ingestion_time"),
            "_split": F.spark_partition_id(),
        }
    )
    return silver.append(
        keyed_df.repartition(task_count(lake.spark), "load", "_split").drop("_split"),
        label,
        ["load"],
    )


def replay_quarantine(lake: Lakehouse, source: Source, audit: Audit) -> DataFrame:
    """Move lines with ISO-formatted timestamps from quarantine to silver, and return the recovered silver rows.

    Each quarantined load is processed once. Silver is written first and both writes share a label, so the next
    replay recovers from a failure between them.
    """
    silver = lake.silver(source)
    quarantine = lake.quarantine(source)
    active_paths = quarantine.paths()
    silver_commits = []
    for commit in quarantine.commits():
        paths = [
            path for path in active_paths if f"{path}/".startswith(f"{commit.folder}/")
        ]
        if paths and not commit.label.startswith("replay-"):
            repaired_df, invalid_df = repair_iso_timestamps(
                quarantine.read_paths(paths), source, audit
            )
            silver_commits.append(silver.append(repaired_df, f"replay-{commit.label}"))
            quarantine.replace(paths, invalid_df, f"replay-{commit.label}")
    return silver.read_commits(silver_commits)


def _promote_load(
    lake: Lakehouse, source: Source, load: Commit, audit: Audit, only_unseen: bool
) -> Commit:
    silver = lake.silver(source)
    bronze_df = lake.bronze(source).read_commits([load])
    valid_df = to_silver(bronze_df, source, audit)
    if only_unseen:
        valid_df = find_new_records(valid_df, silver.read(), source)
    writes = [
        partial(silver.append, valid_df, load.label),
        partial(lake.quarantine(source).append, to_quarantine(bronze_df), load.label),
    ]
    return run_concurrently(lake.spark, writes)[0]
