"""Backfill or roll back previously committed loads.

A load is identified by its ``bronze_ingestion_time``, which is preserved through compaction. Each table is updated in
a single commit, and an interrupted correction can be completed by rerunning it.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import functions as F

from tierworks.layers.audit import Audit
from tierworks.layers.silver import TimestampRule, to_quarantine, to_silver
from tierworks.plans.ingest import archive, promote_to_silver
from tierworks.plans.lakehouse import Lakehouse
from tierworks.plans.publish import rebuild_gold
from tierworks.plans.upkeep import replace_where
from tierworks.schemas import SOURCES, Source
from tierworks.session import run_concurrently


def backfill(
    lake: Lakehouse,
    source: Source,
    start: datetime,
    end: datetime,
    rule: TimestampRule,
    audit: Audit,
) -> None:
    """Rebuild silver and quarantine from bronze using ``rule``, for the loads ingested in ``[start, end)``.

    Bronze is unchanged, as are imported silver rows that have no bronze source. Every valid row is written, even
    if its original run dropped it as a duplicate. Gold is refreshed by the next run.
    """
    promote_to_silver(lake, source, audit)
    ingestion_time = F.col("bronze_ingestion_time")
    backfill_filter = (
        (ingestion_time >= start) & (ingestion_time < end) & F.isnotnull("file_name")
    )
    validated_df = rule.apply(lake.bronze(source).read().where(backfill_filter))
    replace_where(
        lake.silver(source), backfill_filter, to_silver(validated_df, source, audit)
    )
    replace_where(lake.quarantine(source), backfill_filter, to_quarantine(validated_df))


def rollback_run(
    lake: Lakehouse, landing_root: str, run_time: datetime, audit: Audit
) -> int:
    """Delete the data loaded at ``run_time`` from every layer and return the number of files restored to landing.

    Ingested files still in landing are archived first, so that only the rolled-back files are treated as new.
    """
    run_filter = F.col("bronze_ingestion_time") == run_time

    def rollback_source(source: Source) -> int:
        promote_to_silver(lake, source, audit)
        replace_where(lake.silver(source), run_filter)
        replace_where(lake.quarantine(source), run_filter)
        bronze, restored_count = lake.bronze(source), 0
        labels = [
            label
            for (label,) in bronze.read()
            .where(run_filter)
            .select("load")
            .dropna()
            .distinct()
            .collect()
        ]
        for landing_zone in (
            lake.inbox(landing_root, source),
            lake.export_inbox(landing_root, source),
        ):
            archive(lake, source, landing_zone)
            restored_count += landing_zone.bring_back(labels)
        # Delete from bronze last, because it records which files the run read.
        replace_where(bronze, run_filter)
        return restored_count

    total_restored = sum(
        run_concurrently(
            lake.spark, [partial(rollback_source, source) for source in SOURCES]
        )
    )
    rebuild_gold(lake, audit)
    return total_restored
