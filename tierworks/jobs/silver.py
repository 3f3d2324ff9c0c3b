"""Jobs that repair, compact and merge into silver tables, and maintain the state tables derived from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.jobs.replay import (
    LANDING_CUTOFF,
    DEFAULT_AUDIT,
    SILVER_CUTOFF,
    create_empty_lakehouse,
    split_into_batches,
    create_lakehouse_with_history,
)
from tierworks.layers.audit import Audit
from tierworks.plans import dimensions, upkeep
from tierworks.plans.ingest import import_history, ingest
from tierworks.schemas import DEVICE, INGESTION_TIMES_SCHEMA, SUBSCRIPTION
from tierworks.sources.dataset import (
    read_device_and_subscription_records,
    read_lines,
    read_records,
)
from tierworks.sources.lines import Load


def silver_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove bronze loads that reruns appended to silver devices again, preserving duplicates from the source."""
    silver = create_lakehouse_with_history(spark, data_dir, [DEVICE]).silver(DEVICE)
    upkeep.remove_replayed_loads(silver)
    return silver.read().select(*DEVICE.fields, *INGESTION_TIMES_SCHEMA.names)


def silver_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = upkeep.TARGET_FILE_BYTES
) -> DataFrame:
    """Return silver subscriptions after compacting the small files written by nightly loads."""
    lake = create_empty_lakehouse(spark)
    import_history(
        lake,
        SUBSCRIPTION,
        read_records(spark, data_dir, SUBSCRIPTION),
        "history",
        by_load=True,
    )
    upkeep.compact(lake.silver(SUBSCRIPTION), target_bytes)
    return (
        lake.silver(SUBSCRIPTION)
        .read()
        .select(*SUBSCRIPTION.fields, *INGESTION_TIMES_SCHEMA.names)
    )


def silver_devices_merge(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Return silver devices after an insert-only merge of landing records, flagging new rows as ``inserted``."""
    lake = create_lakehouse_with_history(spark, data_dir, [DEVICE])
    ingest(
        lake,
        DEVICE,
        Load.of(read_lines(spark, data_dir, DEVICE)),
        audit,
        only_unseen=True,
    )
    is_from_landing = F.col("file_name").isNotNull()
    return (
        lake.silver(DEVICE)
        .read()
        .select(*DEVICE.fields, is_from_landing.alias("inserted"))
    )


def subscriptions_current_upsert(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = LANDING_CUTOFF,
) -> DataFrame:
    """Build the latest state of each subscription from silver, then upsert two landing batches."""
    lake = create_empty_lakehouse(spark)
    dimensions.upsert_current(
        lake, SUBSCRIPTION, read_records(spark, data_dir, SUBSCRIPTION), "history"
    )
    for batch_no, lines in enumerate(
        split_into_batches(
            read_lines(spark, data_dir, SUBSCRIPTION), "arrived_at", cutoff
        )
    ):
        load = Load.of(lines, f"batch-{batch_no}")
        dimensions.upsert_current(
            lake, SUBSCRIPTION, ingest(lake, SUBSCRIPTION, load, audit), load.label
        )
    return (
        dimensions.current_table(lake, SUBSCRIPTION).read().select(*SUBSCRIPTION.fields)
    )


def subscription_status_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF
) -> DataFrame:
    """Build each subscription's SCD Type 2 plan and status history as of ``cutoff``, then merge later loads."""
    lake = create_empty_lakehouse(spark)
    records = read_records(spark, data_dir, SUBSCRIPTION)
    initial_batch, incremental_batch = split_into_batches(
        records, "silver_ingestion_time", cutoff
    )
    dimensions.merge_status_history(lake, initial_batch, initial_batch)
    dimensions.merge_status_history(lake, records, incremental_batch)
    return (
        dimensions.status_history(lake)
        .read()
        .select(*dimensions.STATUS_PERIODS_SCHEMA.names)
    )


def user_surrogate_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF
) -> DataFrame:
    """Assign each user a stable, auto-incrementing surrogate key across two loads split at ``cutoff``."""
    lake = create_empty_lakehouse(spark)
    batches = (
        split_into_batches(records, "silver_ingestion_time", cutoff)
        for records in read_device_and_subscription_records(spark, data_dir)
    )
    for load in zip(*batches, strict=True):
        dimensions.assign_user_keys(lake, *load)
    return dimensions.user_keys(lake).read()
