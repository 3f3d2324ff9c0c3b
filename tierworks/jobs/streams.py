"""Streaming jobs that replay the dataset in three batches, stopping and resuming each stream between batches."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierworks.jobs.replay import (
    LANDING_CUTOFF,
    DEFAULT_AUDIT,
    SILVER_CUTOFF,
    StagedBatches,
    LandingReplay,
    batch_number,
    create_empty_lakehouse,
)
from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.plans.dimensions import current_table
from tierworks.plans.ingest import ingest
from tierworks.plans.lakehouse import Lakehouse
from tierworks.plans.refresh import merge_purchase_counts
from tierworks.schemas import (
    DEVICE,
    INGESTION_TIMES_SCHEMA,
    SUBSCRIPTION,
    TIME_FIELD,
    Source,
)
from tierworks.session import run_concurrently, new_scratch_path
from tierworks.sources.dataset import read_records
from tierworks.sources.lines import Load
from tierworks.streaming import followers
from tierworks.streaming.daily_counts import daily_counts_table, follow_daily_counts

LANDING_BATCH_CUTOFFS = (
    LANDING_CUTOFF - timedelta(days=1),
    LANDING_CUTOFF + timedelta(days=1),
)
SILVER_BATCH_CUTOFFS = (SILVER_CUTOFF - timedelta(days=40), SILVER_CUTOFF)


def stream_devices_to_silver(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = LANDING_BATCH_CUTOFFS,
) -> DataFrame:
    """Stream incoming device files through bronze into silver, processing each file exactly once."""
    lake = create_empty_lakehouse(spark)
    _replay_landing(
        lake, data_dir, DEVICE, cutoffs, partial(ingest, lake, DEVICE, audit=audit)
    )
    return lake.silver(DEVICE).read().select(*DEVICE.fields)


def stream_landing_to_partnerships(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = LANDING_BATCH_CUTOFFS,
) -> DataFrame:
    """Update purchase counts per payment method as subscription files arrive."""
    lake = create_empty_lakehouse(spark)

    def update_purchase_counts(load: Load) -> None:
        merge_purchase_counts(
            lake, ingest(lake, SUBSCRIPTION, load, audit), audit, load.label
        )

    _replay_landing(lake, data_dir, SUBSCRIPTION, cutoffs, update_purchase_counts)
    return (
        lake.gold(gold.PARTNERSHIPS)
        .read()
        .select("payment_method", "purchases_per_user_id")
    )


def stream_device_rank(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Update each user's device count and rank from the silver stream."""
    run_stream = partial(followers.follow_device_ranking, audit=audit)
    lake = _replay_silver(spark, data_dir, {DEVICE: ["user_id"]}, cutoffs, run_stream)
    return (
        lake.gold(gold.DEVICE_RANKING).read().select("user_id", "device_count", "rank")
    )


def stream_partnerships(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Update purchase counts per payment method from the silver stream."""
    run_stream = partial(followers.follow_purchase_counts, audit=audit)
    lake = _replay_silver(
        spark, data_dir, {SUBSCRIPTION: ["payment_method"]}, cutoffs, run_stream
    )
    return (
        lake.gold(gold.PARTNERSHIPS)
        .read()
        .select("payment_method", "purchases_per_user_id")
    )


def stream_gold_devices(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Stream new silver rows into gold devices, partitioned by event date."""
    streamed_columns = {
        DEVICE: [
            *gold.DEVICE_ATTRIBUTES.names,
            TIME_FIELD,
            *INGESTION_TIMES_SCHEMA.names,
        ]
    }
    lake = _replay_silver(
        spark,
        data_dir,
        streamed_columns,
        cutoffs,
        partial(followers.follow_device_days, audit=audit),
    )
    return followers.streamed_device_days_table(lake).read().drop("gold_ingestion_time")


def stream_obt(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Update the wide table from the device and subscription streams."""
    streamed_columns = {
        DEVICE: gold.DEVICE_ATTRIBUTES.names,
        SUBSCRIPTION: ["user_id", *gold.SUBSCRIPTION_ATTRIBUTES.names],
    }
    lake = _replay_silver(
        spark, data_dir, streamed_columns, cutoffs, followers.follow_wide_table
    )
    return followers.streamed_wide_table(lake).read().drop("refresh_no")


def stream_daily_device_counts(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Count streamed device records per day and platform, before and after deduplicating redeliveries."""
    lake = _replay_silver(
        spark,
        data_dir,
        {DEVICE: ["id", "platform", TIME_FIELD]},
        cutoffs,
        follow_daily_counts,
    )
    return daily_counts_table(lake).read()


def stream_current_devices(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = SILVER_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert each device's latest owner and software version from the device stream."""
    run_stream = partial(followers.follow_current_state, source=DEVICE)
    return current_table(
        _replay_silver(spark, data_dir, {DEVICE: DEVICE.fields}, cutoffs, run_stream),
        DEVICE,
    ).read()


def _replay_landing(
    lake: Lakehouse,
    data_dir: str,
    source: Source,
    cutoffs: Sequence[datetime],
    process_load: Callable[[Load], object],
) -> None:
    """Run the source's file stream after each batch lands. Its checkpoint tracks the files already processed."""
    landing = LandingReplay(lake.spark, data_dir, [source], cutoffs)
    for _ in range(len(cutoffs) + 1):
        landing.deliver_next()
        lake.inbox(landing.root, source).drain(process_load)


def _replay_silver(
    spark: SparkSession,
    data_dir: str,
    streamed_columns: Mapping[Source, Sequence[str]],
    cutoffs: Sequence[datetime],
    follow: Callable[..., None],
) -> Lakehouse:
    """Create a lakehouse, call ``follow(lake, *streams)`` after each silver batch, and return the lakehouse."""
    lake = create_empty_lakehouse(spark)
    batch_no = batch_number("silver_ingestion_time", cutoffs)
    feeds = {
        source: StagedBatches(spark, new_scratch_path(spark, "feed"))
        for source in streamed_columns
    }

    def create_stream(source: Source) -> DataFrame:
        return feeds[source].hold_stream(
            read_records(spark, data_dir, source), batch_no, streamed_columns[source]
        )

    streams = run_concurrently(
        spark, [partial(create_stream, source) for source in feeds]
    )
    for _ in range(len(cutoffs) + 1):
        for feed in feeds.values():
            feed.release_next()
        follow(lake, *streams)
    return lake
