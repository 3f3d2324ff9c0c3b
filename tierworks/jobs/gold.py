"""Jobs that publish, refresh and read the gold tables."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.analytics.devices import compute_rank_changes
from tierworks.analytics.payments import get_top_methods
from tierworks.jobs.replay import (
    LANDING_CUTOFF,
    DEFAULT_AUDIT,
    SILVER_CUTOFF,
    create_empty_lakehouse,
    split_into_batches,
)
from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.operators.joins import null_safe_join
from tierworks.plans import refresh
from tierworks.plans.accounting import gold_freshness, count_gold_partition_rows
from tierworks.plans.ingest import ingest
from tierworks.plans.publish import publish, publish_gold, register_gold
from tierworks.plans.snapshots import PartnershipSnapshots, partnerships_by_load_date
from tierworks.schemas import DEVICE, SUBSCRIPTION
from tierworks.sources.dataset import (
    read_device_and_subscription_records,
    read_lines,
    read_records,
)
from tierworks.sources.lines import Load


def gold_obt(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Publish and return the wide table, a many-to-many join of device and subscription records on ``user_id``."""
    return _publish_and_read(
        gold.OBT,
        gold.wide_table(*read_device_and_subscription_records(spark, data_dir)),
        audit,
    )


def gold_partnerships(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Publish and return purchase counts per payment method."""
    return _publish_and_read(
        gold.PARTNERSHIPS,
        gold.purchases_by_method(read_records(spark, data_dir, SUBSCRIPTION)),
        audit,
    )


def gold_devices_count_by_users(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Publish and return each user's device record count and overall rank."""
    return _publish_and_read(
        gold.DEVICE_RANKING,
        gold.device_ranking(read_records(spark, data_dir, DEVICE)),
        audit,
    )


def gold_devices(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Publish and return all device records, partitioned by record date, with each layer's ingestion time."""
    return _publish_and_read(
        gold.DEVICES, gold.devices_by_day(read_records(spark, data_dir, DEVICE)), audit
    )


def top_payment_methods(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most used payment methods. The stored table is unordered, so it is sorted on read."""
    return get_top_methods(gold_partnerships(spark, data_dir), count)


def gold_devices_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 25),
    last: date = date(2024, 1, 7),
) -> DataFrame:
    """Read a date range from the gold devices table using partition pruning."""
    return gold.filter_date_range(gold_devices(spark, data_dir), first, last).drop(
        "gold_ingestion_time"
    )


def gold_catalog_reattach(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Publish gold, recreate its catalog entries from the files, and count rows per partition via the catalog."""
    lake = create_empty_lakehouse(spark)
    publish_gold(lake, *read_device_and_subscription_records(spark, data_dir), audit)
    for spec in gold.GOLD_TABLES:
        lake.gold(spec).unregister()
    register_gold(lake)
    return count_gold_partition_rows(lake)


def gold_rank_version_diff(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = SILVER_CUTOFF,
) -> DataFrame:
    """Publish the device ranking as of ``cutoff``, overwrite it with the current one, and compare the versions."""
    lake = create_empty_lakehouse(spark)
    devices = read_records(spark, data_dir, DEVICE)
    devices_before_cutoff, _ = split_into_batches(
        devices, "silver_ingestion_time", cutoff
    )
    initial_version = publish(
        lake,
        gold.DEVICE_RANKING,
        gold.device_ranking(devices_before_cutoff),
        replace(audit, run_time=cutoff),
    )
    publish(lake, gold.DEVICE_RANKING, gold.device_ranking(devices), audit)
    ranking_table = lake.gold(gold.DEVICE_RANKING)
    return compute_rank_changes(
        ranking_table.versions.read(initial_version.number), ranking_table.read()
    )


def gold_freshness_audit(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = SILVER_CUTOFF,
) -> DataFrame:
    """Publish gold as of ``cutoff`` and measure each table's staleness against current silver data."""
    lake = create_empty_lakehouse(spark)
    silver = refresh.Sides(*read_device_and_subscription_records(spark, data_dir))
    publish_gold(
        lake,
        *silver.where(F.col("silver_ingestion_time") < cutoff),
        replace(audit, run_time=cutoff),
    )
    return gold_freshness(lake, *silver)


def gold_snapshot_retention(
    spark: SparkSession, data_dir: str, keep_days: int = 30
) -> DataFrame:
    """Write a partnerships snapshot per load date, expire old snapshots, and return those retained."""
    snapshots = PartnershipSnapshots(create_empty_lakehouse(spark))
    snapshots.write(
        partnerships_by_load_date(read_records(spark, data_dir, SUBSCRIPTION))
    )
    snapshots.expire(keep_days)
    return snapshots.read()


def gold_devices_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = SILVER_CUTOFF,
) -> DataFrame:
    """Publish gold devices as of ``cutoff``, refresh partitions affected by later loads, and count rows per day."""
    lake = create_empty_lakehouse(spark)
    devices = read_records(spark, data_dir, DEVICE)
    devices_before_cutoff, _ = split_into_batches(
        devices, "silver_ingestion_time", cutoff
    )
    publish(
        lake,
        gold.DEVICES,
        gold.devices_by_day(devices_before_cutoff),
        replace(audit, run_time=cutoff),
    )
    refresh.refresh_device_days(lake, devices, cutoff, audit)
    is_new = F.col("gold_ingestion_time") == audit.run_time
    grouped_by_day = (
        lake.gold(gold.DEVICES).read().groupBy(gold.partition_day().alias("dt_current"))
    )
    return grouped_by_day.agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.bool_or(is_new).alias("refreshed"),
    )


def obt_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF
) -> DataFrame:
    """Write the wide table as of ``cutoff``, then append only the joined rows produced by later silver records."""
    lake = create_empty_lakehouse(spark)
    silver = refresh.Sides(*read_device_and_subscription_records(spark, data_dir))
    refresh.refresh_wide_table(lake, silver, before=cutoff)
    refresh.refresh_wide_table(lake, silver)
    return refresh.incremental_wide_table(lake).read()


def partnerships_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = LANDING_CUTOFF,
) -> DataFrame:
    """Merge two landing batches into stored purchase counts, replaying the second to show idempotency."""
    lake = create_empty_lakehouse(spark)
    initial_version = refresh.merge_purchase_counts(
        lake, read_records(spark, data_dir, SUBSCRIPTION), audit, "history"
    )
    batches = split_into_batches(
        read_lines(spark, data_dir, SUBSCRIPTION), "arrived_at", cutoff
    )
    first_load, second_load = (
        Load.of(lines, f"batch-{index}") for index, lines in enumerate(batches)
    )
    for load in (first_load, second_load, second_load):
        refresh.merge_purchase_counts(
            lake, ingest(lake, SUBSCRIPTION, load, audit), audit, load.label
        )

    table = lake.gold(gold.PARTNERSHIPS)
    initial_counts = table.versions.read(initial_version.number).select(
        "payment_method", F.col("purchases_per_user_id").alias("before")
    )
    count_delta = F.col("purchases_per_user_id") - F.coalesce("before", F.lit(0))
    joined_counts = null_safe_join(
        table.read(), initial_counts, ["payment_method"], "left"
    )
    return joined_counts.select(
        "payment_method", "purchases_per_user_id", count_delta.alias("added")
    )


def _publish_and_read(spec: gold.GoldSpec, df: DataFrame, audit: Audit) -> DataFrame:
    lake = create_empty_lakehouse(df.sparkSession)
    publish(lake, spec, df, audit)
    return lake.gold(spec).read()
