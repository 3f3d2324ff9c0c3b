"""Incremental gold refreshes from new silver rows. Existing rows may be scanned, but only relevant ones are shuffled."""

from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.operators.frames import union_all
from tierworks.operators.joins import prefilter_history
from tierworks.operators.ranking import rank_by_count
from tierworks.plans.lakehouse import Lakehouse
from tierworks.plans.publish import publish
from tierworks.schemas import INT, columns
from tierworks.session import run_concurrently
from tierworks.sources.table import Commit, Table

_INCREMENTAL_OBT_SCHEMA = columns(
    gold.DEVICE_ATTRIBUTES, gold.SUBSCRIPTION_ATTRIBUTES, refresh_no=INT
)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


class Sides(NamedTuple):
    """The two join inputs of the wide table."""

    devices: DataFrame
    subscriptions: DataFrame

    def where(self, condition: Column) -> "Sides":
        return Sides(self.devices.where(condition), self.subscriptions.where(condition))


def incremental_wide_table(lake: Lakehouse, name: str = "obt_refreshed") -> Table:
    """Return the incremental wide table. ``refresh_no`` identifies the refresh that appended each row."""
    return lake.table(f"gold/{name}", _INCREMENTAL_OBT_SCHEMA)


def append_new_pairs(table: Table, existing: Sides, new: Sides, label: str) -> Commit:
    """Append the joined rows that involve a new device, a new subscription or both. Idempotent per ``label``.

    Existing rows are never rejoined with each other.
    """
    if existing_commit := table.find(label):
        return existing_commit

    def join_new_devices() -> DataFrame:
        candidate_subscriptions = prefilter_history(
            existing.subscriptions, new.devices, ["user_id"]
        )
        return gold.wide_table(
            new.devices, candidate_subscriptions.unionByName(new.subscriptions)
        )

    def join_existing_devices() -> DataFrame:
        return gold.wide_table(
            prefilter_history(existing.devices, new.subscriptions, ["user_id"]),
            new.subscriptions,
        )

    joined_df = union_all(
        run_concurrently(table.spark, [join_new_devices, join_existing_devices])
    )
    return table.append(
        joined_df.withColumn("refresh_no", F.lit(len(table.commits()) + 1)), label
    )


def refresh_wide_table(
    lake: Lakehouse, silver: Sides, before: datetime | None = None
) -> None:
    """Append the join results for silver rows ingested since the last refresh, up to ``before`` (exclusive) if given."""
    table = incremental_wide_table(lake)
    ingested_at = F.col("silver_ingestion_time")
    if before is None:
        latest = (
            union_all(df.select(ingested_at) for df in silver)
            .agg(F.unix_micros(F.max(ingested_at)))
            .first()[0]
        )
        end = (latest or 0) + 1
    else:
        end = (before - _EPOCH) // timedelta(microseconds=1)
    start = max(
        (int(commit.label.removeprefix("before-")) for commit in table.commits()),
        default=None,
    )
    if start is not None and end <= start:
        return
    is_processed = (
        F.lit(False)
        if start is None
        else ingested_at < F.timestamp_micros(F.lit(start))
    )
    is_new = ~is_processed & (ingested_at < F.timestamp_micros(F.lit(end)))
    append_new_pairs(
        table, silver.where(is_processed), silver.where(is_new), f"before-{end}"
    )


def merge_purchase_counts(
    lake: Lakehouse,
    new_subscriptions: DataFrame,
    audit: Audit,
    label: str,
    version: int | None = None,
) -> Commit:
    """Merge a batch's counts into the partnerships table, or an earlier ``version`` of it. Idempotent per ``label``."""
    counts = _add_to_stored(
        lake, gold.PARTNERSHIPS, gold.purchases_by_method(new_subscriptions), version
    )
    return publish(lake, gold.PARTNERSHIPS, counts, audit, label)


def merge_device_counts(
    lake: Lakehouse,
    new_devices: DataFrame,
    audit: Audit,
    label: str,
    version: int | None = None,
) -> Commit:
    """Merge a batch into the stored device counts, or an earlier ``version``, and re-rank. Idempotent per ``label``."""
    counts = _add_to_stored(
        lake, gold.DEVICE_RANKING, gold.count_devices_by_user(new_devices), version
    )
    return publish(
        lake, gold.DEVICE_RANKING, rank_by_count(counts, "device_count"), audit, label
    )


def refresh_device_days(
    lake: Lakehouse, devices: DataFrame, since: datetime, audit: Audit
) -> None:
    """Append silver rows ingested at or after ``since`` to their daily partitions in the gold devices table.

    Late-arriving records span weeks of old partitions, so files are appended instead of rewriting those partitions.
    The files are published atomically as a new version. Rows written by an earlier refresh are excluded, which makes
    reruns idempotent.
    """
    table = lake.gold(gold.DEVICES)
    is_new = F.col("silver_ingestion_time") >= since
    new_df = gold.add_date_columns(devices.where(is_new))
    existing_df = table.versions.read().where(is_new).select(*new_df.columns)
    if not existing_df.isEmpty():
        new_df = new_df.exceptAll(existing_df)
    table.insert(gold.DEVICES.stamp(gold.rebalance_by_day(new_df), audit))


def _add_to_stored(
    lake: Lakehouse, spec: gold.GoldSpec, batch_counts: DataFrame, version: int | None
) -> DataFrame:
    key_col, count_col = batch_counts.columns
    stored_counts = lake.gold(spec).versions.read(version).select(key_col, count_col)
    return (
        stored_counts.union(batch_counts)
        .groupBy(key_col)
        .agg(F.sum(count_col).alias(count_col))
    )
