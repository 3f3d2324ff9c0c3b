"""Incremental gold table updates from streams of silver records. ``tables`` connects them to a lakehouse's silver.

Each function processes the records that arrived since its last call, then returns. Records can be months late and
carry arbitrary timestamps, so no watermark could safely evict their state. State is therefore persisted in
tables, where it is columnar and queryable, rather than in an unbounded state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.plans import dimensions, refresh
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import BOOLEAN, SUBSCRIPTION, Source, columns
from tierworks.sources.batches import drain, is_same_stream
from tierworks.sources.table import Table

_JOIN_STATE_SCHEMA = columns(
    gold.DEVICE_ATTRIBUTES, gold.SUBSCRIPTION_ATTRIBUTES, is_device=BOOLEAN
)


def follow_purchase_counts(
    lake: Lakehouse, subscriptions: DataFrame, audit: Audit
) -> None:
    """Incrementally update the gold partnerships table."""

    def merge_batch(batch: DataFrame, label: str) -> None:
        refresh.merge_purchase_counts(
            lake,
            batch,
            audit,
            label,
            _last_stream_version(lake, gold.PARTNERSHIPS, label),
        )

    drain(
        subscriptions.select("payment_method"),
        lake.checkpoint("partnerships"),
        merge_batch,
    )


def follow_device_ranking(lake: Lakehouse, devices: DataFrame, audit: Audit) -> None:
    """Incrementally update the gold device counts and their ranking."""

    def merge_batch(batch: DataFrame, label: str) -> None:
        refresh.merge_device_counts(
            lake,
            batch,
            audit,
            label,
            _last_stream_version(lake, gold.DEVICE_RANKING, label),
        )

    drain(
        devices.select("user_id"),
        lake.checkpoint("devices_count_by_users"),
        merge_batch,
    )


def follow_current_state(lake: Lakehouse, records: DataFrame, source: Source) -> None:
    """Upsert the latest record for each device or subscription into its current-state table."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        dimensions.upsert_current(lake, source, batch, label)

    drain(
        records.select(*source.fields),
        lake.checkpoint(f"{source.table}_current"),
        upsert_batch,
    )


def follow_status_history(lake: Lakehouse, subscriptions: DataFrame) -> None:
    """Recompute status periods for the subscriptions in the stream from their full silver history."""

    def merge_batch(batch: DataFrame, _: str) -> None:
        dimensions.merge_status_history(lake, lake.silver(SUBSCRIPTION).read(), batch)

    drain(subscriptions.select("uid"), lake.checkpoint("status_history"), merge_batch)


def follow_user_keys(
    lake: Lakehouse, devices: DataFrame, subscriptions: DataFrame
) -> None:
    """Assign a surrogate key to each new user in either stream."""
    user_columns = ["user_id", "silver_ingestion_time"]
    users_df = devices.select(user_columns).union(subscriptions.select(user_columns))
    drain(
        users_df,
        lake.checkpoint("user_keys"),
        lambda batch, _: dimensions.assign_user_keys(lake, batch),
    )


def follow_device_days(lake: Lakehouse, devices: DataFrame, audit: Audit) -> None:
    """Append new device records to their date partitions, however late they arrive."""

    def append_batch(batch: DataFrame, label: str) -> None:
        streamed_device_days_table(lake).append(
            gold.DEVICES.stamp(gold.rebalance_by_day(batch), audit), label
        )

    drain(
        gold.add_date_columns(devices),
        lake.checkpoint("devices_streamed"),
        append_batch,
    )


def streamed_device_days_table(lake: Lakehouse) -> Table:
    """Return the gold devices table written by ``follow_device_days``."""
    return lake.table(
        "gold/devices_streamed", gold.DEVICES.schema, gold.DEVICES.partition_by
    )


def follow_wide_table(
    lake: Lakehouse, devices: DataFrame, subscriptions: DataFrame
) -> None:
    """Incrementally join devices with subscriptions and append the new matches to a wide table.

    Both streams share one checkpoint, so the records preceding each batch are well defined. A stream-stream join
    would keep all rows for a skewed user key in one state partition, whereas this batch join can split them.
    """
    state_table = join_state_table(lake)

    def split_sides(records: DataFrame) -> refresh.Sides:
        return refresh.Sides(records.where("is_device"), records.where("NOT is_device"))

    def join_batch(batch: DataFrame, label: str) -> None:
        commit = state_table.append(batch, label)
        history_df = state_table.read(commit.number - 1)
        new_df = state_table.read_commits([commit])
        refresh.append_new_pairs(
            streamed_wide_table(lake),
            split_sides(history_df),
            split_sides(new_df),
            label,
        )

    device_df = devices.select(
        *gold.DEVICE_ATTRIBUTES.names, F.lit(True).alias("is_device")
    )
    subscription_df = subscriptions.select(
        "user_id", *gold.SUBSCRIPTION_ATTRIBUTES.names, F.lit(False).alias("is_device")
    )
    combined_df = device_df.unionByName(
        subscription_df, allowMissingColumns=True
    ).dropna(subset="user_id")
    drain(combined_df, lake.checkpoint("obt_streamed"), join_batch)


def streamed_wide_table(lake: Lakehouse) -> Table:
    """Return the wide table written by ``follow_wide_table``."""
    return refresh.incremental_wide_table(lake, "obt_streamed")


def join_state_table(lake: Lakehouse) -> Table:
    """Return the state table of records that ``follow_wide_table`` has processed from both sides of the join."""
    return lake.table("state/paired_records", _JOIN_STATE_SCHEMA)


def _last_stream_version(lake: Lakehouse, spec: gold.GoldSpec, label: str) -> int:
    """Return the latest version published by this stream, or 0 if there is none.

    Versions published by a full run are ignored because they may already include the batch.
    """
    commits = lake.gold(spec).versions.commits()
    return max(
        (commit.number for commit in commits if is_same_stream(commit.label, label)),
        default=0,
    )
