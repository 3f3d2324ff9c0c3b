"""Streaming aggregation of total and deduplicated device record counts per day and platform."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day
from tierworks.operators.joins import prefilter_history
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import BIGINT, DATE, INT, TEXT, columns
from tierworks.sources.batches import drain
from tierworks.sources.keyed import KeyedTable
from tierworks.sources.table import Table

_GROUP_KEY_SCHEMA = columns(dt_current=DATE, platform=TEXT)
_COUNTS_SCHEMA = columns(_GROUP_KEY_SCHEMA, records=BIGINT, unique_records=BIGINT)
_SEEN_IDS_SCHEMA = columns(_COUNTS_SCHEMA, id=BIGINT, month=INT)


def daily_counts_table(lake: Lakehouse) -> KeyedTable:
    """Return the table of ``records`` and ``unique_records`` per day and platform.

    Every record with a null id counts as unique.
    """
    return KeyedTable(
        lake.table("gold/daily_device_counts", _COUNTS_SCHEMA), _sum_counts
    )


def seen_device_ids_table(lake: Lakehouse) -> Table:
    """Return the deduplication state table: count increments per id and batch, partitioned by month."""
    return lake.table("state/device_sightings", _SEEN_IDS_SCHEMA, ("month",))


def follow_daily_counts(lake: Lakehouse, devices: DataFrame) -> None:
    """Add new device records from the stream to the daily counts, regardless of their date."""
    dated_df = devices.select(record_day().alias("dt_current"), "platform", "id")
    month = F.expr("coalesce(year(dt_current) * 100 + month(dt_current), 0)")
    drain(
        dated_df.withColumn("month", month),
        lake.checkpoint("daily_device_counts"),
        partial(_merge_batch_counts, lake),
    )


def _merge_batch_counts(lake: Lakehouse, batch: DataFrame, label: str) -> None:
    """Merge a micro-batch into the daily counts, using ``label`` as the idempotency key.

    Seen ids never expire, so duplicates are detected however late they arrive. Only the month partitions in the
    batch are scanned (at most 120,000 for years 1 to 9999), and only state rows for the batch's ids are shuffled.
    """
    state_table = seen_device_ids_table(lake)
    months = [month for (month,) in batch.select("month").distinct().collect()]
    history_df = (
        state_table.read()
        .where(F.col("month").isin(months))
        .where("id IS NOT NULL AND unique_records > 0")
    )
    seen_df = prefilter_history(history_df, batch, batch.columns)
    combined_df = batch.withColumn("arrived", F.lit(1)).union(
        seen_df.select(*batch.columns, F.lit(0))
    )
    id_counts_df = combined_df.groupBy(*batch.columns).agg(
        F.expr("sum(arrived) AS records"),
        F.expr("if(id IS NULL, sum(arrived), min(arrived)) AS unique_records"),
    )
    commit = state_table.append(id_counts_df.where("records > 0"), label)
    daily_counts_table(lake).upsert(
        state_table.read_commits([commit]).select(*_COUNTS_SCHEMA.names), label
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEY_SCHEMA.names).agg(
        *(F.sum(name).alias(name) for name in ("records", "unique_records"))
    )
