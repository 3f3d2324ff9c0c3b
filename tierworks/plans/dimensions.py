"""Dimension tables for subscriptions, devices and users: current state, SCD Type 2 history and surrogate keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.operators.frames import union_all
from tierworks.operators.joins import lookup_join
from tierworks.operators.ranking import number_rows
from tierworks.operators.skew import find_hot_keys
from tierworks.operators.timeline import Timeline, lead_value, position
from tierworks.plans.lakehouse import Lakehouse
from tierworks.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    TEXT,
    TIME_FIELD,
    TIMESTAMP,
    Source,
    columns,
)
from tierworks.sources.keyed import KeyedTable
from tierworks.sources.table import Table

STATUS_PERIODS_SCHEMA = columns(
    uid=TEXT,
    period_no=INT,
    plan=TEXT,
    status=TEXT,
    valid_from_ms=BIGINT,
    valid_to_ms=BIGINT,
    is_current=BOOLEAN,
)
USER_KEYS_SCHEMA = columns(user_id=BIGINT, user_key=BIGINT, first_seen=TIMESTAMP)


def current_table(lake: Lakehouse, source: Source) -> KeyedTable:
    """Return the table holding the latest record for each ``uid``, with its record count in ``reports``.

    Timestamp ties are broken by the highest values of the remaining fields in schema order, with nulls lowest.
    This is a total order, so the result does not depend on batch order or on records arriving late.
    """
    table = lake.table(
        f"gold/{source.table}_current", columns(source.declared, reports=BIGINT)
    )
    return KeyedTable(table, partial(_get_latest_records, source=source))


def upsert_current(
    lake: Lakehouse, source: Source, records: DataFrame, label: str
) -> None:
    """Upsert records into the current-state table, once per ``label``. Records with a null uid are skipped."""
    updates = records.where(F.col("uid").isNotNull()).select(
        *source.fields, F.lit(1).cast(BIGINT).alias("reports")
    )
    current_table(lake, source).upsert(updates, label)


def build_status_periods(reports: DataFrame, timeline: Timeline) -> DataFrame:
    """Build the validity periods of each subscription's plan and status, numbered chronologically.

    Ties on uid and timestamp are broken by the highest id, then plan, then status.
    """
    changes = timeline.changes(reports, ["plan", "status"], precedence="id")
    periods = timeline.scan(
        changes, period_no=position(), valid_to_ms=lead_value(F.col(TIME_FIELD))
    )
    return periods.selectExpr(
        "uid",
        "int(period_no) AS period_no",
        "state.*",
        f"{TIME_FIELD} AS valid_from_ms",
        "valid_to_ms",
        "valid_to_ms IS NULL AS is_current",
    )


def status_history(lake: Lakehouse) -> Table:
    """Return the SCD Type 2 table of subscription status periods."""
    return lake.table("gold/status_history", STATUS_PERIODS_SCHEMA)


def merge_status_history(
    lake: Lakehouse, subscriptions: DataFrame, new_subscriptions: DataFrame
) -> None:
    """Update the status history of subscriptions with new records. ``subscriptions`` must contain all records.

    A late-arriving record can split a period, whose second half then starts at a record previously collapsed into it.
    Affected subscriptions are therefore rebuilt from their records, while the others keep their existing periods.
    Records with a null uid or timestamp are skipped.
    """
    history = status_history(lake)
    records = subscriptions.select("uid", TIME_FIELD, "id", "plan", "status").dropna(
        subset=["uid", TIME_FIELD]
    )
    hot_keys = find_hot_keys(records, "uid")
    timeline = Timeline(records, "uid", TIME_FIELD, hot_keys)
    unchanged_df = history.read()
    if history.commits():
        affected_uids = new_subscriptions.select("uid").dropna().distinct()
        records = lookup_join(records, affected_uids, "uid", "left_semi", hot_keys)
        unchanged_df = lookup_join(
            unchanged_df, affected_uids, "uid", "left_anti", hot_keys
        )
    history.overwrite(unchanged_df.unionByName(build_status_periods(records, timeline)))


def user_keys(lake: Lakehouse) -> Table:
    """Return the table that maps each user to a surrogate key."""
    return lake.table("gold/user_keys", USER_KEYS_SCHEMA)


def assign_user_keys(lake: Lakehouse, *silver_dfs: DataFrame) -> None:
    """Append a surrogate key for each new user in ``silver_dfs``, in first-seen order.

    Keys continue from the current maximum without gaps. Existing keys never change.
    """
    table = user_keys(lake)
    existing_keys = table.read()
    user_records = union_all(
        df.select("user_id", "silver_ingestion_time") for df in silver_dfs
    ).dropna()
    users = user_records.groupBy("user_id").agg(
        F.min("silver_ingestion_time").alias("first_seen")
    )
    new_users = users.join(existing_keys, "user_id", "left_anti")
    max_key = existing_keys.agg(F.max("user_key")).first()[0] or 0
    table.append(
        number_rows(new_users, ["first_seen", "user_id"], "user_key", after=max_key)
    )


def _get_latest_records(reports: DataFrame, source: Source) -> DataFrame:
    sort_key = F.struct(
        TIME_FIELD, *(name for name in source.fields if name not in ("uid", TIME_FIELD))
    )
    latest_df = reports.groupBy("uid").agg(
        F.max(sort_key).alias("winner"), F.sum("reports").alias("reports")
    )
    return latest_df.select("uid", "winner.*", "reports").select(
        *source.fields, "reports"
    )
