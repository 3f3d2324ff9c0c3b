"""Subscription and device lifecycle metrics, derived from records ordered by event time.

Gold counts records, so a subscription that reports daily has thirty times the weight of one that reports monthly.
This module counts only state changes. Timestamp ties are resolved by keeping the record with the highest id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day
from tierworks.operators.timeline import Timeline
from tierworks.schemas import ACTIVE_STATUS, PLACEHOLDER_SERIALS, TIME_FIELD


def count_status_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count transitions and distinct subscriptions per month and pair of statuses."""
    transitions = _detect_state_changes(subscriptions, "uid", "status").dropna(
        subset="before"
    )
    return transitions.groupBy(
        F.trunc("change_date", "month").alias("month_start"),
        F.col("before.status").alias("from_status"),
        F.col("state.status").alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("uid").alias("subscriptions"),
    )


def count_active_by_day(subscriptions: DataFrame) -> DataFrame:
    """Count end-of-day active subscriptions per plan, for each day on which one started or ended.

    Each state change contributes +1 to the new plan and -1 to the previous plan. The total is a running sum of
    these deltas, which avoids expanding each subscription into one row per day.
    """
    deltas = _detect_state_changes(subscriptions, "uid", "plan", "status").selectExpr(
        "change_date", "stack(2, state, true, before, false) AS (side, entered)"
    )
    daily_counts = (
        deltas.where(F.col("side.status") == ACTIVE_STATUS)
        .groupBy(F.col("side.plan").alias("plan"), "change_date")
        .agg(
            F.count_if("entered").alias("started"),
            F.count_if(~F.col("entered")).alias("ended"),
        )
    )
    window = Window.partitionBy("plan").orderBy("change_date")
    return daily_counts.withColumn(
        "active_subscriptions", F.sum(F.col("started") - F.col("ended")).over(window)
    )


def find_owner_changes(devices: DataFrame) -> DataFrame:
    """Return one row for each change in the user reporting a serial number."""
    owned_devices = devices.dropna(subset="user_id").where(
        ~F.col("serial_number").isin(*PLACEHOLDER_SERIALS)
    )
    owner_changes = _detect_state_changes(
        owned_devices, "serial_number", "user_id"
    ).dropna(subset="before")
    return owner_changes.selectExpr(
        "serial_number",
        f"{TIME_FIELD} AS changed_at_ms",
        "before.user_id AS from_user_id",
        "state.user_id AS to_user_id",
    )


def _detect_state_changes(records: DataFrame, key: str, *state_cols: str) -> DataFrame:
    """Return state changes per key with their ``change_date``, skipping records with a null key or date."""
    valid_records = records.where(F.col(key).isNotNull() & record_day().isNotNull())
    changes = Timeline(valid_records, key, TIME_FIELD).changes(
        valid_records, state_cols, precedence="id"
    )
    return changes.withColumn("change_date", record_day())
