"""Wide table analytics, computed from silver without materializing the full device-subscription join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.operators.joins import lookup_join, count_rows_per_key
from tierworks.operators.timeline import as_of_join
from tierworks.schemas import ACTIVE_STATUS, TIME_FIELD


def is_active() -> Column:
    """Return whether a subscription record's status exactly matches the active status. Never null."""
    return F.col("status").eqNullSafe(ACTIVE_STATUS)


def compute_join_fanout(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute the number and share of wide table rows that each user contributes."""
    counts = count_rows_per_key(devices, subscriptions, "user_id").toDF(
        "user_id", "device_rows", "subscription_rows"
    )
    fanout = counts.withColumn(
        "obt_rows", F.col("device_rows") * F.col("subscription_rows")
    )
    return fanout.withColumn(
        "obt_share", F.try_divide("obt_rows", fanout.agg(F.sum("obt_rows")).scalar())
    )


def find_unmatched_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left`` records with no match in ``right``, with the reason: a null or unmatched ``user_id``."""
    projected = left.select("id", "uid", "user_id", TIME_FIELD)
    has_user = F.col("user_id").isNotNull()
    unmatched = lookup_join(
        projected.where(has_user),
        right.select("user_id").distinct(),
        "user_id",
        "left_anti",
    )
    without_user = projected.where(~has_user).withColumn("reason", F.lit("null_user"))
    return without_user.unionByName(unmatched.withColumn("reason", F.lit("no_match")))


def count_by_segment(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count wide table rows, users and active users per manufacturer and plan.

    Each side is pre-aggregated to one row per user and dimension value. A joined row then represents one user in
    one segment, and its wide table row count is the product of the two counts. This bounds the fan-out per user
    by the number of segments.
    """
    manufacturer_counts = devices.groupBy("user_id", "manufacturer").agg(
        F.count("*").alias("device_rows")
    )
    plan_counts = subscriptions.groupBy("user_id", "plan").agg(
        F.count("*").alias("subscription_rows"), F.bool_or(is_active()).alias("active")
    )
    return (
        manufacturer_counts.join(plan_counts, "user_id")
        .groupBy("manufacturer", "plan")
        .agg(
            F.sum(F.col("device_rows") * F.col("subscription_rows")).alias("obt_rows"),
            F.count("*").alias("users"),
            F.count_if("active").alias("active_users"),
        )
    )


def summarize_users(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one summary row for each user that has both devices and subscriptions.

    ``top_platform`` is the most frequent non-null platform, with ties broken by ascending code point order.
    """
    device_stats = devices.groupBy("user_id").agg(
        F.count("*").alias("device_rows"),
        F.count_distinct("uid").alias("devices"),
        F.max("version").alias("max_version"),
    )
    sort_key = F.when(
        F.col("platform").isNotNull(), F.struct(-F.col("count"), "platform")
    )
    platform_counts = devices.groupBy("user_id", "platform").count()
    top_platforms = platform_counts.groupBy("user_id").agg(
        F.min(sort_key)["platform"].alias("top_platform")
    )
    subscription_stats = subscriptions.groupBy("user_id").agg(
        F.count("*").alias("subscription_rows"),
        F.count_distinct("uid").alias("subscriptions"),
        F.count_distinct("payment_method").alias("payment_methods"),
        (F.count_if(is_active()) / F.count("*")).alias("active_share"),
    )
    return device_stats.join(top_platforms, "user_id").join(
        subscription_stats, "user_id"
    )


def join_point_in_time(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Join each device record to its user's latest subscription record as of the event time, if one exists."""
    device_events = devices.select(
        F.col("id").alias("device_id"),
        "user_id",
        "platform",
        "serial_number",
        TIME_FIELD,
    )
    subscription_states = subscriptions.select(
        "user_id", TIME_FIELD, "id", "plan", "status", "payment_method"
    )
    return as_of_join(
        device_events, subscription_states, "user_id", TIME_FIELD, into="match"
    ).select(
        "device_id",
        "user_id",
        "platform",
        "serial_number",
        F.col(TIME_FIELD).alias("device_time_ms"),
        F.col("match.id").alias("subscription_id"),
        F.col("match")[TIME_FIELD].alias("subscription_time_ms"),
        "match.plan",
        "match.status",
        "match.payment_method",
    )
