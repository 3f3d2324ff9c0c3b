"""Jobs that compute exact reports on the wide table, devices and payment methods from silver data."""

from pyspark.sql import DataFrame, SparkSession

from tierworks.analytics import devices, lifecycle, payments, wide_table
from tierworks.jobs.replay import union_source_reports
from tierworks.schemas import DEVICE, SUBSCRIPTION
from tierworks.sources.dataset import read_device_and_subscription_records, read_records


def obt_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide table's join fan-out per user to find accounts that cause row explosion."""
    return wide_table.compute_join_fanout(
        *read_device_and_subscription_records(spark, data_dir)
    )


def obt_unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from both sources that the wide table join drops, with the reason for each."""
    device_records, subscription_records = read_device_and_subscription_records(
        spark, data_dir
    )
    join_inputs = {
        DEVICE: (device_records, subscription_records),
        SUBSCRIPTION: (subscription_records, device_records),
    }
    return union_source_reports(
        spark, lambda source: wide_table.find_unmatched_records(*join_inputs[source])
    )


def obt_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users and joined rows in the wide table by manufacturer and plan."""
    return wide_table.count_by_segment(
        *read_device_and_subscription_records(spark, data_dir)
    )


def obt_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide summary row per user for data science, without join fan-out."""
    return wide_table.summarize_users(
        *read_device_and_subscription_records(spark, data_dir)
    )


def obt_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device record to its user's latest subscription record as of the device's event time."""
    return wide_table.join_point_in_time(
        *read_device_and_subscription_records(spark, data_dir)
    )


def top_users_by_platform(
    spark: SparkSession, data_dir: str, last_rank: int = 10
) -> DataFrame:
    """Return the top-ranked users on each platform by device record count."""
    return devices.get_top_users_by_platform(
        read_records(spark, data_dir, DEVICE), last_rank
    )


def device_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of device counts per user and the concentration of records across users."""
    return devices.compute_device_count_distribution(
        read_records(spark, data_dir, DEVICE)
    )


def devices_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, active users, new users and rolling 7-day active users per day."""
    return devices.compute_daily_activity(read_records(spark, data_dir, DEVICE))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked directly or transitively by shared serial numbers."""
    return devices.find_linked_accounts(read_records(spark, data_dir, DEVICE))


def partnerships_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's monthly purchases, share, rank and month-over-month change."""
    return payments.compute_monthly_trend(read_records(spark, data_dir, SUBSCRIPTION))


def purchases_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count and purchases per user for each payment method."""
    return payments.compute_purchases_per_user(
        read_records(spark, data_dir, SUBSCRIPTION)
    )


def subscription_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between subscription statuses, such as churn, pauses and reactivations."""
    return lifecycle.count_status_transitions(
        read_records(spark, data_dir, SUBSCRIPTION)
    )


def subscriptions_active_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, started and ended subscriptions per plan and day."""
    return lifecycle.count_active_by_day(read_records(spark, data_dir, SUBSCRIPTION))


def device_owner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device ownership changes between accounts, identifying devices by serial number."""
    return lifecycle.find_owner_changes(read_records(spark, data_dir, DEVICE))
