"""Jobs that produce approximate results using sketches and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.analytics import models, sketches
from tierworks.jobs.replay import union_source_reports, create_empty_lakehouse
from tierworks.schemas import DEVICE
from tierworks.sources.dataset import read_device_and_subscription_records, read_records
from tierworks.sources.keyed import KeyedTable


def approx_users_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct device users, within 5%, from stored daily sketches."""
    daily_sketches = sketches.build_daily_user_sketches(
        read_records(spark, data_dir, DEVICE)
    )
    table = create_empty_lakehouse(spark).table(
        "gold/daily_users", daily_sketches.schema
    )
    sketch_table = KeyedTable(table, sketches.merge_daily_sketches)
    sketch_table.upsert(daily_sketches)
    return sketches.estimate_users_by_period(sketch_table.read())


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter accounts in the device records without counting every user."""
    return sketches.find_heavy_hitters(read_records(spark, data_dir, DEVICE), share)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 bronze ingestion latency per source and load month."""
    return union_source_reports(
        spark,
        lambda source: sketches.estimate_arrival_delay(
            read_records(spark, data_dir, source)
        ),
    )


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each payment method and platform without building the wide table."""
    return sketches.estimate_partner_reach(
        *read_device_and_subscription_records(spark, data_dir)
    )


def subscription_active_model(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the probability that subscriptions are active for a holdout set selected by user ID."""
    is_holdout = F.col("user_id") % hold_out_every == 0
    return models.score_held_out_users(
        *read_device_and_subscription_records(spark, data_dir), is_holdout
    )


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Segment users by device record count, subscription record count and active share."""
    return models.segment_users(
        *read_device_and_subscription_records(spark, data_dir), segments
    )
