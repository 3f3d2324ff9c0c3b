"""Read-only profiling and data quality jobs for the landing and silver layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierworks.analytics import landing, quality
from tierworks.jobs.replay import union_source_reports
from tierworks.plans.publish import register_silver_view, get_distinct_view_dates
from tierworks.schemas import DEVICE, SUBSCRIPTION, Source
from tierworks.sources.dataset import (
    read_device_and_subscription_records,
    read_lines,
    read_records,
)


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of each source's landing JSON from all of its lines."""
    return union_source_reports(
        spark, lambda source: landing.infer_fields(read_lines(spark, data_dir, source))
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files with extra or missing fields before silver drops or nulls those fields."""
    return union_source_reports(
        spark,
        lambda source: landing.schema_drift(
            read_lines(spark, data_dir, source), source
        ),
    )


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under a new name, which deduplication by file name does not catch."""
    return union_source_reports(
        spark,
        lambda source: landing.find_duplicate_files(
            read_lines(spark, data_dir, source)
        ),
    )


def device_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver devices as the view ``vw_devices`` and return its distinct dates."""
    register_silver_view(read_records(spark, data_dir, DEVICE), DEVICE)
    return get_distinct_view_dates(spark, DEVICE)


def subscription_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver subscriptions as the view ``vw_subscription`` and return its distinct dates."""
    register_silver_view(read_records(spark, data_dir, SUBSCRIPTION), SUBSCRIPTION)
    return get_distinct_view_dates(spark, SUBSCRIPTION)


def record_dates_by_zone(
    spark: SparkSession,
    data_dir: str,
    zones: tuple[str, ...] = ("UTC", "America/Sao_Paulo"),
) -> DataFrame:
    """Count device records per time zone and local date, and how many have a different date in UTC."""
    return quality.count_by_local_date(read_records(spark, data_dir, DEVICE), zones)


def date_coverage(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 1),
    last: date = date(2024, 2, 29),
) -> DataFrame:
    """Compare both sources' dates with the expected range to find gaps and out-of-range dates."""
    return quality.compute_date_coverage(
        *read_device_and_subscription_records(spark, data_dir), first, last
    )


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each declared silver column: data type, null count, distinct count, min and max."""
    return union_source_reports(
        spark,
        lambda source: quality.profile_columns(
            read_records(spark, data_dir, source), source
        ),
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, lag and late-arriving record count of each silver load."""
    return union_source_reports(
        spark,
        lambda source: quality.compute_load_latency(
            read_records(spark, data_dir, source)
        ),
    )


def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per rule and load date to show when an upstream issue occurred."""

    def count_violations(source: Source) -> DataFrame:
        return quality.count_rule_violations(
            read_records(spark, data_dir, source), quality.get_standard_rules(source)
        )

    return union_source_reports(spark, count_violations)


def silver_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants in categorical columns, such as plan or platform, to their most common spelling."""

    def find_variants(source: Source) -> DataFrame:
        return quality.find_spelling_variants(
            read_records(spark, data_dir, source), source.categories
        )

    return union_source_reports(spark, find_variants)
