"""Data quality checks for the silver layer: column values, date coverage and load latency."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierworks.functions.dates import record_day, utc_date
from tierworks.operators.frames import create_local_df, union_all, union_tagged
from tierworks.operators.joins import with_group_totals
from tierworks.schemas import (
    BIGINT,
    DEVICE,
    PLACEHOLDER_SERIALS,
    STATUSES,
    TEXT,
    TIME_FIELD,
    Source,
    columns,
)

# 2000-01-01 in epoch milliseconds. Timestamps from an unset clock, or sent in seconds, fall below this value.
_EARLIEST_PLAUSIBLE_MS = 946_684_800_000


def profile_columns(records: DataFrame, source: Source) -> DataFrame:
    """Return the data type, null count, exact distinct count, minimum and maximum of each declared field.

    Fields of the same type are unpivoted and counted by value, so each column is read once.
    """

    def profile_type(data_type: DataType) -> DataFrame:
        cols = [field.name for field in source.declared if field.dataType == data_type]
        counts = (
            records.unpivot([], cols, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        # Add a zero-count null row per column so that an empty table still reports every column.
        schema = columns(column_name=TEXT, value=data_type, count=BIGINT)
        padded = counts.union(
            create_local_df(
                records.sparkSession, [(name, None, 0) for name in cols], schema
            )
        )
        return padded.groupBy("column_name").agg(
            F.lit(data_type.simpleString()).alias("data_type"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast(TEXT).alias("min_value"),
            F.max("value").cast(TEXT).alias("max_value"),
        )

    return union_all(
        map(profile_type, dict.fromkeys(field.dataType for field in source.declared))
    )


def get_standard_rules(source: Source) -> dict[str, str]:
    """Return rules for issues that validation does not reject, as SQL predicates that match violating records."""
    string_cols = [field.name for field in source.declared if field.dataType == TEXT]
    rules = {
        "missing_user": "user_id IS NULL",
        "missing_uid": "uid IS NULL",
        "missing_time": f"{TIME_FIELD} IS NULL",
        "time_before_2000": f"{TIME_FIELD} < {_EARLIEST_PLAUSIBLE_MS}",
        "time_after_arrival": f"{TIME_FIELD} > unix_millis(bronze_ingestion_time)",
        "empty_text": " OR ".join(f"{name} IN ('', 'null')" for name in string_cols),
        "padded_text": " OR ".join(f"{name} != trim({name})" for name in string_cols),
    }
    if source is DEVICE:
        return rules | {"placeholder_serial": f"serial_number IN {PLACEHOLDER_SERIALS}"}
    return rules | {"unknown_status": f"status NOT IN {STATUSES}"}


def count_rule_violations(records: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count records and violations per load date and rule, evaluating all rules in a single scan."""
    by_load_date = records.groupBy(utc_date("silver_ingestion_time").alias("load_date"))
    violation_counts = (
        F.count_if(F.expr(condition)).alias(rule) for rule, condition in rules.items()
    )
    counts = by_load_date.agg(F.count("*").alias("records"), *violation_counts)
    by_rule = counts.unpivot(
        ["load_date", "records"], list(rules), "rule", "violations"
    )
    return by_rule.select("load_date", "rule", "records", "violations")


def find_spelling_variants(records: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Find strings that differ from a more frequent value only in case, surrounding spaces or Unicode form.

    Gold compares strings exactly, so each variant becomes a separate group there. ``usual_value`` is the most
    frequent spelling, with ties broken by ascending code point order.
    """
    unpivoted = records.unpivot([], list(cols), "column_name", "value").dropna()
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("records")
    )
    normalized = counts.withColumn("meaning", F.collate(F.trim("value"), "UNICODE_CI"))
    most_frequent = (F.min, F.struct(-F.col("records"), "value"))
    with_canonical = with_group_totals(
        normalized, ["column_name", "meaning"], "value", usual=most_frequent
    )
    variants = with_canonical.selectExpr(
        "column_name", "value", "usual.value AS usual_value", "records"
    )
    return variants.where("value != usual_value")


def compute_date_coverage(
    devices: DataFrame, subscriptions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count records per source for every date in the inclusive range and any other date that has records."""
    offsets = devices.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    dates_by_origin = {
        "device": devices.select(record_day().alias("record_date")),
        "subscription": subscriptions.select(record_day().alias("record_date")),
        "calendar": offsets.select(
            F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("record_date")
        ),
    }
    counts = (
        union_tagged("origin", dates_by_origin)
        .groupBy("record_date")
        .agg(
            F.count_if(F.col("origin") == "device").alias("device_rows"),
            F.count_if(F.col("origin") == "subscription").alias("subscription_rows"),
        )
    )
    has_devices = F.col("device_rows") > 0
    has_subscriptions = F.col("subscription_rows") > 0
    coverage = (
        F.when(F.col("record_date").isNull(), "undated")
        .when(~F.col("record_date").between(start_date, end_date), "outside")
        .when(has_devices & has_subscriptions, "both")
        .when(has_devices, "devices_only")
        .when(has_subscriptions, "subscriptions_only")
        .otherwise("none")
    )
    return counts.withColumn("coverage", coverage)


def count_by_local_date(records: DataFrame, timezones: tuple[str, ...]) -> DataFrame:
    """Count records per time zone and local date, along with how many fall on a different date in UTC."""
    local_dates = F.array(
        *(
            F.struct(F.lit(tz).alias("zone"), record_day(tz).alias("local_date"))
            for tz in timezones
        )
    )
    return (
        records.select(record_day().alias("utc_date"), F.inline(local_dates))
        .groupBy("zone", "local_date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("local_date") != F.col("utc_date")).alias("moved_records"),
        )
    )


def compute_load_latency(
    records: DataFrame, late_threshold: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Report each silver load's size, maximum lag behind bronze, and counts of late, future and null event times."""
    event_ms = F.col(TIME_FIELD)
    ingestion_ms = F.unix_millis("bronze_ingestion_time")
    lag_us = F.unix_micros("silver_ingestion_time") - F.unix_micros(
        "bronze_ingestion_time"
    )
    return records.groupBy("silver_ingestion_time").agg(
        F.count("*").alias("records"),
        F.count_distinct("bronze_ingestion_time").alias("bronze_loads"),
        F.max(lag_us).alias("max_lag_us"),
        F.count_if(
            event_ms < ingestion_ms - late_threshold // timedelta(milliseconds=1)
        ).alias("late_records"),
        F.count_if(event_ms > ingestion_ms).alias("future_records"),
        F.count_if(event_ms.isNull()).alias("untimed_records"),
    )
