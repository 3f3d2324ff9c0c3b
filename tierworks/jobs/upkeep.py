"""Lakehouse maintenance jobs: interrupted appends, repairs, backfills, rollbacks and user erasure."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.functions.dates import utc_date
from tierworks.jobs.replay import (
    LANDING_CUTOFF,
    DEFAULT_AUDIT,
    SILVER_CUTOFF,
    LandingReplay,
    union_source_reports,
    create_empty_lakehouse,
    split_into_batches,
    create_lakehouse_with_history,
)
from tierworks.layers import gold
from tierworks.layers.audit import Audit
from tierworks.layers.silver import TimestampRule, conform_imported_records
from tierworks.operators.counting import count_rows_and_distinct
from tierworks.operators.frames import union_tagged
from tierworks.plans.accounting import compute_table_stats, get_table_stats
from tierworks.plans.corrections import backfill, rollback_run
from tierworks.plans.erasure import erase_users
from tierworks.plans.ingest import ingest
from tierworks.plans.lakehouse import Lakehouse
from tierworks.plans.medallion import run_medallion
from tierworks.plans.publish import rebuild_gold
from tierworks.plans.upkeep import compact, remove_replayed_loads
from tierworks.schemas import BIGINT, SOURCES, TIME_FIELD, TIMESTAMP, Source, columns
from tierworks.session import materialize, run_concurrently
from tierworks.sources.batches import drain
from tierworks.sources.dataset import read_erasure_requests, read_lines, read_records
from tierworks.sources.lines import Load
from tierworks.sources.table import APPEND
from tierworks.streaming.tables import follow_silver

_DAY = timedelta(days=1)

# Fixed defaults keep the jobs reproducible: the correction run's audit metadata and the stricter backfill rule.
CORRECTION_AUDIT = replace(DEFAULT_AUDIT, run_time=DEFAULT_AUDIT.run_time + _DAY)
BACKFILL_TIMESTAMP_RULE = TimestampRule(
    datetime(2020, 1, 1, tzinfo=timezone.utc),
    CORRECTION_AUDIT.run_time,
    decimal_seconds=True,
)


def object_store_append(
    spark: SparkSession, data_dir: str, cutoff: datetime = SILVER_CUTOFF
) -> DataFrame:
    """Count silver rows visible to batch and stream readers as the second append is interrupted and retried twice."""
    lake = create_empty_lakehouse(spark)
    schema = columns(silver_ingestion_time=TIMESTAMP, user_id=BIGINT)

    def capture_reader_snapshots(source: Source) -> DataFrame:
        silver = lake.silver(source)
        sink_name = f"{source.table}_received"
        sink = lake.table(f"state/{sink_name}", schema)
        first_batch, second_batch = split_into_batches(
            conform_imported_records(read_records(spark, data_dir, source), source),
            "silver_ingestion_time",
            cutoff,
        )
        interrupted_append = partial(silver.stage, APPEND, second_batch, "second")
        retry_append = partial(silver.append, second_batch, "second")

        def write_to_sink(stream: DataFrame) -> None:
            drain(stream.select(*schema.names), lake.checkpoint(sink_name), sink.append)

        snapshots = {}
        for stage_no, write in enumerate(
            [
                partial(silver.append, first_batch, "first"),
                interrupted_append,
                retry_append,
                retry_append,
            ],
            start=1,
        ):
            write()
            follow_silver(lake, sink_name, [source], write_to_sink, [sink])
            rows_by_reader = {
                "table": silver.entry.read().select(*schema.names),
                "stream": sink.read(),
            }
            snapshots[stage_no] = union_tagged("reader", rows_by_reader)
        return union_tagged("stage_no", snapshots)

    group_columns = ["stage_no", "source", "reader", "silver_ingestion_time"]
    return count_rows_and_distinct(
        union_source_reports(spark, capture_reader_snapshots), group_columns, "user_id"
    ).toDF(*group_columns, "records", "users")


def medallion_upkeep_by_name(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoff: datetime = LANDING_CUTOFF,
) -> DataFrame:
    """Compute stats for all ten tables by SQL catalog name after each stage: load, repair, compaction, second load."""
    lake = create_lakehouse_with_history(spark, data_dir, SOURCES)
    landing = LandingReplay(spark, data_dir, SOURCES, [cutoff])
    catalog_names = {
        table_key: entry.name for table_key, entry in lake.catalog_entries().items()
    }

    def load_next_batch(run_time: datetime) -> None:
        landing.deliver_next()
        run_medallion(spark, landing.root, lake, replace(audit, run_time=run_time))

    def repair() -> None:
        run_concurrently(
            spark,
            [partial(remove_replayed_loads, lake.silver(source)) for source in SOURCES],
        )
        rebuild_gold(lake, replace(audit, run_time=cutoff))

    def compact_silver() -> None:
        run_concurrently(
            spark, [partial(compact, lake.silver(source)) for source in SOURCES]
        )

    stats_by_stage = {}
    for stage_no, run_stage in enumerate(
        [
            partial(load_next_batch, cutoff),
            repair,
            compact_silver,
            partial(load_next_batch, audit.run_time),
        ],
        1,
    ):
        run_stage()
        stats_by_stage[stage_no] = compute_table_stats(
            {
                table_key: spark.sql(f"SELECT * FROM {name}")
                for table_key, name in catalog_names.items()
            }
        )
    return union_tagged("stage_no", stats_by_stage)


def medallion_load_rollback(
    spark: SparkSession,
    data_dir: str,
    audit: Audit = DEFAULT_AUDIT,
    cutoffs: Sequence[datetime] = (LANDING_CUTOFF - _DAY, LANDING_CUTOFF),
    run_no: int = 2,
) -> DataFrame:
    """Return each table's row count after three runs, after rolling one back, and after reloading its files."""
    lake = create_empty_lakehouse(spark)
    landing = LandingReplay(spark, data_dir, SOURCES, cutoffs, whole_files=True)
    run_times = [*cutoffs, audit.run_time]
    correction_audit = replace(audit, run_time=audit.run_time + _DAY)
    for run_time in run_times:
        landing.deliver_next()
        run_medallion(spark, landing.root, lake, replace(audit, run_time=run_time))
    counts_before = _get_row_counts(lake, "rows_before")
    rollback_run(lake, landing.root, run_times[run_no - 1], correction_audit)
    counts_after = _get_row_counts(lake, "rows_after")
    run_medallion(spark, landing.root, lake, correction_audit)
    return counts_before.join(counts_after, ["layer", "table_name"]).join(
        _get_row_counts(lake, "rows_reloaded"), ["layer", "table_name"]
    )


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 3),
    last: date = date(2024, 3, 4),
    rule: TimestampRule = BACKFILL_TIMESTAMP_RULE,
    audit: Audit = CORRECTION_AUDIT,
) -> DataFrame:
    """Ingest daily loads, backfill ``first`` through ``last`` with a new rule, and return all validation results."""
    lake = create_empty_lakehouse(spark)

    def to_utc_datetime(day: date, hour: int = 0) -> datetime:
        return datetime.combine(day, time(hour), timezone.utc)

    def ingest_and_backfill(source: Source) -> DataFrame:
        lines = read_lines(spark, data_dir, source)
        arrival_date = utc_date("arrived_at")
        for (day,) in sorted(lines.select(arrival_date).distinct().collect()):
            ingest(
                lake,
                source,
                Load.of(lines.where(arrival_date == day)),
                replace(audit, run_time=to_utc_datetime(day, hour=6)),
            )
        backfill(
            lake,
            source,
            to_utc_datetime(first),
            to_utc_datetime(last + _DAY),
            rule,
            audit,
        )

        output_columns = [
            "bronze_ingestion_time",
            "id",
            "uid",
            "user_id",
            TIME_FIELD,
            "silver_ingestion_time",
        ]
        valid_df = (
            lake.silver(source)
            .read()
            .select(F.lit("good").alias("verdict"), *output_columns)
        )
        rejected_df = (
            lake.quarantine(source)
            .read()
            .selectExpr("reason AS verdict", "bronze_ingestion_time")
        )
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)

    return union_source_reports(spark, ingest_and_backfill)


def user_erasure(
    spark: SparkSession, data_dir: str, audit: Audit = DEFAULT_AUDIT
) -> DataFrame:
    """Return each table's row count before and after applying erasure requests, with the updated gold totals."""
    lake = create_lakehouse_with_history(spark, data_dir, SOURCES)
    landing = LandingReplay(spark, data_dir, SOURCES)
    landing.deliver_next()
    run_medallion(spark, landing.root, lake, audit)
    counts_before = materialize(_get_row_counts(lake, "rows_before"))
    erase_users(lake, read_erasure_requests(spark, data_dir), audit)

    sum_columns = {
        gold.PARTNERSHIPS: "purchases_per_user_id",
        gold.DEVICE_RANKING: "rank",
    }
    totals = {
        spec.name: lake.gold(spec)
        .read()
        .selectExpr(f"coalesce(sum({column}), 0) AS total_after")
        for spec, column in sum_columns.items()
    }
    row_counts = counts_before.join(
        _get_row_counts(lake, "rows_after"), ["layer", "table_name"]
    )
    return row_counts.join(
        union_tagged("table_name", totals), "table_name", "left"
    ).select(*row_counts.columns, "total_after")


def _get_row_counts(lake: Lakehouse, name: str) -> DataFrame:
    return get_table_stats(lake).select(
        "layer", "table_name", F.col("row_count").alias(name)
    )
