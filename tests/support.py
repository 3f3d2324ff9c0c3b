"""Test helpers for building small inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext

from tierworks import Audit
from tierworks.operators.frames import create_local_df
from tierworks.operators.skew import MIN_ROWS_SETTING
from tierworks.schemas import INGESTION_TIMES_SCHEMA, LANDING_LINES_SCHEMA, columns


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


AUDIT = Audit(utc(2024, 3, 5, 6))
FORCE_SKEW_HANDLING_CONF = {
    MIN_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Pacific/Pago_Pago"}


def records(spark, source, rows):
    """Create a silver DataFrame from dicts. Ingestion times default to 2024-01-01 UTC and other fields to null."""
    schema = columns(source.declared, INGESTION_TIMES_SCHEMA)
    defaults = dict.fromkeys(INGESTION_TIMES_SCHEMA.names, utc(2024, 1, 1))
    return create_local_df(
        spark, [tuple(map((defaults | row).get, schema.names)) for row in rows], schema
    )


def lines(spark, raw_lines, file_name="a.json"):
    """Create a DataFrame of numbered lines for a single landing file."""
    rows = [
        (file_name, line_no, utc(2024, 3, 2), raw_line)
        for line_no, raw_line in enumerate(raw_lines, start=1)
    ]
    return create_local_df(spark, rows, LANDING_LINES_SCHEMA)


def write_landing_file(path, *items):
    """Write a landing file with one line per item. Dicts are serialized as JSON and strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{item if isinstance(item, str) else json.dumps(item)}\n" for item in items
        )
    )


def collect_multiset(df, *column_names):
    """Collect rows into a Counter, optionally selecting columns. Keys are tuples, or scalars for a single column."""
    rows = (df.select(*column_names) if column_names else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def list_parquet_files(location):
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_stage_shuffle_rows(df):
    """Execute the DataFrame and return the row count of each shuffle feeding the final stage."""
    df.collect()
    adaptive_plan = df._jdf.queryExecution().executedPlan()
    stages = adaptive_plan.executedPlan().plan().collectLeaves()
    return [
        stages.apply(i).getRuntimeStatistics().rowCount().get()
        for i in range(stages.size())
    ]


def count_shuffle_write_records(spark, action):
    """Run an action and return the total number of shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, action)
    )


def get_stage_metrics(spark, action):
    """Run an action and return the Spark metrics for each stage."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        stage_id = (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )
        jvm_context.listenerBus().waitUntilEmpty()
        return stage_id

    start_stage_id = run_marker_stage()
    action()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = range(start_stage_id, run_marker_stage())
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(actual, sql, data_dir):
    """Assert that an Arrow table matches a DuckDB query's columns, types and rows, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected[:3]}, missing rows: {missing[:3]}"


def _get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


def _arrow_to_multiset(table):
    def normalize_column(column):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64()).to_pylist()
        if pa.types.is_date(column.type):
            return column.cast(pa.int32()).to_pylist()
        if pa.types.is_floating(column.type):
            return [value and float(f"{value:.12g}") for value in column.to_pylist()]
        return column.to_pylist()

    return Counter(zip(*map(normalize_column, table.columns), strict=True))
