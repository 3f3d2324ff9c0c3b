"""Tests that backfills, rollbacks and erasures change only targeted data and are restartable. All data is synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    AUDIT,
    collect_multiset,
    lines,
    list_parquet_files,
    session_settings,
    utc,
)
from tierworks import DEVICE, Audit
from tierworks.layers import gold
from tierworks.layers.silver import TimestampRule
from tierworks.plans.corrections import backfill, rollback_run
from tierworks.plans.ingest import ingest, replay_quarantine
from tierworks.plans.upkeep import compact
from tierworks.sources.lines import Load
from tierworks.sources.storage import Storage

ERASED_USER_ID = 987_654_321_012


def interrupt_before_commit(monkeypatch, path_fragment, action):
    """Run an action and inject a failure just before it commits a write to a path containing ``path_fragment``."""
    original_move = Storage.move

    def failing_move(storage, source, target):
        if path_fragment in target:
            raise OSError("power cut")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Storage, "move", failing_move)
        action()


def find_files_containing_user(lake, user_id):
    return {
        path
        for path in list_parquet_files(lake.root)
        if str(user_id) in str(pq.ParquetFile(path).read().to_pylist())
    }


def test_backfill_rewrites_only_the_selected_load(spark, lake, monkeypatch):
    raw_lines = [
        '{"id": 1, "dt_current_timestamp": 1709336140.290}',
        '{"id": 2, "dt_current_timestamp": 5}',
        "{}",
        "{x",
    ]
    for day in (1, 2, 3):
        ingest(
            lake,
            DEVICE,
            Load.of(lines(spark, raw_lines), f"day-{day}"),
            Audit(utc(2024, 3, day)),
        )
    tables = [lake.silver(DEVICE), lake.quarantine(DEVICE)]
    rule = TimestampRule(utc(2020, 1, 1), decimal_seconds=True)
    unaffected_paths = [
        {path for path in table.paths() if not path.endswith("day-2")}
        for table in tables
    ]

    def run_backfill():
        backfill(lake, DEVICE, utc(2024, 3, 2), utc(2024, 3, 3), rule, AUDIT)

    interrupt_before_commit(monkeypatch, "/quarantine/", run_backfill)
    run_backfill()
    silver_df, quarantine_df = (
        table.read().where("day(bronze_ingestion_time) = 2") for table in tables
    )
    assert collect_multiset(silver_df, "id", "dt_current_timestamp") == {
        (1, 1_709_336_140_290): 1,
        (None, None): 1,
    }
    assert collect_multiset(quarantine_df, "raw_line", "reason") == {
        (raw_lines[1], "bad_time"): 1,
        ("{x", "malformed"): 1,
    }
    for table, paths in zip(tables, unaffected_paths, strict=True):
        assert paths < set(table.paths()) and table.read().count() == 6


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_overwrite_uses_zstd_unless_session_codec_is_set(spark, lake, settings, codec):
    df = spark.range(3).coalesce(1)
    with session_settings(spark, settings):
        lake.table("state/numbers", df.schema).overwrite(df)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in list_parquet_files(lake.root)
    } == {codec}
