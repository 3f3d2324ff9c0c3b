"""Tests that streaming tables stay correct after batch replays, idle restarts, and silver compaction or repair."""

from pathlib import Path

import pytest

from tests.support import (
    AUDIT,
    collect_multiset,
    records,
    count_shuffle_write_records,
    utc,
)
from tierworks import DEVICE, SUBSCRIPTION, Lakehouse
from tierworks.plans.ingest import import_history
from tierworks.plans.publish import publish_gold
from tierworks.plans.upkeep import compact, remove_replayed_loads
from tierworks.session import run_concurrently
from tierworks.streaming.tables import build_streaming_tables

RECORD = {
    "id": 1,
    "uid": "a",
    "user_id": 1,
    "dt_current_timestamp": 4_102_444_799_000,
    "payment_method": "Card",
}
LATE_RECORD = RECORD | {"id": 2, "user_id": 2, "dt_current_timestamp": 0}
BATCHES = [[RECORD, {}], [RECORD, LATE_RECORD], [RECORD]]

# Table name -> (columns to check, expected value counts after all batches).
EXPECTED = {
    "partnerships": (
        ["payment_method", "purchases_per_user_id"],
        {("Card", 4): 1, (None, 1): 1},
    ),
    "devices_count_by_users": (
        ["user_id", "device_count", "rank"],
        {(1, 3, 1): 1, (2, 1, 2): 1, (None, 1, 2): 1},
    ),
    "devices_streamed": (["year"], {2099: 3, 1970: 1, None: 1}),
    "obt_streamed": (["user_id"], {1: 9, 2: 1}),
    "devices_current": (["uid", "user_id", "reports"], {("a", 1, 4): 1}),
    "subscriptions_current": (["uid", "user_id", "reports"], {("a", 1, 4): 1}),
    "status_history": (["uid", "valid_from_ms", "is_current"], {("a", 0, True): 1}),
    "user_keys": (["user_id", "user_key"], {(1, 1): 1, (2, 2): 1}),
    "daily_device_counts": (["records", "unique_records"], {(3, 1): 1, (1, 1): 2}),
}


def append_to_silver(lake, batch_index):
    for source in (DEVICE, SUBSCRIPTION):
        import_history(
            lake,
            source,
            records(lake.spark, source, BATCHES[batch_index]),
            f"batch-{batch_index}",
        )
        compact(lake.silver(source))


def remove_last_checkpoint_commit(lake):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    (commits_dir,) = Path(lake.root.removeprefix("file:")).glob(
        "progress/streams/*/commits"
    )
    last_commit = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_applies_each_batch_exactly_once(lake, name):
    table, (columns, expected) = (
        build_streaming_tables(lake, AUDIT)[name],
        EXPECTED[name],
    )
    assert table.read().count() == 0
    table.catch_up()
    for batch_index in range(len(BATCHES)):
        append_to_silver(lake, batch_index)
        table.catch_up()
        if batch_index == 1:
            remove_last_checkpoint_commit(lake)
    table.catch_up()
    assert collect_multiset(table.read(), *columns) == expected


def test_streams_do_not_double_count_after_full_refresh(lake):
    tables = {
        name: build_streaming_tables(lake, AUDIT)[name]
        for name in ("partnerships", "devices_count_by_users")
    }
    for batch_index in range(len(BATCHES)):
        append_to_silver(lake, batch_index)
        publish_gold(
            lake, lake.silver(DEVICE).read(), lake.silver(SUBSCRIPTION).read(), AUDIT
        )
        for table in tables.values():
            table.catch_up()
    for name, table in tables.items():
        columns, expected = EXPECTED[name]
        assert collect_multiset(table.read(), *columns) == expected


@pytest.mark.parametrize(
    "order", [(DEVICE, SUBSCRIPTION, DEVICE), (SUBSCRIPTION, DEVICE, DEVICE)]
)
def test_streaming_join_matches_rows_regardless_of_arrival_order(spark, lake, order):
    table = build_streaming_tables(lake, AUDIT)["obt_streamed"]
    for batch_index, source in enumerate(order):
        import_history(
            lake, source, records(spark, source, [RECORD]), f"batch-{batch_index}"
        )
        table.catch_up()
    assert table.read().count() == 2


@pytest.mark.parametrize("follows_before", [False, True])
def test_streaming_tables_match_silver_after_repair(spark, lake, follows_before):
    tables = build_streaming_tables(lake, AUDIT)
    replay_overrides = {
        "user_id": 1,
        "uid": "b",
        "silver_ingestion_time": utc(2024, 1, 2),
    }
    append_to_silver(lake, 0)
    for source in (DEVICE, SUBSCRIPTION):
        import_history(
            lake, source, records(spark, source, [RECORD | replay_overrides]), "rerun"
        )
    if follows_before:
        run_concurrently(spark, [table.catch_up for table in tables.values()])
    for source in (DEVICE, SUBSCRIPTION):
        assert remove_replayed_loads(lake.silver(source))
    for batch_index in (1, 2):
        append_to_silver(lake, batch_index)
        run_concurrently(spark, [table.catch_up for table in tables.values()])
    for name, (columns, expected) in EXPECTED.items():
        assert collect_multiset(tables[name].read(), *columns) == expected


def test_small_batch_shuffle_does_not_scale_with_history_size(spark, tmp_path):
    def measure_small_batch_shuffle(history_size):
        lake = Lakehouse(spark, str(tmp_path / str(history_size)))
        tables = build_streaming_tables(lake, AUDIT)
        tasks = [
            tables[name].catch_up for name in ("obt_streamed", "daily_device_counts")
        ]
        for batch_size in (history_size, 3):
            rows = [
                {"id": i, "user_id": i, "dt_current_timestamp": 0}
                for i in range(batch_size)
            ]
            for source in (DEVICE, SUBSCRIPTION):
                import_history(
                    lake, source, records(spark, source, rows), f"rows-{batch_size}"
                )
            shuffle_record_count = count_shuffle_write_records(
                spark, lambda: run_concurrently(spark, tasks)
            )
        return shuffle_record_count

    assert (
        0
        < measure_small_batch_shuffle(10_000)
        <= 1.5 * measure_small_batch_shuffle(1_000)
        < 200
    )
