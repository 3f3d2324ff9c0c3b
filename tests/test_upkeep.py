"""Tests that repairs, merges and refreshes are idempotent and modify only the affected data."""

from datetime import date, timedelta

import pytest

from tests.support import (
    AUDIT,
    collect_multiset,
    lines,
    list_parquet_files,
    records,
    utc,
)
from tierworks import DEVICE, SUBSCRIPTION, Audit, Lakehouse
from tierworks.layers import gold, silver
from tierworks.plans import dimensions, refresh, upkeep
from tierworks.plans.ingest import import_history, ingest, replay_quarantine
from tierworks.plans.publish import publish
from tierworks.plans.snapshots import PartnershipSnapshots
from tierworks.sources.lines import Load
from tierworks.sources.table import Table

DAY_MS = 86_400_000


def make_record_ingested_on(day, **fields):
    return {
        "bronze_ingestion_time": utc(2024, 1, day),
        "silver_ingestion_time": utc(2024, 1, day),
    } | fields


def test_compaction_merges_small_files_and_skips_large_files(spark, lake):
    table = lake.silver(SUBSCRIPTION)
    large_df = records(
        spark, SUBSCRIPTION, [{"uid": str(hash((i,)))} for i in range(5000)]
    ).coalesce(1)
    large_files = table.read_commits(
        [import_history(lake, SUBSCRIPTION, large_df, "large")]
    ).inputFiles()
    nightly_loads_df = records(
        spark,
        SUBSCRIPTION,
        [make_record_ingested_on(day, plan="") for day in (1, 1, 2, 3, 4, 5)],
    )
    import_history(lake, SUBSCRIPTION, nightly_loads_df, "nights", by_load=True)
    rows_before = collect_multiset(table.read())
    assert len(table.read().inputFiles()) >= 6

    assert upkeep.compact(table, target_bytes=80_000)
    assert len(table.read().inputFiles()) == 2
    assert set(large_files) < set(table.read().inputFiles())
    assert upkeep.compact(table, target_bytes=80_000) is None
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.table(f"{lake.database}.silver_subscriptions"))
        == rows_before
    )


@pytest.mark.parametrize("few_loads", [True, False])
def test_repair_rewrites_only_files_with_replayed_rows(
    spark, lake, monkeypatch, few_loads
):
    monkeypatch.setattr(upkeep, "fits_broadcast", lambda *_: few_loads)
    table = lake.silver(DEVICE)
    first_commit = import_history(
        lake,
        DEVICE,
        records(spark, DEVICE, [make_record_ingested_on(1, id=1)] * 2),
        "first",
    )
    replayed_row = make_record_ingested_on(
        1, id=1, silver_ingestion_time=utc(2024, 1, 2)
    )
    import_history(
        lake,
        DEVICE,
        records(
            spark,
            DEVICE,
            [replayed_row, replayed_row, make_record_ingested_on(2, id=1)],
        ).coalesce(1),
        "rerun",
    )

    assert upkeep.remove_replayed_loads(table)
    assert collect_multiset(table.read().selectExpr("day(silver_ingestion_time)")) == {
        1: 2,
        2: 1,
    }
    assert first_commit.folder in table.paths()
    assert collect_multiset(
        spark.newSession().table(f"{lake.database}.silver_devices")
    ) == collect_multiset(table.read())
    assert upkeep.remove_replayed_loads(table) is None


@pytest.mark.parametrize("small_load", [True, False])
def test_merge_inserts_each_new_record_once(spark, lake, monkeypatch, small_load):
    monkeypatch.setattr(silver, "fits_broadcast", lambda *_: small_load)
    import_history(
        lake,
        DEVICE,
        records(spark, DEVICE, [{"id": 1, "dt_current_timestamp": 5}] * 2),
        "history",
    )
    raw_lines = [
        '{"dt_current_timestamp": "5", "id": 1, "extra": 0}',
        '{"id": 2}',
        '{"id": 2, "uid": null}',
        "{}",
    ]
    assert collect_multiset(
        ingest(lake, DEVICE, Load.of(lines(spark, raw_lines)), AUDIT, only_unseen=True),
        "id",
    ) == {2: 1, None: 1}
    assert (
        ingest(
            lake, DEVICE, Load.of(lines(spark, raw_lines)), AUDIT, only_unseen=True
        ).count()
        == 0
    )
    assert lake.silver(DEVICE).read().count() == 4


def test_quarantine_replays_exactly_once_after_failure_between_table_writes(
    spark, lake, monkeypatch
):
    # Synthetic lines with invalid timestamps.
    raw_lines = [
        '{"dt_current_timestamp": "1970-01-02"}',
        '{"dt_current_timestamp": "1970-02-30"}',
    ]
    raw_lines += ['{"dt_current_timestamp": "1970-01-02", "id": "x"}']
    ingest(lake, SUBSCRIPTION, Load.of(lines(spark, raw_lines)), AUDIT)

    def fail_write(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", fail_write)
        replay_quarantine(lake, SUBSCRIPTION, AUDIT)
    assert replay_quarantine(lake, SUBSCRIPTION, AUDIT).count() == 1
    assert replay_quarantine(lake, SUBSCRIPTION, AUDIT).count() == 0
    assert collect_multiset(
        lake.silver(SUBSCRIPTION).read(), "dt_current_timestamp"
    ) == {DAY_MS: 1}
    assert set(
        collect_multiset(lake.quarantine(SUBSCRIPTION).read(), "line_no", "reason")
    ) == {(2, "bad_time"), (3, "malformed")}


def test_device_refresh_adds_files_only_to_affected_partitions(spark, lake):
    old_rows = [
        make_record_ingested_on(1, dt_current_timestamp=timestamp)
        for timestamp in (0, DAY_MS)
    ]
    new_rows = [
        make_record_ingested_on(2, dt_current_timestamp=timestamp)
        for timestamp in (0, 0, 2 * DAY_MS, None)
    ]
    first_commit = publish(
        lake, gold.DEVICES, gold.devices_by_day(records(spark, DEVICE, old_rows)), AUDIT
    )
    files_before = list_parquet_files(lake.root)

    for incoming_rows in (new_rows[:1], new_rows, new_rows):
        refresh.refresh_device_days(
            lake,
            records(spark, DEVICE, old_rows + incoming_rows),
            utc(2024, 1, 2),
            AUDIT,
        )
    assert collect_multiset(lake.gold(gold.DEVICES).read(), "day") == {
        1: 3,
        2: 1,
        3: 1,
        None: 1,
    }
    assert collect_multiset(
        lake.gold(gold.DEVICES).versions.read(first_commit.number), "day"
    ) == {1: 1, 2: 1}
    assert files_before < list_parquet_files(lake.root)
    assert "day=2" not in {
        path.parent.name for path in list_parquet_files(lake.root) - files_before
    }


def test_date_range_filter_prunes_partitions(spark, lake):
    devices_df = records(
        spark,
        DEVICE,
        [{"dt_current_timestamp": day * DAY_MS} for day in range(-3, 3)] + [{}],
    )
    publish(lake, gold.DEVICES, gold.devices_by_day(devices_df), AUDIT)
    for path in list_parquet_files(lake.root):
        if path.parent.name not in ("day=31", "day=1"):
            path.write_text("made unreadable for the test")
    filtered_df = gold.filter_date_range(
        lake.gold(gold.DEVICES).read(), date(1969, 12, 31), date(1970, 1, 1)
    )
    assert collect_multiset(filtered_df, "dt_current") == {
        date(1969, 12, 31): 1,
        date(1970, 1, 1): 1,
    }


def test_wide_table_refresh_appends_only_new_joined_rows(spark, lake):
    join_inputs = refresh.Sides(
        records(
            spark,
            DEVICE,
            [make_record_ingested_on(day, user_id=1) for day in (1, 1, 2)],
        ),
        records(
            spark,
            SUBSCRIPTION,
            [make_record_ingested_on(day, user_id=1) for day in (1, 2, 3)],
        ),
    )
    refresh.refresh_wide_table(lake, join_inputs, before=utc(2024, 1, 2))
    files_before = list_parquet_files(lake.root)
    for cutoff in (utc(2024, 1, 3), utc(2024, 1, 3), None, None, utc(2024, 1, 2)):
        refresh.refresh_wide_table(lake, join_inputs, cutoff)
    assert collect_multiset(
        refresh.incremental_wide_table(lake).read(), "refresh_no"
    ) == {1: 2, 2: 4, 3: 3}
    assert files_before < list_parquet_files(lake.root)


def test_late_record_splits_existing_status_period(spark, lake):
    def create_status_records(*events):
        return records(
            spark,
            SUBSCRIPTION,
            [
                {"uid": uid, "dt_current_timestamp": ts, "status": status}
                for uid, ts, status in events
            ],
        )

    initial_df = create_status_records(
        ("a", 1, "Active"), ("a", 9, "Active"), ("b", 4, None)
    )
    late_df = create_status_records(("a", 5, "Paused"))
    dimensions.merge_status_history(lake, initial_df, initial_df)
    assert dimensions.status_history(lake).read().count() == 2
    for _ in range(2):
        dimensions.merge_status_history(lake, initial_df.union(late_df), late_df)
        assert collect_multiset(
            dimensions.status_history(lake).read().drop("plan")
        ) == {
            ("a", 1, "Active", 1, 5, False): 1,
            ("a", 2, "Paused", 5, 9, False): 1,
            ("a", 3, "Active", 9, None, True): 1,
            ("b", 1, None, 4, None, True): 1,
        }


def test_user_surrogate_keys_are_stable_across_loads(spark, lake):
    devices_df = records(
        spark,
        DEVICE,
        [
            make_record_ingested_on(2, user_id=5),
            make_record_ingested_on(1, user_id=9),
            {},
        ],
    )
    subscriptions_df = records(
        spark,
        SUBSCRIPTION,
        [make_record_ingested_on(3, user_id=user_id) for user_id in (9, 2, 1, 1)],
    )
    for load_df in (devices_df, devices_df, subscriptions_df, subscriptions_df):
        dimensions.assign_user_keys(lake, load_df)
    assert collect_multiset(
        dimensions.user_keys(lake).read(), "user_id", "user_key"
    ) == {(9, 1): 1, (5, 2): 1, (1, 3): 1, (2, 4): 1}


def create_partnerships_snapshot(spark, day_offset, purchase_count):
    counts_df = gold.purchases_by_method(
        records(spark, SUBSCRIPTION, [{}] * purchase_count)
    )
    return gold.PARTNERSHIPS.stamp(
        counts_df, Audit(utc(2024, 1, 1) + timedelta(days=day_offset))
    )


def test_snapshots_are_overwritten_by_date_and_deleted_on_expiry(spark, lake):
    snapshots = PartnershipSnapshots(lake)
    snapshots.write(
        create_partnerships_snapshot(spark, 0, 1).union(
            create_partnerships_snapshot(spark, 1, 2)
        )
    )
    snapshots.write(create_partnerships_snapshot(spark, 1, 3))
    snapshots.write(create_partnerships_snapshot(spark, 30, 4))
    assert collect_multiset(snapshots.read(), "purchases_per_user_id") == {
        1: 1,
        3: 1,
        4: 1,
    }
    for _ in range(2):
        assert snapshots.expire(30) == []
        assert collect_multiset(snapshots.read(), "purchases_per_user_id") == {
            3: 1,
            4: 1,
        }
        assert sorted(path.parent.name for path in list_parquet_files(lake.root)) == [
            "date=2024-01-02",
            "date=2024-01-31",
        ]


def test_expired_files_from_previous_run_are_reported_but_not_deleted(spark, lake):
    PartnershipSnapshots(lake).write(create_partnerships_snapshot(spark, 0, 1))
    next_run_snapshots = PartnershipSnapshots(Lakehouse(spark, lake.root))
    next_run_snapshots.write(create_partnerships_snapshot(spark, 40, 2))
    (expired_path,) = next_run_snapshots.expire(30)
    assert expired_path.endswith("date=2024-01-01") and list_parquet_files(expired_path)
    assert collect_multiset(next_run_snapshots.read(), "purchases_per_user_id") == {
        2: 1
    }
