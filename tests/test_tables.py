"""Tests for table storage: atomic writes, versioning, commit labels, upserts and catalog registration."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AUDIT,
    collect_multiset,
    list_parquet_files,
    records,
    session_settings,
    utc,
)
from tierworks import DEVICE, Audit, Lakehouse
from tierworks.layers import gold
from tierworks.plans.dimensions import current_table, upsert_current
from tierworks.plans.publish import publish, publish_gold, register_gold
from tierworks.schemas import BIGINT, SOURCES, columns
from tierworks.session import tuned, new_scratch_path
from tierworks.sources.keyed import KeyedTable
from tierworks.sources.storage import Storage


@pytest.fixture
def numbers(lake):
    return lake.table("numbers", columns(id=BIGINT))


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).where(
        F.when(F.col("id") < 99, True).otherwise(F.raise_error("stop"))
    )


def test_table_is_empty_before_first_write(numbers):
    assert numbers.read().dtypes == [("id", "bigint")]
    assert numbers.read().count() == 0


def test_every_version_stays_readable(spark, numbers):
    numbers.append(spark.range(2))
    numbers.append(spark.range(1))
    numbers.overwrite(numbers.read().select((F.col("id") + 10).alias("id")))
    numbers.append(spark.range(1))
    assert [collect_multiset(numbers.read(version)) for version in range(5)] == [
        {},
        {0: 1, 1: 1},
        {0: 2, 1: 1},
        {10: 2, 11: 1},
        {10: 2, 11: 1, 0: 1},
    ]


def test_labeled_append_is_idempotent_after_overwrite(spark, numbers):
    first_commit = numbers.append(spark.range(2), "monday")
    numbers.overwrite(numbers.read())
    assert numbers.append(spark.range(5), "monday") == first_commit
    assert numbers.read().count() == 2


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, numbers, write):
    numbers.append(spark.range(3))
    with pytest.raises(Exception, match="stop"):
        getattr(numbers, write)(create_failing_df(spark), "retried")
    assert numbers.read().count() == 3
    getattr(numbers, write)(spark.range(5), "retried")
    assert numbers.read().count() == {"append": 8, "overwrite": 5}[write]


def test_write_with_pending_marker_is_uncommitted(spark, numbers):
    incomplete_commit = numbers.append(spark.range(3), "load")
    numbers.storage.make_folder(
        incomplete_commit.folder.replace("/commit-", "/.commit-")
    )
    assert numbers.read().count() == 0
    numbers.append(spark.range(3), "load")
    assert numbers.read().count() == 3


def test_append_rejects_schema_mismatch_and_unsafe_labels(spark, numbers):
    with pytest.raises(ValueError, match="id:bigint"):
        numbers.append(spark.range(1).select(F.col("id").cast("int")))
    with pytest.raises(ValueError, match="label"):
        numbers.append(spark.range(1), "../elsewhere")


def test_replacing_one_file_preserves_other_files(spark, numbers):
    commit = numbers.append(spark.range(3, numPartitions=3))
    first_file = min(numbers.storage.data_files(commit.folder)).path
    numbers.replace([first_file], spark.range(7, 8))
    assert collect_multiset(numbers.read()) == {7: 1, 1: 1, 2: 1}
    assert collect_multiset(numbers.read(commit.number)) == {0: 1, 1: 1, 2: 1}


def test_lists_obsolete_paths_without_deleting_them(spark, numbers):
    first_commit = numbers.overwrite(spark.range(1))
    second_commit = numbers.overwrite(spark.range(2))
    as_of_time = datetime.now(timezone.utc)
    third_commit = numbers.replace([second_commit.folder], spark.range(3))
    assert (numbers.version_at(utc(2000, 1, 1)), numbers.version_at(as_of_time)) == (
        0,
        second_commit.number,
    )
    assert numbers.obsolete_paths(0) == []
    assert numbers.obsolete_paths(second_commit.number) == [first_commit.folder]
    assert numbers.obsolete_paths(third_commit.number) == [
        first_commit.folder,
        second_commit.folder,
    ]
    assert numbers.read(first_commit.number).count() == 1


def test_obsolete_paths_lists_failed_write_before_its_marker(spark, numbers):
    with pytest.raises(Exception, match="stop"):
        numbers.overwrite(create_failing_df(spark), "lost")
    version = numbers.overwrite(spark.range(1)).number
    names = [path.rpartition("/")[2] for path in numbers.obsolete_paths(version)]
    assert names == [
        "commit-00000001-overwrite-lost",
        ".commit-00000001-overwrite-lost",
    ]


def test_upsert_stores_one_row_per_key(spark, lake):
    table = lake.table("totals", columns(id=BIGINT, total=BIGINT))
    totals = KeyedTable(
        table, lambda df: df.groupBy("id").agg(F.sum("total").alias("total"))
    )
    expected = Counter()
    for batch_index, ids in enumerate(
        [range(20_000), range(3), range(19_999, 20_001), range(1)]
    ):
        batch_df = spark.range(ids.start, ids.stop).withColumn(
            "total", F.lit(1).cast(BIGINT)
        )
        totals.upsert(batch_df, f"batch-{batch_index}")
        commit = totals.upsert(batch_df, f"batch-{batch_index}")
        expected.update(ids)
        assert (
            collect_multiset(totals.read())
            == collect_multiset(spark.read.parquet(commit.folder))
            == dict.fromkeys(expected.items(), 1)
        )


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_current_table_files_contain_one_row_per_uid(spark, lake, source):
    for timestamp in (2, 3, 1):
        rows = [
            {"uid": uid, "dt_current_timestamp": timestamp}
            for uid in ("a", "a", f"b{timestamp}")
        ]
        upsert_current(lake, source, records(spark, source, rows), f"batch-{timestamp}")
    stored_df = spark.read.parquet(*current_table(lake, source).table.paths())
    assert collect_multiset(stored_df, "uid", "dt_current_timestamp") == {
        ("a", 3): 1,
        ("b1", 1): 1,
        ("b2", 2): 1,
        ("b3", 3): 1,
    }


def test_append_moves_only_commit_marker(spark, numbers, monkeypatch):
    destinations, original_move = [], Storage.move
    monkeypatch.setattr(
        Storage,
        "move",
        lambda *args: destinations.append(args[2]) or original_move(*args),
    )
    commit = numbers.append(spark.range(9))
    assert destinations == [f"{commit.folder}/_replaces.json"]


def test_failed_publish_leaves_all_gold_catalog_tables_on_previous_run(
    spark, lake, monkeypatch
):
    silver_dfs = [records(spark, source, [{"user_id": 1}]) for source in SOURCES]
    publish_gold(lake, *silver_dfs, AUDIT)
    failing_df = gold.wide_table(*silver_dfs).withColumn(
        "model", F.raise_error("stop").cast("string")
    )
    monkeypatch.setattr(gold, "wide_table", lambda *_: failing_df)
    with pytest.raises(Exception, match="stop"):
        publish_gold(lake, *silver_dfs, Audit())
    register_gold(lake)
    for spec in gold.GOLD_TABLES:
        assert collect_multiset(
            spark.table(lake.gold(spec).name),
            F.col("gold_ingestion_time") == AUDIT.run_time,
        ) == {True: 1}


def test_catalog_reader_sees_consistent_snapshot(spark, lake):
    def create_devices_by_day(*timestamps_ms):
        return gold.devices_by_day(
            records(
                spark, DEVICE, [{"dt_current_timestamp": ms} for ms in timestamps_ms]
            )
        )

    table = lake.gold(gold.DEVICES)
    publish(lake, gold.DEVICES, create_devices_by_day(0, 86_400_000, None), AUDIT)
    snapshot_df = spark.table(table.name)
    with pytest.raises(Exception, match="stop"):
        publish(
            lake,
            gold.DEVICES,
            create_devices_by_day(0).withColumn(
                "model", F.raise_error("stop").cast("string")
            ),
            AUDIT,
        )
    assert collect_multiset(table.read(), "day") == {1: 1, 2: 1, None: 1}

    publish(lake, gold.DEVICES, create_devices_by_day(172_800_000), Audit())
    assert collect_multiset(table.read(), "day") == {3: 1}
    assert collect_multiset(snapshot_df, "day") == {1: 1, 2: 1, None: 1}


def test_reads_during_overwrites_never_mix_versions(spark, lake):
    def overwrite(size):
        ranking_df = spark.range(size, numPartitions=4).selectExpr(
            "id AS user_id", f"{size}L AS device_count", "1 AS rank"
        )
        publish(lake, gold.DEVICE_RANKING, ranking_df, AUDIT)

    overwrite(100)
    observed_counts = set()
    with ThreadPoolExecutor(1) as executor:
        futures = [executor.submit(overwrite, size) for size in (200, 300, 400)]
        while not futures[-1].done():
            observed_counts.add(
                tuple(
                    collect_multiset(
                        lake.gold(gold.DEVICE_RANKING).read(), "device_count"
                    ).items()
                )
            )
    assert [future.exception() for future in futures] == [None] * 3
    assert observed_counts and observed_counts <= {
        ((size, size),) for size in (100, 200, 300, 400)
    }


def test_gold_tables_have_schema_and_partitioning_before_first_write(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "it's a lake"))
    register_gold(lake)
    register_gold(lake)
    for spec in gold.GOLD_TABLES:
        table = lake.gold(spec)
        assert table.read().schema == spec.schema
        assert table.read().count() == 0
        assert (
            tuple(
                c.name for c in spark.catalog.listColumns(table.name) if c.isPartition
            )
            == spec.partition_by
        )


def test_reregistering_table_does_not_rewrite_files(spark, lake):
    publish(
        lake,
        gold.DEVICES,
        gold.devices_by_day(records(spark, DEVICE, [{}, {"dt_current_timestamp": 0}])),
        AUDIT,
    )
    files_before = list_parquet_files(lake.root)
    table = lake.gold(gold.DEVICES)
    table.unregister()
    assert not spark.catalog.tableExists(table.name)
    table.register()
    table.register()
    assert collect_multiset(table.read(), "year") == {1970: 1, None: 1}
    assert list_parquet_files(lake.root) == files_before


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


def test_tuning_respects_existing_session_config_and_reverts_on_exit(spark):
    with session_settings(spark, {"chosen": "1"}), tuned(
        spark, {"chosen": 2, "open": 3}
    ):
        assert (spark.conf.get("chosen"), spark.conf.get("open")) == ("1", "3")
    assert spark.conf.get("open", None) is None
