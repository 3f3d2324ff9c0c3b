"""End-to-end pipeline tests on the local filesystem. All records and malformed lines are synthetic."""

import json
import os
from datetime import date
from functools import partial

import pytest

from tests.support import AUDIT, collect_multiset, write_landing_file, lines
from tierworks import DEVICE, SUBSCRIPTION
from tierworks.cli import main
from tierworks.layers import gold
from tierworks.plans.accounting import ReconciliationError, reconcile, get_table_stats
from tierworks.plans.ingest import append_bronze, archive, ingest, promote_to_silver
from tierworks.sources.deliveries import restore_files
from tierworks.sources.lines import Load, capture_lines

EXPECTED_SIZES = {
    ("bronze", "devices"): 6,
    ("silver", "devices"): 5,
    ("quarantine", "devices"): 1,
    ("bronze", "subscriptions"): 4,
    ("silver", "subscriptions"): 3,
    ("quarantine", "subscriptions"): 1,
    ("gold", "obt"): 6,
    ("gold", "partnerships"): 2,
    ("gold", "devices_count_by_users"): 3,
    ("gold", "devices"): 5,
}


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing area"
    device_record = {"user_id": 1, "dt_current_timestamp": 1_617_847_200_000}
    write_landing_file(
        root / "device" / "a+b 100%.json",
        device_record,
        device_record,
        "",
        "{broken",
        {"user_id": 2},
    )
    write_landing_file(root / "device" / "night" / "b.json", {})
    write_landing_file(root / "device" / "c.json.tmp", device_record)
    write_landing_file(
        root / "device_exports" / "d.json", json.dumps([device_record], indent=2)
    )
    subscription_record = {"user_id": 1, "payment_method": "Card"}
    write_landing_file(
        root / "subscription" / "a.json",
        subscription_record,
        subscription_record,
        {"user_id": 3},
        {"dt_current_timestamp": "2021-04-08"},
    )
    return root


def get_row_counts(lake):
    return {
        (row.layer, row.table_name): row.row_count
        for row in get_table_stats(lake).collect()
    }


def read_file_contents(directory):
    return sorted(
        (path.name, path.read_bytes())
        for path in directory.rglob("*")
        if path.is_file()
    )


def test_unarchived_files_are_ingested_once_regardless_of_age(lake, landing):
    def load_new_files():
        lake.inbox(str(landing), DEVICE).drain(
            partial(ingest, lake, DEVICE, audit=AUDIT), files_per_load=1
        )
        return lake.silver(DEVICE).read().count()

    assert load_new_files() == load_new_files() == 4
    write_landing_file(landing / "device" / "restored.json", *[{}] * 100)
    os.utime(landing / "device" / "restored.json", (86_400, 86_400))
    assert load_new_files() == 104
    assert set(collect_multiset(lake.bronze(DEVICE).read(), "bronze_rows_written")) == {
        4,
        1,
        100,
    }


def test_empty_and_blank_files_are_archived_without_adding_rows(lake, tmp_path):
    inbox = lake.inbox(str(tmp_path), DEVICE)
    for file_name, raw_lines in {"empty.json": [], "blank.json": ["", " "]}.items():
        write_landing_file(tmp_path / "device" / file_name, *raw_lines)
        inbox.drain(partial(ingest, lake, DEVICE, audit=AUDIT))
    assert lake.bronze(DEVICE).read().count() == 0
    assert archive(lake, DEVICE, inbox) == 2
    assert not read_file_contents(tmp_path / "device")


def test_files_are_not_archived_before_rows_are_committed(lake, landing):
    def fail_write(load):
        raise OSError("disk full")

    inbox = lake.inbox(str(landing), DEVICE)
    with pytest.raises(Exception, match="disk full"):
        inbox.drain(fail_write)
    assert archive(lake, DEVICE, inbox) == 0
    inbox.drain(partial(append_bronze, lake, DEVICE, audit=AUDIT))
    assert archive(lake, DEVICE, inbox) == 2
    assert archive(lake, DEVICE, inbox) == 0


@pytest.mark.usefixtures("many_small_tasks")
def test_line_numbers_are_preserved_across_input_splits(spark, lake, tmp_path):
    for file_name in ("a.json", "b.json"):
        write_landing_file(
            tmp_path / "device" / file_name,
            *({"id": line_no} if line_no % 3 else "" for line_no in range(1, 3001)),
        )
    lake.inbox(str(tmp_path), DEVICE).drain(
        partial(append_bronze, lake, DEVICE, audit=AUDIT)
    )
    bronze_df = lake.bronze(DEVICE).read()
    assert len(bronze_df.inputFiles()) > 4
    assert collect_multiset(
        bronze_df.selectExpr("id = line_no", "bronze_rows_written")
    ) == {(True, 4000): 4000}


def test_restore_files_and_capture_lines_round_trip(spark, tmp_path):
    captured_df = lines(spark, ["one", "", "tw\ro", " é ", ""]).union(
        lines(spark, ["x"], "b.tmp")
    )
    restore_files(captured_df, str(tmp_path / "100% whole"))
    recaptured_df = capture_lines(spark, str(tmp_path / "100% whole"))
    assert collect_multiset(recaptured_df.drop("arrived_at")) == collect_multiset(
        captured_df.drop("arrived_at")
    )

    restore_files(captured_df, str(tmp_path / "pieces"), piece_lines=2)
    assert len(list((tmp_path / "pieces").rglob("a.json"))) == 3
    assert collect_multiset(
        capture_lines(spark, str(tmp_path / "pieces")), "raw_line"
    ) == collect_multiset(captured_df, "raw_line")


def test_line_numbers_are_preserved_when_file_is_restored_in_chunks(
    spark, lake, tmp_path
):
    raw_line_expr = "if(id IN (5, 100005), '{broken', '{}') AS raw_line"
    inbox = lake.inbox(str(tmp_path), DEVICE)
    restore_files(
        spark.range(1, 100_010).selectExpr(
            "'big.json' AS file_name", "id AS line_no", raw_line_expr
        ),
        inbox.folder,
    )
    inbox.drain(partial(ingest, lake, DEVICE, audit=AUDIT))
    assert collect_multiset(lake.quarantine(DEVICE).read(), "file_name", "line_no") == {
        ("big.json", 5): 1,
        ("big.json", 100_005): 1,
    }


def test_byte_order_mark_is_handled_consistently_for_files_and_captured_lines(
    spark, lake, tmp_path
):
    raw_lines = ['\ufeff{"id": 1}', '\ufeff{"id": 2}']
    write_landing_file(tmp_path / "device" / "a.json", *raw_lines)
    lake.inbox(str(tmp_path), DEVICE).drain(partial(ingest, lake, DEVICE, audit=AUDIT))
    ingest(lake, DEVICE, Load.of(lines(spark, raw_lines)), AUDIT)
    assert collect_multiset(lake.bronze(DEVICE).read(), "line_no", "id", "fault") == {
        (1, 1, None): 2,
        (2, None, "malformed"): 2,
    }


def test_reconcile_raises_on_row_count_mismatch(spark, lake):
    landing_df = lines(spark, ["{}", "", "{broken"])
    append_bronze(lake, SUBSCRIPTION, Load.of(landing_df), AUDIT)
    with pytest.raises(ReconciliationError):
        reconcile(lake, SUBSCRIPTION, landing_df)
    promote_to_silver(lake, SUBSCRIPTION, AUDIT)
    assert collect_multiset(reconcile(lake, SUBSCRIPTION, landing_df)) == {
        (date(2024, 3, 2), 3, 0, 1, 2, 1, 0, 1): 1
    }
    ingest(lake, SUBSCRIPTION, Load.of(landing_df), AUDIT)
    with pytest.raises(ReconciliationError):
        reconcile(lake, SUBSCRIPTION, landing_df)


def test_cli_end_to_end(spark, lake, landing, sample_dir, tmp_path, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    assert "payment_method" in run_cli("inspect", "fields", landing)
    report = json.loads(
        run_cli(
            "run",
            landing,
            lake.root,
            "--keep-files",
            "--run-time",
            "2024-03-05T23:00-03:00",
        )
    )
    assert report["silver_rows_added"] == {"device": 5, "subscription": 3}
    assert not (landing / "history").exists()
    assert (
        json.loads(run_cli("tidy", lake.root))["subscription"]["records_recovered"] == 1
    )

    assert "quarantine" in run_cli("audit", "sizes", lake.root)
    assert "missing_uid" in run_cli("audit", "rules", lake.root)
    run_cli("audit", "freshness", lake.root, "--output", tmp_path / "freshness")
    stale_df = spark.read.parquet(str(tmp_path / "freshness")).where("stale_groups > 0")
    assert collect_multiset(stale_df, "table_name", "silver_total", "gold_total") == {
        ("partnerships", 4, 3): 1
    }

    query = "SELECT date, count(*) AS pairs, (SELECT count(*) FROM vw_subscription) AS silver FROM obt GROUP BY date"
    run_cli("sql", lake.root, query, "--output", tmp_path / "answer")
    assert collect_multiset(spark.read.parquet(str(tmp_path / "answer"))) == {
        (date(2024, 3, 6), 6, 4): 1
    }

    assert json.loads(run_cli("follow", lake.root, "user_keys")) == {
        "up_to_date": ["user_keys"]
    }
    assert " 3|" in run_cli("sql", lake.root, "SELECT max(user_key) FROM user_keys")
    spark.catalog.setCurrentDatabase("default")

    assert "gold_partnerships: " in run_cli("jobs")
    assert "purchases_per_user_id" in run_cli("job", "gold_partnerships", sample_dir)
