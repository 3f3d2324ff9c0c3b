"""Tests for report results on small, hand-verifiable datasets and for report query plans."""

import re
from datetime import date

import pytest

from tests.support import collect_multiset, get_executed_plan, records
from tierworks import DEVICE, SUBSCRIPTION
from tierworks.analytics import lifecycle, quality
from tierworks.jobs import inspection, reports
from tierworks.jobs.listing import get_available_jobs
from tierworks.layers import gold
from tierworks.sources.dataset import read_device_and_subscription_records

DAY_MS = 86_400_000


@pytest.fixture
def subscriptions(spark):
    events = [
        ("a", 0, "Basic", "Active"),
        ("a", 1, "Basic", "Active"),
        ("a", 2, "Family", "Active"),
        ("a", 40, "Family", "Cancelled"),
        ("b", 2, "Basic", "Paused"),
        ("b", 0, "Basic", "Active"),
        ("b", 3, "Basic", "Active"),
        ("b", 4, "Basic", "Paused"),
        (None, 0, "Basic", "Active"),
    ]
    rows = [
        {
            "uid": uid,
            "dt_current_timestamp": day * DAY_MS,
            "plan": plan,
            "status": status,
        }
        for uid, day, plan, status in events
    ]
    return records(spark, SUBSCRIPTION, rows * 2)


def test_status_transitions_ignore_plan_changes(subscriptions):
    assert set(collect_multiset(lifecycle.count_status_transitions(subscriptions))) == {
        (date(1970, 1, 1), "Active", "Paused", 2, 1),
        (date(1970, 1, 1), "Paused", "Active", 1, 1),
        (date(1970, 2, 1), "Active", "Cancelled", 1, 1),
    }


def test_daily_active_counts_reflect_plan_changes(subscriptions):
    assert set(collect_multiset(lifecycle.count_active_by_day(subscriptions))) == {
        ("Basic", date(1970, 1, 1), 2, 0, 2),
        ("Basic", date(1970, 1, 3), 0, 2, 0),
        ("Basic", date(1970, 1, 4), 1, 0, 1),
        ("Basic", date(1970, 1, 5), 0, 1, 0),
        ("Family", date(1970, 1, 3), 1, 0, 1),
        ("Family", date(1970, 2, 10), 0, 1, 0),
    }


def test_owner_changes_ignore_placeholder_and_null_serials(spark):
    rows = [
        {"serial_number": serial, "dt_current_timestamp": timestamp, "user_id": user_id}
        for serial in ("S1", "UNKNOWN", None)
        for timestamp, user_id in enumerate([1, None, 1, 2, 2, 1])
    ]
    assert set(
        collect_multiset(lifecycle.find_owner_changes(records(spark, DEVICE, rows)))
    ) == {("S1", 3, 1, 2), ("S1", 5, 2, 1)}


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    spellings = [
        "D\u00e9bito",
        "D\u00e9bito",
        " D\u00c9BITO",
        "De\u0301bito",
        "Debito",
        None,
    ]
    df = records(
        spark,
        SUBSCRIPTION,
        [{"payment_method": spelling} for spelling in spellings]
        + [{"plan": "d\u00e9bito"}],
    )
    assert set(
        collect_multiset(quality.find_spelling_variants(df, SUBSCRIPTION.categories))
    ) == {
        ("payment_method", " D\u00c9BITO", "D\u00e9bito", 1),
        ("payment_method", "De\u0301bito", "D\u00e9bito", 1),
    }


def test_null_rule_result_is_not_a_violation(spark):
    df = records(spark, DEVICE, [{"version": -1}, {"version": 3}, {}])
    violations_df = quality.count_rule_violations(
        df, {"negative_version": "version < 0"}
    )
    assert collect_multiset(violations_df) == {
        (date(2024, 1, 1), "negative_version", 3, 1): 1
    }


def test_gold_queries_prune_unused_columns(spark, sample_dir):
    def get_scanned_columns(df):
        return set(
            re.findall(
                r"FileScan parquet \[(.*?)\]",
                re.sub(r"#\d+L?", "", get_executed_plan(df)),
            )
        )

    devices_df, subscriptions_df = read_device_and_subscription_records(
        spark, sample_dir
    )
    assert get_scanned_columns(gold.purchases_by_method(subscriptions_df)) == {
        "payment_method"
    }
    assert get_scanned_columns(gold.device_ranking(devices_df)) == {"user_id"}
    assert get_scanned_columns(gold.wide_table(devices_df, subscriptions_df)) == {
        "user_id,manufacturer,model,platform,serial_number,version,build_number",
        "user_id,plan,status,payment_method,payment_term",
    }


READ_ONLY_JOBS = [
    job
    for job in get_available_jobs().values()
    if job.__module__ in (inspection.__name__, reports.__name__)
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, job):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
