"""Tests that sketch estimates stay within their error bounds and models outperform their baselines."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, connect_duckdb
from tierworks.analytics.models import score_held_out_users
from tierworks.jobs import estimates
from tierworks.jobs.terms_sql import ALL_RECORDS, RECORD_DAY
from tierworks.sources.dataset import read_device_and_subscription_records


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def supplied_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    )


def exact(data_dir, sql, num_key_columns):
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def test_approx_users_by_period_is_within_error_bounds(spark, data_dir):
    periods_sql = f"""
        SELECT grain, start, count(*), count(DISTINCT user_id) FROM (
            SELECT user_id, unnest(['day', 'month', 'all']) AS grain,
                unnest([day, date_trunc('month', day)::DATE, NULL]) AS start
            FROM (SELECT user_id, {RECORD_DAY} AS day FROM device_records) WHERE day IS NOT NULL)
        WHERE user_id IS NOT NULL GROUP BY ALL"""
    expected = exact(data_dir, periods_sql, 2)
    for row in estimates.approx_users_by_period(spark, data_dir).collect():
        record_count, user_count = expected.pop((row.grain, row.period_start))
        assert row.records == record_count
        assert abs(row.users_estimate - user_count) <= max(0.05 * user_count, 2)
    assert not expected


def test_approx_heavy_users_is_within_error_bounds(spark, data_dir):
    expected = exact(
        data_dir,
        "SELECT user_id, count(*) FROM device_records WHERE user_id IS NOT NULL GROUP BY 1",
        1,
    )
    counts = {user_id: count for (user_id,), (count,) in expected.items()}
    total = sum(counts.values())
    actual = estimates.approx_heavy_users(spark, data_dir).collect()
    assert {user_id for user_id, count in counts.items() if count >= 0.002 * total} <= {
        row.user_id for row in actual
    }
    for row in actual:
        assert row.total_rows == total
        assert counts[row.user_id] >= 0.001 * total
        assert abs(row.device_count_estimate - counts[row.user_id]) <= 0.001 * total


def test_approx_arrival_delay_is_within_error_bounds(spark, data_dir):
    monthly_delays_sql = f"""
        SELECT source, date_trunc('month', timezone('UTC', bronze_ingestion_time))::DATE,
            list(least(epoch_us(bronze_ingestion_time) // 1000 - dt_current_timestamp::HUGEINT, {2**63 - 1}))
        FROM {ALL_RECORDS} WHERE dt_current_timestamp IS NOT NULL GROUP BY ALL"""
    expected = exact(data_dir, monthly_delays_sql, 2)
    actual = estimates.approx_arrival_delay(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group_key, p) for group_key in expected for p in (50, 90, 99)
    )
    for row in actual:
        delays = np.array(expected[row.source, row.load_month][0], dtype=np.int64)
        quantile = row.percentile / 100
        assert row.records == len(delays) and row.delay_ms in delays
        assert np.mean(delays < row.delay_ms) <= quantile + 0.005
        assert np.mean(delays <= row.delay_ms) >= quantile - 0.005


def test_approx_partner_reach_is_within_error_bounds(spark, data_dir):
    def group_users_by(column, table):
        not_null_filter = f"{column} IS NOT NULL AND user_id IS NOT NULL"
        sql = f"SELECT {column}, list(user_id) FROM {table} WHERE {not_null_filter} GROUP BY 1"
        return {
            value: set(user_ids)
            for (value,), (user_ids,) in exact(data_dir, sql, 1).items()
        }

    users_by_method = group_users_by("payment_method", "subscription_records")
    users_by_platform = group_users_by("platform", "device_records")
    actual = estimates.approx_partner_reach(spark, data_dir).collect()
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        == len(users_by_method) * len(users_by_platform)
    )
    for method, platform, estimate in actual:
        tolerance = max(
            0.05 * max(len(users_by_method[method]), len(users_by_platform[platform])),
            1,
        )
        assert (
            estimate >= 0
            and abs(
                estimate - len(users_by_method[method] & users_by_platform[platform])
            )
            <= tolerance
        )


EXAMPLES_FROM_CLAUSE = "subscription_records WHERE status IS NOT NULL AND user_id IN (SELECT user_id FROM device_records)"


def test_every_held_out_offer_is_scored(spark, data_dir):
    offers_sql = f"""
        SELECT user_id, payment_method, payment_term, plan, count(*), count(*) FILTER (status = 'Active')
        FROM {EXAMPLES_FROM_CLAUSE} AND user_id % 5 = 0 GROUP BY ALL"""
    expected = exact(data_dir, offers_sql, 4)
    for row in estimates.subscription_active_model(spark, data_dir).collect():
        assert expected.pop(row[:4]) == (row.records, row.active_records)
        assert 0 < row.active_probability < 1
    assert not expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_model_outperforms_training_base_rate_on_held_out_users(spark, scale):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    scores_pdf = estimates.subscription_active_model(spark, dataset_dir).toPandas()
    ((base_rate,),) = exact(
        dataset_dir,
        f"SELECT avg((status = 'Active')::INT) FROM {EXAMPLES_FROM_CLAUSE} AND user_id % 5 != 0",
        1,
    )

    def log_loss(probability):
        inactive_records = scores_pdf.records - scores_pdf.active_records
        return -(
            scores_pdf.active_records * np.log(probability)
            + inactive_records * np.log(1 - probability)
        ).sum()

    assert log_loss(scores_pdf.active_probability) <= 0.95 * log_loss(base_rate)


def test_held_out_statuses_do_not_leak_into_training(spark, sample_dir):
    devices_df, subscriptions_df = read_device_and_subscription_records(
        spark, sample_dir
    )
    is_held_out = F.col("user_id") % 5 == 0
    perturbed_df = subscriptions_df.withColumn(
        "status", F.when(is_held_out, F.reverse("status")).otherwise(F.col("status"))
    )
    original_scores, perturbed_scores = (
        {
            row[:4]: row.active_probability
            for row in score_held_out_users(devices_df, df, is_held_out).collect()
        }
        for df in (subscriptions_df, perturbed_df)
    )
    assert original_scores == pytest.approx(perturbed_scores, abs=1e-6)


def test_user_segments_returns_features_for_every_user(spark, data_dir):
    user_features_sql = f"""
        SELECT user_id, count(*) FILTER (source = 'device'), count(*) FILTER (source = 'subscription') AS bought,
            coalesce(count(*) FILTER (status = 'Active') / nullif(bought, 0), 0)
        FROM {ALL_RECORDS} WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert collect_multiset(
        estimates.user_segments(spark, data_dir).drop("segment")
    ) == dict.fromkeys(exact(data_dir, user_features_sql, 4), 1)


def test_user_segments_have_low_within_cluster_variance(spark, supplied_dir):
    users_pdf = estimates.user_segments(spark, supplied_dir).toPandas()
    features = np.column_stack(
        [
            np.log1p(users_pdf.device_rows),
            np.log1p(users_pdf.subscription_rows),
            users_pdf.active_share,
        ]
    )
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), users_pdf.segment]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.9
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_users_by_period,
        estimates.approx_heavy_users,
        estimates.approx_arrival_delay,
        estimates.approx_partner_reach,
        estimates.subscription_active_model,
        estimates.user_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
