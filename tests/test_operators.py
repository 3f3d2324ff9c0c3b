"""Tests for skew-aware operators: correctness against brute force, and partition balance with hot keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_multiset,
    get_executed_plan,
    get_final_stage_shuffle_rows,
    session_settings,
)
from tierworks.operators.components import connected_components
from tierworks.operators.frames import create_local_df
from tierworks.operators.joins import fanout_join, lookup_join, with_group_totals
from tierworks.operators.ranking import number_rows, rank_by_count, filter_top_ranks
from tierworks.operators.skew import MIN_ROWS_SETTING, find_hot_keys
from tierworks.operators.timeline import (
    Timeline,
    as_of_join,
    lead_value,
    position,
    lag_value,
)
from tierworks.schemas import BIGINT, columns

pytestmark = pytest.mark.usefixtures("split_small_keys")


def create_bigint_df(spark, column_names, rows):
    return create_local_df(
        spark, rows, columns(**dict.fromkeys(column_names.split(), BIGINT))
    )


def generate_skewed_key(rng):
    return rng.choices([1, 2, None, rng.randrange(30)], [8, 3, 1, 8])[0]


def get_max_partition_share(df):
    partition_sizes = collect_multiset(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_key_split_count_scales_with_row_count(spark):
    df = spark.range(3200).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1200 THEN -2 ELSE id END AS key"
    )
    splits_by_key = find_hot_keys(df, "key").pieces
    assert set(splits_by_key) == {-1, -2}
    assert splits_by_key[-1] >= 4 * splits_by_key[-2]


def test_sampling_finds_hot_keys_and_slice_boundaries_in_large_input(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id AS time"
    )
    with session_settings(spark, {MIN_ROWS_SETTING: "250000"}):
        assert find_hot_keys(df, "key").pieces in ({-1: 4}, {-1: 5})
        slice_counts_df = (
            Timeline(df, "key", "time")
            .slice(df)
            .where("key = -1")
            .groupBy("_slice")
            .count()
        )
    assert max(collect_multiset(slice_counts_df, "count")) < 350_000


@pytest.mark.parametrize("seed", range(3))
def test_fanout_join_emits_each_matching_pair_once(spark, seed):
    rng = random.Random(seed)
    left_rows, right_rows = (
        [(generate_skewed_key(rng), rng.randrange(20)) for _ in range(size)]
        for size in (200, 90)
    )
    joined_df = fanout_join(
        create_bigint_df(spark, "key a", left_rows),
        create_bigint_df(spark, "key b", right_rows),
        "key",
    )
    assert collect_multiset(joined_df) == Counter(
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key and left_key is not None
    )


@pytest.mark.parametrize(("lefts", "rights"), [(400, 400), (20_000, 2), (2, 20_000)])
def test_fanout_join_distributes_hot_key_across_partitions(spark, lefts, rights):
    left_df = spark.range(lefts).selectExpr("1 AS key", "id AS a")
    right_df = spark.range(rights).selectExpr("1 AS key", "id")
    assert get_max_partition_share(fanout_join(left_df, right_df, "key")) < 0.35


def test_fanout_join_does_not_shuffle_unmatched_hot_key(spark):
    left_df = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS key", "id AS a")
    right_df = spark.range(1000, 3000).toDF("key")
    assert get_final_stage_shuffle_rows(fanout_join(left_df, right_df, "key")) == [
        2000,
        2000,
    ]


def test_fanout_join_shuffles_only_history_rows_matching_incremental_batch(spark):
    history_df = spark.range(5000).toDF("key")
    incremental_df = spark.range(4990, 5010).toDF("key")
    assert sorted(
        get_final_stage_shuffle_rows(fanout_join(history_df, incremental_df, "key"))
    ) == [10, 20]
    assert sorted(
        get_final_stage_shuffle_rows(fanout_join(incremental_df, history_df, "key"))
    ) == [10, 20]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, how):
    rng = random.Random(4)
    df = create_bigint_df(
        spark,
        "key a",
        [(generate_skewed_key(rng), rng.randrange(20)) for _ in range(300)],
    )
    lookup_df = create_bigint_df(
        spark, "key b", [(key, 7) for key in (None, 1, 3, 5, 99)]
    )
    assert collect_multiset(lookup_join(df, lookup_df, "key", how)) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_with_group_totals_adds_aggregates_to_each_row(spark):
    df = spark.range(1000).selectExpr("least(id, 2) AS key", "id")
    totals_df = with_group_totals(
        df, ["key"], "id", members=(F.sum, F.lit(1)), largest=(F.max, "id")
    )
    assert collect_multiset(totals_df, "key", "members", "largest") == {
        (0, 1, 0): 1,
        (1, 1, 1): 1,
        (2, 998, 999): 998,
    }


def test_ties_share_a_rank_and_leave_a_gap(spark):
    ranked_df = rank_by_count(
        create_bigint_df(spark, "user count", [(1, 3), (None, 2), (3, 2), (4, 1)]),
        "count",
    )
    assert set(collect_multiset(ranked_df, "user", "rank")) == {
        (1, 1),
        (None, 2),
        (3, 2),
        (4, 4),
    }


def test_rank_by_count_reuses_exchange(spark):
    counts_df = spark.range(1000).groupBy((F.col("id") % 77).alias("user")).count()
    assert "ReusedExchange" in get_executed_plan(rank_by_count(counts_df, "count"))


def test_filter_top_ranks_keeps_all_ties(spark):
    counts_df = spark.range(100).selectExpr(
        "nullif(id % 2, 0) AS team", "id", "if(id < 2, 9, 1) AS count"
    )
    assert collect_multiset(
        filter_top_ranks(counts_df, "count", ["team"], 1), "id"
    ) == {0: 1, 1: 1}
    assert collect_multiset(
        filter_top_ranks(counts_df, "count", ["team"], 2), "rank"
    ) == {1: 2, 2: 98}


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "599999 - id AS place", "md5(string(id)) AS ballast"
    )
    numbered_df = number_rows(df, ["place"], "number", after=10)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_multiset(
        numbered_df.groupBy(F.col("number") - F.col("place")).count()
    ) == {(11, 600_000): 1}


def test_timeline_scans_across_hot_key_slices(spark):
    times_by_key = {1: list(range(-900, 900, 3)), 2: [-(2**63), 5, 2**63 - 1]}
    df = create_bigint_df(
        spark,
        "key time",
        [(key, time) for key in times_by_key for time in times_by_key[key]],
    )
    time_col = F.col("time")
    timeline = Timeline(df, "key", "time")
    result_df = timeline.scan(
        timeline.slice(df),
        number=position(),
        before=lag_value(time_col),
        after=lead_value(time_col),
    )
    assert set(
        collect_multiset(result_df, "key", "time", "number", "before", "after")
    ) == {
        (key, time, i + 1, [None, *times][i], [*times, None][i + 1])
        for key, times in times_by_key.items()
        for i, time in enumerate(times)
    }


@pytest.mark.parametrize("seed", range(4))
def test_as_of_join_finds_the_latest_state(spark, seed):
    rng = random.Random(seed)

    def generate_events(count):
        times = [None, 50, 50, 50, *(rng.randrange(100) for _ in range(3 + 10 * seed))]
        return [
            (generate_skewed_key(rng), rng.choice(times), rng.randrange(9))
            for _ in range(count)
        ]

    def get_latest_state(key, time):
        if key is None or time is None:
            return None
        return max(
            (
                (t, value)
                for k, t, value in states
                if k == key and t is not None and t <= time
            ),
            default=None,
        )

    probes = generate_events(600)
    states = generate_events([8, 400][seed % 2])
    joined_df = as_of_join(
        create_bigint_df(spark, "key time a", probes),
        create_bigint_df(spark, "key time b", states),
        "key",
        "time",
        "state",
    )
    assert collect_multiset(joined_df) == Counter(
        (key, time, value, get_latest_state(key, time)) for key, time, value in probes
    )


@pytest.mark.usefixtures("many_small_tasks")
@pytest.mark.parametrize(
    ("key", "time"),
    [("1L", "id"), ("1L", "7L"), ("1L", "bigint(NULL)"), ("bigint(NULL)", "id")],
)
def test_as_of_join_balances_partitions_with_skewed_keys_and_timestamps(
    spark, key, time
):
    probes_df = spark.range(20_000).selectExpr(f"{key} AS key", f"{time} AS time", "id")
    joined_df = as_of_join(
        probes_df,
        create_bigint_df(spark, "key time b", [(1, 5, 0)]),
        "key",
        "time",
        "state",
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "state"
        ).collect()
    )
    assert max(partition_sizes.values()) < 0.35 * partition_sizes.total()


@pytest.mark.usefixtures("many_small_tasks")
@pytest.mark.parametrize("adaptive", [True, False])
def test_connected_components_handles_chains_stars_and_isolated_pairs(spark, adaptive):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 200), 300)
    star = list(range(1000, 1100))
    pair = [-(2**63), 2**63 - 1]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[-1], node) for node in star),
        tuple(pair),
        (7000, 7000),
    ]
    with session_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        components_df = connected_components(
            create_bigint_df(spark, "a b", edges + edges[:50]).repartition(8)
        )
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert collect_multiset(components_df) == Counter(expected)
