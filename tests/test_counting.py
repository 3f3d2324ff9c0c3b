"""Tests that distinct counts are exact and task size stays bounded as the input grows."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, records, session_settings, get_stage_metrics
from tierworks.jobs.upkeep import object_store_append
from tierworks.operators.counting import count_rows_and_distinct
from tierworks.operators.skew import MIN_ROWS_SETTING
from tierworks.schemas import SOURCES


@pytest.mark.parametrize("size", [0, 600])
def test_counts_are_exact_with_nulls_and_a_hot_key(spark, size):
    user_id_expr = "CASE WHEN id % 7 = 0 OR id % 5 = 4 THEN NULL WHEN id % 2 = 0 THEN -1 ELSE id % 90 END AS user_id"
    df = spark.range(0, size, 1, 4).selectExpr(
        "nullif(id % 5, 0) AS load", user_id_expr
    )
    with session_settings(spark, {MIN_ROWS_SETTING: "50"}):
        actual = collect_multiset(count_rows_and_distinct(df, ["load"], "user_id"))
    assert actual == collect_multiset(
        df.groupBy("load").agg(F.count("*"), F.count_distinct("user_id"))
    )


def test_object_store_append_bounds_shuffle_records_per_task(spark, tmp_path):
    for source in SOURCES:
        df = records(spark, source, [{"user_id": user_id} for user_id in range(500)])
        df.coalesce(1).write.parquet(str(tmp_path / f"{source.name}_records.parquet"))
    with session_settings(spark, {MIN_ROWS_SETTING: "1000"}):
        result_df = object_store_append(spark, str(tmp_path))
        stages = get_stage_metrics(spark, result_df.collect)
    assert {(row.records, row.users) for row in result_df.collect()} == {(500, 500)}
    assert all(
        stage.shuffleReadRecords() <= 1000 * stage.numTasks() for stage in stages
    )
