"""Tests for shuffle write size when building gold tables."""

from pyspark.sql import functions as F

from tests.support import collect_multiset, records, session_settings, get_stage_metrics
from tierworks import DEVICE, SUBSCRIPTION
from tierworks.layers import gold
from tierworks.operators.skew import MIN_ROWS_SETTING


def test_gold_matches_baseline_with_fewer_shuffle_bytes(spark):
    def generate_records(source, *categorical_columns):
        category = F.pmod(F.hash("number"), F.lit(100)).cast("string")
        column_exprs = {"user_id": F.col("number")} | {
            name: F.md5(F.concat(F.lit(name), category)) for name in categorical_columns
        }
        template_df = F.broadcast(records(spark, source, [{}]))
        return (
            spark.range(0, 8000, 1, 2)
            .toDF("number")
            .join(template_df)
            .withColumns(column_exprs)
        )

    def measure_shuffle_bytes(df):
        return sum(
            stage.shuffleWriteBytes() for stage in get_stage_metrics(spark, df.collect)
        )

    devices_df = generate_records(DEVICE, "manufacturer", "model")
    subscriptions_df = generate_records(SUBSCRIPTION, "plan", "status")
    with session_settings(
        spark, {MIN_ROWS_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        wide_df = gold.wide_table(devices_df, subscriptions_df)
        by_day_df = gold.devices_by_day(devices_df)
        joined_df = devices_df.join(subscriptions_df, "user_id").select(
            *wide_df.columns
        )
        for gold_df, baseline_df in (
            (wide_df, joined_df),
            (by_day_df, gold.add_date_columns(devices_df).repartition("dt_current")),
        ):
            assert measure_shuffle_bytes(gold_df) < 0.75 * measure_shuffle_bytes(
                baseline_df
            )
            assert collect_multiset(gold_df) == collect_multiset(baseline_df)
