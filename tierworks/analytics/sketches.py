"""Approximate aggregations using Spark's mergeable sketches. Only bounded-size sketches are shuffled, not records.

Each input partition produces one sketch per group, and a large table can have a million partitions. Sketches are
therefore merged in two stages, first within a bucket of partitions (the ``lane`` column), so that no task has to
read a sketch from every partition.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.functions.dates import record_day, utc_date
from tierworks.operators.skew import task_count
from tierworks.schemas import DATE, TIME_FIELD

_NUM_BUCKETS = 512
# Distinct-count sketches with 2**14 slots have a standard error of 0.8%.
_SKETCH_LG_K = 14
# A quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_K = 4096
# A frequent-items sketch with m slots has a maximum error of 3.5 / m times the row count.
_SLOTS_PER_HEAVY_USER = 20
_MAX_BIGINT = (1 << 63) - 1


def build_daily_user_sketches(devices: DataFrame) -> DataFrame:
    """Build a record count and a HyperLogLog sketch of ``users`` per ``day`` and bucket, skipping null users."""
    bucketed = _assign_buckets(
        devices.select(record_day().alias("day"), "user_id").dropna()
    )
    user_sketch = F.hll_sketch_agg("user_id", _SKETCH_LG_K).alias("users")
    return (
        bucketed.groupBy("day", "lane")
        .agg(F.count("*").alias("records"), user_sketch)
        .drop("lane")
    )


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Merge partial sketches into one row per day, e.g. to add late-arriving records to a stored sketch."""
    return sketches.groupBy("day").agg(
        F.sum("records").alias("records"), F.hll_union_agg("users").alias("users")
    )


def estimate_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into record counts and estimated distinct users per day, per month and overall."""
    starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast(DATE),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_sketches.select(F.inline(F.array(*periods)), "records", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def find_heavy_hitters(devices: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every user with at least ``min_share`` of the records, and none with less than half that share.

    The estimation error is less than one fifth of ``min_share``. ``total_rows`` is exact.
    """
    num_slots = math.ceil(_SLOTS_PER_HEAVY_USER / min_share)
    max_users = math.ceil(2 / min_share)
    merged = (
        _assign_buckets(devices.select("user_id").dropna())
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(user_id, {num_slots}) AS sketch"),
        )
        # Put all buckets in one group. Without a grouping key, Spark 4.1 fails to combine an empty partition.
        .groupBy(F.col("lane") < _NUM_BUCKETS)
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {num_slots}) AS sketch"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_users})) AS (user_id, device_count_estimate)"
    return merged.selectExpr(top_k_expr, "total_rows").where(
        f"device_count_estimate >= {0.75 * min_share}D * total_rows"
    )


def estimate_arrival_delay(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from event time to bronze ingestion, in milliseconds, per load month."""
    delay = F.coalesce(
        F.try_subtract(F.unix_millis("bronze_ingestion_time"), TIME_FIELD),
        F.lit(_MAX_BIGINT),
    )
    monthly_sketches = (
        _assign_buckets(records.dropna(subset=TIME_FIELD))
        .groupBy(
            F.trunc(utc_date("bronze_ingestion_time"), "month").alias("load_month"),
            "lane",
        )
        .agg(
            F.count("*").alias("records"),
            F.kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_K).alias("delays"),
        )
        .groupBy("load_month")
        .agg(
            F.sum("records").alias("records"),
            F.kll_merge_agg_bigint("delays", _QUANTILE_SKETCH_K).alias("delays"),
        )
    )
    estimates = (
        F.struct(
            F.lit(percentile).alias("percentile"),
            "records",
            F.kll_sketch_get_quantile_bigint("delays", F.lit(percentile / 100)).alias(
                "delay_ms"
            ),
        )
        for percentile in percentiles
    )
    return monthly_sketches.select("load_month", F.inline(F.array(*estimates)))


def estimate_partner_reach(devices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Estimate the user overlap between each payment method and each platform.

    Each method and each platform is aggregated into one theta sketch. Their Cartesian product is computed as
    a join on a grid of tiles, so neither side is broadcast or held by a single task.
    """
    grid_size = math.isqrt(task_count(devices.sparkSession)) + 1

    def build_tiled_sketches(
        records: DataFrame, column: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            _assign_buckets(records.select("user_id", column).dropna())
            .groupBy(column, "lane")
            .agg(F.theta_sketch_agg("user_id", _SKETCH_LG_K).alias("users"))
            .groupBy(column)
            .agg(F.theta_union_agg("users", _SKETCH_LG_K).alias(f"{column}_users"))
            .withColumn(hashed_axis, F.pmod(F.hash(column), F.lit(grid_size)))
            .withColumn(
                replicated_axis, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
            )
        )

    method_sketches = build_tiled_sketches(
        subscriptions, "payment_method", "tile_row", "tile_column"
    )
    platform_sketches = build_tiled_sketches(
        devices, "platform", "tile_column", "tile_row"
    )
    overlap = F.theta_sketch_estimate(
        F.theta_intersection("payment_method_users", "platform_users")
    )
    pairs = method_sketches.join(platform_sketches, ["tile_row", "tile_column"])
    return pairs.select(
        "payment_method", "platform", overlap.alias("shared_users_estimate")
    )


def _assign_buckets(records: DataFrame) -> DataFrame:
    return records.withColumn("lane", F.spark_partition_id() % _NUM_BUCKETS)
