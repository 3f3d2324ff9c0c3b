"""Detect skewed keys and distribute their rows across tasks.

Work is divided into *splits*, a few per task. A key is *hot* if it has more rows than fit in one split. The
estimates made here only affect how rows are assigned to tasks, never the results.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MIN_ROWS_SETTING = "spark.tierworks.skew.minRows"
# Memory used by one 64-bit key in the hash table of a broadcast join.
HASH_ENTRY_BYTES = 48

_DEFAULT_MIN_ROWS = 250_000
_SPLITS_PER_TASK = 4
_MAX_BROADCAST_BYTES = 256 << 20
# Enough sampled rows to estimate the size of a split to within about 10%.
_SAMPLED_ROWS_PER_SPLIT = 100


class HotKeys(NamedTuple):
    """The number of splits for each hot key (``pieces``) and the rows per split (``piece_rows``)."""

    pieces: dict[object, int]
    piece_rows: float


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def target_split_count(spark: SparkSession) -> int:
    """Return the target number of splits: a few per task, so that hash partitioning stays balanced."""
    return _SPLITS_PER_TASK * task_count(spark)


def max_rows_per_split(spark: SparkSession, total_rows: float = 0) -> float:
    """Return the maximum number of rows, out of ``total_rows``, that one key may send to a task.

    The threshold has a minimum, below which splitting costs more than it saves. At most ``target_split_count``
    keys can exceed it regardless of data size, which bounds all hot key metadata that is collected or broadcast.
    """
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    return max(min_rows, total_rows / target_split_count(spark))


def task_count_for_rows(spark: SparkSession, total_rows: float) -> int:
    """Return the task count for ``total_rows``, using full parallelism unless that would produce small files."""
    return min(
        task_count(spark),
        math.ceil(_SPLITS_PER_TASK * total_rows / max_rows_per_split(spark)),
    )


def sampling_fraction(rows_per_split: float) -> float:
    """Return the sampling fraction needed to estimate splits of the given size."""
    return min(1.0, _SAMPLED_ROWS_PER_SPLIT / rows_per_split)


def fits_broadcast(row_count: int, bytes_per_row: int) -> bool:
    """Return whether ``row_count`` rows of at most ``bytes_per_row`` each fit within the broadcast limit."""
    return row_count * bytes_per_row <= _MAX_BROADCAST_BYTES


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which non-null keys exceed ``max_rows_per_split``, using one scan of the key column."""
    spark = df.sparkSession
    fraction = sampling_fraction(max_rows_per_split(spark))
    sample = df.select(key).dropna().sample(fraction, seed=0)
    totals, hot_keys = collect_totals_and_hot_keys(
        sample.groupBy(key).agg((F.count("*") / fraction).alias("work")), key
    )
    rows_per_split = max_rows_per_split(spark, totals.work if hot_keys else 0)
    return HotKeys(
        {row[key]: math.ceil(row.work / rows_per_split) for row in hot_keys},
        rows_per_split,
    )


def collect_totals_and_hot_keys(
    key_counts: DataFrame, key: str
) -> tuple[Row | None, list[Row]]:
    """Return the sums of the non-key columns (None for empty input) and the rows whose ``work`` exceeds one split.

    ``key_counts`` must have one row per non-null key. Keys below the minimum threshold are collapsed into one
    group up front to keep the shuffle small.
    """
    spark = key_counts.sparkSession
    candidates = key_counts.withColumn(
        key, F.when(F.col("work") > max_rows_per_split(spark), F.col(key))
    )
    sum_exprs = (F.sum(name).alias(name) for name in key_counts.columns if name != key)
    rollup_df = candidates.rollup(key).agg(
        F.grouping(key).alias("is_total"), *sum_exprs
    )
    sorted_df = rollup_df.where(f"is_total = 1 OR `{key}` IS NOT NULL").orderBy(
        F.desc("is_total"), F.desc("work")
    )
    totals, *top_keys = sorted_df.take(1 + target_split_count(spark)) or [None]
    return totals, [
        row for row in top_keys if row.work > max_rows_per_split(spark, totals.work)
    ]


def compute_salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a salt in the range ``[0, num_buckets)`` for each row.

    The salt depends on the row's values and partition ID, but not on row order. Duplicate rows from different
    partitions are therefore spread out, and a task retried after executor loss produces the same salts.
    """
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(num_buckets)
    ).cast("int")
