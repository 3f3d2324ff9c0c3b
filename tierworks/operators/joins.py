"""Skew-aware joins that salt hot keys.

Adaptive query execution (AQE) splits partitions with skewed input, but not when one side comes directly from an
aggregation on the join key, and it cannot detect a key whose small inputs fan out into a huge output.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierworks.operators.frames import alike_together, create_local_df
from tierworks.operators.skew import (
    HASH_ENTRY_BYTES,
    HotKeys,
    fits_broadcast,
    find_hot_keys,
    target_split_count,
    max_rows_per_split,
    compute_salt,
    task_count_for_rows,
    collect_totals_and_hot_keys,
)
from tierworks.schemas import INT, columns

_SALT_COLUMNS = ("_left_salt", "_right_salt")


class _SaltFactors(NamedTuple):
    """The number of salt buckets on each side of a hot key. Every left bucket joins every right bucket once."""

    key: object
    left_pieces: int
    right_pieces: int


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    cluster_cols: tuple[Sequence[str], Sequence[str]] | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that balances both input and output rows across tasks.

    Rows are first counted per join key. The counts determine which keys to salt, and whether a small increment is
    being joined to a large history, most of which can be filtered out before the shuffle.

    ``cluster_cols`` lists each side's columns with frequently repeated values. It only affects the shuffle size.
    """
    spark = left.sparkSession
    left, right = (side.where(F.col(key).isNotNull()) for side in (left, right))
    totals, hot_keys = collect_totals_and_hot_keys(_join_sizes(left, right, key), key)
    if totals is None or totals.work <= max_rows_per_split(spark):
        return left.join(right, key)

    if 2 * totals.left_paired < totals.left_rows and fits_broadcast(
        totals.right_rows, HASH_ENTRY_BYTES
    ):
        left = prefilter_by_key_hash(left, right, [key])
    elif 2 * totals.right_paired < totals.right_rows and fits_broadcast(
        totals.left_rows, HASH_ENTRY_BYTES
    ):
        right = prefilter_by_key_hash(right, left, [key])

    split_size = max_rows_per_split(spark, totals.work)
    join_keys = [key]
    if salt_factors := [
        _compute_salt_factors(row[key], row.left_rows, row.right_rows, split_size)
        for row in hot_keys
    ]:
        left, right = _salt_join_inputs(left, right, key, salt_factors)
        join_keys += _SALT_COLUMNS
    if cluster_cols:
        left, right = map(alike_together, (left, right), cluster_cols)
    # Fix the partition count to stop AQE from coalescing partitions based on their small input size.
    return (
        left.repartition(task_count_for_rows(spark, totals.work), *join_keys)
        .join(right, join_keys)
        .drop(*_SALT_COLUMNS)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a ``lookup`` table with one row per key.

    The rows of each hot key are salted, and its lookup row is replicated to every salt bucket. Detecting hot keys
    requires a scan of the key column, unless ``hot_keys`` is provided.
    """
    salt_factors = [
        _SaltFactors(value, buckets, 1)
        for value, buckets in (hot_keys or find_hot_keys(df, key)).pieces.items()
    ]
    if not salt_factors:
        return df.join(lookup, key, how)
    df, lookup = _salt_join_inputs(df, lookup, key, salt_factors)
    return df.join(lookup, [key, *_SALT_COLUMNS], how).drop(*_SALT_COLUMNS)


def prefilter_by_key_hash(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of ``df`` whose key hash occurs in ``small_df``: all matches, plus rare false positives.

    No shuffle is needed. The hashes are broadcast, so the caller must check the size of ``small_df`` first.
    """
    hashes = small_df.select(F.xxhash64(*keys).alias("_hash"))
    return df.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def prefilter_history(
    history: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``prefilter_by_key_hash`` to ``history``, unless a count shows ``increment`` is too large to broadcast."""
    can_broadcast = fits_broadcast(increment.count(), HASH_ENTRY_BYTES)
    return prefilter_by_key_hash(history, increment, keys) if can_broadcast else history


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable, Column | str],
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window, without moving a whole group into one task.

    Each aggregate is ``(F.sum, F.min or F.max, value)``. Groups are salted by ``salt_by``, a column that varies
    within them, and only the partial aggregate for each salt passes through the window. Keys must not be null.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(target_split_count(df.sparkSession)))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for every non-null key on either side, using a single shuffle."""
    tagged = left.select(key, F.lit(True).alias("_left")).union(
        right.select(key, F.lit(False))
    )
    return (
        tagged.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.expr("count_if(_left) AS left_rows"),
            F.expr("count_if(NOT _left) AS right_rows"),
        )
    )


def _join_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return each side's total and matched row counts per key, and ``work``, the sum of input and output rows."""
    return count_rows_per_key(left, right, key).selectExpr(
        "*",
        "if(right_rows > 0, left_rows, 0) AS left_paired",
        "if(left_rows > 0, right_rows, 0) AS right_paired",
        "double(left_rows) * right_rows + left_rows + right_rows AS work",
    )


def _compute_salt_factors(
    key: object, left_rows: int, right_rows: int, pairs_per_split: float
) -> _SaltFactors:
    """Choose bucket counts that minimize replication: equal-sized buckets, unless one side is too small to fill one."""

    def count_buckets(side_rows: int, other_rows: int) -> int:
        return math.ceil(
            side_rows
            / max(math.sqrt(pairs_per_split), pairs_per_split / max(other_rows, 1))
        )

    return _SaltFactors(
        key, count_buckets(left_rows, right_rows), count_buckets(right_rows, left_rows)
    )


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, key: str, salt_factors: Sequence[_SaltFactors]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to a salt bucket on its own side and replicate it for every bucket on the other side.

    Keys without salt factors have one bucket per side. Rows of a hot key with no buckets on the other side are dropped.
    """
    schema = columns(left.select(key).schema, _left_pieces=INT, _right_pieces=INT)
    factors_df = F.broadcast(create_local_df(left.sparkSession, salt_factors, schema))

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        buckets = F.col(f"_{side}_pieces")
        other_buckets = F.coalesce(f"_{other_side}_pieces", F.lit(1))
        salt = F.when(buckets > 1, compute_salt(df, buckets)).otherwise(0)
        replicas = F.posexplode(F.array_repeat(key, other_buckets)).alias(
            f"_{other_side}_salt", key
        )
        salted = df.join(factors_df, key, "left").withColumn(f"_{side}_salt", salt)
        return salted.select(
            replicas, f"_{side}_salt", *(name for name in df.columns if name != key)
        )

    return add_salt(left, "left", "right"), add_salt(right, "right", "left")
