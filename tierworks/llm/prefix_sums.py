"""Prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierworks.operators.joins import null_safe_join
from tierworks.operators.skew import task_count


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str],
    row_hash: Column,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows of each ``partition_by`` group.

    Rows are ordered by ``order_by`` and then by ``row_hash``, a 64-bit hash. Its leading bits split a group into slices
    that are summed in parallel, so only the slice totals are combined in a single task. The result does not depend on
    the number of slices. ``df`` is read more than once, and keys may be null.
    """
    slice_bits = task_count(df.sparkSession).bit_length()
    sliced = df.withColumns(
        {"_draw": row_hash, "_slice": F.shiftright(row_hash, 64 - slice_bits)}
    )
    return _hierarchical_prefix_sum(
        sliced, value_col, partition_by, [*order_by, "_slice", "_draw"]
    ).select(*df.columns, "before")


def _hierarchical_prefix_sum(
    df: DataFrame, value_col: str, partition_by: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    *outer_levels, inner_level = levels
    keys = [*partition_by, *outer_levels]
    data_type = df.schema[value_col].dataType
    window = (
        Window.partitionBy(*keys)
        .orderBy(inner_level)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = df.withColumn(
        "before", F.coalesce(F.sum(value_col).over(window), F.lit(0)).cast(data_type)
    )
    if not outer_levels:
        return local_sums
    totals = df.groupBy(*keys).agg(F.sum(value_col).cast(data_type).alias(value_col))
    offsets = _hierarchical_prefix_sum(
        totals, value_col, partition_by, outer_levels
    ).select(*keys, F.col("before").alias("_start"))
    with_offsets = null_safe_join(local_sums, offsets, keys)
    return with_offsets.withColumn(
        "before", F.expr("before + _start").cast(data_type)
    ).drop("_start")
