"""Global ranks and row numbers without a single-partition sort of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierworks.operators.joins import prefilter_history, null_safe_join
from tierworks.session import materialize

# ``monotonically_increasing_id`` stores the position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def ranked_count_histogram(
    counts: DataFrame, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``count_col`` value in each group, with its frequency (``members``) and its ``rank``.

    Counts that sum to N have fewer than sqrt(2N) distinct values: 1.4 million for a trillion rows.
    Only those distinct values pass through the window.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    num_preceding = F.coalesce(F.sum("members").over(window), F.lit(0))
    histogram = counts.groupBy(*group_cols, count_col).agg(
        F.count("*").alias("members")
    )
    return histogram.withColumn("rank", (num_preceding + 1).cast("int"))


def rank_by_count(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a greater count.

    See ``ranked_count_histogram`` for the bound on the broadcast size.
    """
    ranks = ranked_count_histogram(counts, count_col).select(count_col, "rank")
    return counts.join(F.broadcast(ranks), count_col).select(*counts.columns, "rank")


def filter_top_ranks(
    counts: DataFrame, count_col: str, group_cols: Sequence[str], max_rank: int
) -> DataFrame:
    """Return the rows ranked at most ``max_rank`` in their group, including all ties, with their ``rank``."""
    ranks = materialize(
        ranked_count_histogram(counts, count_col, group_cols)
        .where(F.col("rank") <= max_rank)
        .drop("members")
    )
    # Most rows share a few low counts. Filter them out first to avoid skew, as the join sends each count to one task.
    return null_safe_join(
        prefilter_history(counts, ranks, [*group_cols, count_col]),
        ranks,
        [*group_cols, count_col],
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in the given order, starting at ``after + 1``.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding partitions. The
    offset table has one row per shuffle partition. The partitions are materialized first, since recomputing them
    could change the range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    indexed_df = materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_place": position})
    )

    running_total = F.sum("count").over(Window.orderBy("_range"))
    offsets = (
        indexed_df.groupBy("_range")
        .count()
        .select("_range", (running_total - F.col("count")).alias("_start"))
    )
    row_number = F.col("_start") + F.col("_place") + (after + 1)
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )
