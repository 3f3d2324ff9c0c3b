"""Exact distinct counts with per-task memory independent of table size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.operators.skew import find_hot_keys, max_rows_per_split


def count_rows_and_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Group by ``keys`` and return the ``row_count`` and the ``distinct_count`` of non-null ``value_col`` values.

    ``count_distinct`` sizes its partitions by compressed bytes, and a few megabytes of ids can fill a large hash table.
    This function sizes them by row count instead. Nulls and the few hot values are salted across partitions, and only
    their partial counts are merged.
    """
    num_partitions = max(1, math.ceil(df.count() / max_rows_per_split(df.sparkSession)))
    is_salted = F.isnull(value_col) | F.col(value_col).isin(
        list(find_hot_keys(df, value_col).pieces)
    )
    salted = df.select(
        *keys, value_col, F.when(is_salted, F.spark_partition_id()).alias("_salt")
    )
    counts = (
        salted.repartition(num_partitions, *salted.columns)
        .groupBy(*salted.columns)
        .agg(F.count("*").alias("_rows"))
    )
    distinct_count = F.count_if(~is_salted) + F.count_distinct(
        F.when(is_salted, F.col(value_col))
    )
    return counts.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), distinct_count.alias("distinct_count")
    )
