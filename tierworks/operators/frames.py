"""Helpers for creating, combining and clustering DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending a ``tag_col`` column with each one's key in ``dfs``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def alike_together(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cluster rows within each partition so that rows with equal values in the named columns are adjacent.

    Shuffle data is compressed sequentially, so repeated values are then written once per run instead of once per row.
    """
    # The no-op explode stops Spark from eliminating the sort when a join or another sort follows.
    return (
        rows.sortWithinPartitions(F.hash(*names))
        .withColumn("_once", F.explode(F.lit([0])))
        .drop("_once")
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, which can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
