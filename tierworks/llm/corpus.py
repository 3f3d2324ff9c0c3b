"""Shared helpers for corpus operators: accessing document tables and checkpointing intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.session import materialize, tuned

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MATERIALIZATION_CONF = {
    # Shuffle files are never read again once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the large side when every build-side partition is at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Text is processed a few megabytes at a time; larger Arrow batches only use more JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.where("doc_id IS NOT NULL")


def join_by_doc_id(
    docs: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id``, nesting each document in a ``doc`` struct to avoid column name collisions."""
    nested_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("doc")
    )
    return nested_docs.join(results_df, "doc_id", how)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files.

    A materialized table also enters a join through a plain shuffle, so adaptive query execution (AQE) can split its
    skewed partitions. AQE cannot do that for a join input that comes directly from an aggregation.
    """
    with tuned(df.sparkSession, _MATERIALIZATION_CONF):
        return materialize(df)
