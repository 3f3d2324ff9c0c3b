"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the input columns. Every stage treats null text as empty, drops rows with a null ``doc_id``, and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.llm.corpus import read_table, checkpoint_and_cleanup
from tierworks.llm.jaccard_join import drop_near_duplicates
from tierworks.llm.line_dedup import dedup_lines
from tierworks.llm.mixing import replicate_documents
from tierworks.llm.queries import (
    allocate_copies_by_source,
    build_sequence_layout,
    train_toxicity_model,
)
from tierworks.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line per near-duplicate group and update ``n_chars``. Drop documents whose lines are all removed."""
    cleaned = (
        dedup_lines(docs).where("n_removed = 0 OR n_removed < n_lines").select("doc.*")
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Replicated documents keep their ``doc_id``."""
    return replicate_documents(docs, allocate_copies_by_source(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign each of its chunks to a sequence and offset."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
