"""Predefined jobs, ``job(spark, data_dir) -> DataFrame``, that each run an operator over a full corpus table.

``data_dir`` contains ``documents``, ``labels`` and ``embeddings`` as Parquet. Results contain digests instead of text,
so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierworks.llm import toxicity
from tierworks.llm.corpus import read_table, checkpoint_and_cleanup, select_texts
from tierworks.llm.exact_dedup import DigestIndex
from tierworks.llm.jaccard_join import similarity_components
from tierworks.llm.line_dedup import dedup_lines
from tierworks.llm.mixing import allocate_copies, assign_cyclic_weights
from tierworks.llm.packing import pack_chunks
from tierworks.llm.secret_scan import RULES, find_secrets
from tierworks.llm.substring_dedup import remove_repeated_windows
from tierworks.llm.tokenizing import tokenize_and_chunk
from tierworks.llm.top_k import quantize, top_inner_products
from tierworks.operators.frames import union_all
from tierworks.operators.joins import with_group_totals
from tierworks.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
NUM_FOLDS = 5
VECTOR_SCALE = 64
QUERY_STRIDE = 20
NEIGHBOURS = 20


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that are near-duplicates of an earlier line in the corpus."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return allocate_copies_by_source(read_table(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and return counts and a digest of the remaining text."""
    cleaned = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.75 on five-word shingles."""
    return similarity_components(read_table(spark, data_dir, "documents"))


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, treating it as a repository owned by its source."""
    docs = read_table(spark, data_dir, "documents")

    def format_spans(condition: Column) -> Column:
        span = F.struct(
            "start", "rule", F.concat_ws(":", "kind", "start", "end").alias("label")
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span))).label, ","
        )

    spans = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(checkpoint_and_cleanup(find_secrets(docs)), "doc_id", "left")
    )
    return spans.groupBy("doc_id").agg(
        *(
            F.count_if(F.col("kind") == rule.kind).alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.certain
        ),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.isnotnull("kind")).alias("spans"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document, the exact duplicate with the largest id.

    The corpus is ingested into a new index in two batches, larger ids first, so the second batch is merged with the
    state stored by the first.
    """
    docs = read_table(spark, data_dir, "documents")
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    is_recent = (
        F.col("doc_id") > docs.select(F.percentile_approx("doc_id", 0.5)).first()[0]
    )
    dedup_results = checkpoint_and_cleanup(
        union_all(
            [index.admit(docs.where(is_recent)), index.admit(docs.where(~is_recent))]
        )
    )
    with_sizes = with_group_totals(
        dedup_results, ["keep_id"], "doc_id", group_size=(F.sum, F.lit(1))
    )
    return with_sizes.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences. Training excludes the ``held_out`` labels."""
    result = toxicity.score_toxicity(
        train_toxicity_model(spark, data_dir), F.col("text")
    )
    scored = select_texts(read_table(spark, data_dir, "documents")).withColumn(
        "verdict", result
    )
    predicted = (F.col("verdict.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "verdict.score",
        predicted,
        "verdict.sentences",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product after quantization."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into sequences of 2,048 tokens."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on four of the five folds of the labelled documents in ``data_dir``."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def allocate_copies_by_source(docs: DataFrame) -> DataFrame:
    """Allocate copies per document, cycling ``SOURCE_WEIGHTS`` over the sources in name order."""
    return allocate_copies(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed chunks with a checksum instead of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, END_ID, SEQUENCE_LENGTH, by_word=True
    )
    checksums = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(checksums, SEQUENCE_LENGTH)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
