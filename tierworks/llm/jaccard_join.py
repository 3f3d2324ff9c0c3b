"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each set is sorted
by ascending n-gram frequency, so two similar sets must overlap within a short prefix. N-grams unique to one document
sort first and can never match, so they are only counted: a set is represented by its ``size`` and the n-grams it shares
with other documents. N-grams are compared by 56-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.llm.corpus import join_by_doc_id, checkpoint_and_cleanup, select_texts
from tierworks.llm.linking import bucket_components, bucket_links
from tierworks.llm.repeats import Entries, estimate_bucket_count, find_duplicate_entries
from tierworks.llm.words import (
    enumerate_groups,
    hash_ngrams,
    split_batches,
    split_words,
    counts_to_offsets,
)

_HASH_BITS = 56
_SUFFIX_DEPTH = 2


def similarity_components(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per document.

    Two documents are linked if their sets of ``n``-word shingles, after ASCII lowercasing, have a Jaccard similarity of
    at least ``percent``. A text with fewer than ``n`` words is a single n-gram. A null text or one with no words has no
    n-grams and is never linked. Repeated rows of a document produce one output row.
    """
    classes, components = _similarity_join(docs, n, percent, bucket_components)
    joined_df = classes.join(components, "node", "left")
    return joined_df.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(root, node) AS component_id"
    )


def similar_pairs(
    docs: DataFrame, n: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return (``doc_id``, ``class_id``) for every document and (``low``, ``high``) for every pair of similar classes.

    A class contains all documents with the same n-gram set and is identified by its smallest id. Unlike the connected
    components, this output is quadratic in the size of a near-duplicate cluster.
    """
    classes, pairs = _similarity_join(docs, n, percent, bucket_links)
    return classes.selectExpr("doc_id", "node AS class_id"), pairs


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Keep the rows of ``docs`` that have the smallest id in their connected component."""
    canonical_ids = (
        similarity_components(docs, n, percent)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    return join_by_doc_id(docs, checkpoint_and_cleanup(canonical_ids), "semi").select(
        "doc.*"
    )


def _similarity_join(
    docs: DataFrame, n: int, percent: int, link_fn: Callable[..., DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the classes of identical sets and the result of ``link_fn`` on their prefixes, filters and exact check."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = select_texts(docs)
    classes = _group_identical_sets(texts, n)
    shared_ngrams = checkpoint_and_cleanup(
        find_duplicate_entries(
            texts,
            partial(_extract_ngram_entries, n=n),
            ["gram"],
            "gram",
            estimate_bucket_count(texts),
        )
    )
    representatives = classes.where("doc_id = node").join(shared_ngrams, "doc_id")
    sets = _sort_ngrams_by_frequency(
        representatives.selectExpr("node", "size", "repeated AS grams"), percent
    )

    min_overlap = F.expr(
        f"({percent} * (a.size + b.size) + {99 + percent}) DIV {100 + percent}"
    )
    length_filter = 100 * F.least("a.size", "b.size") >= percent * F.greatest(
        "a.size", "b.size"
    )
    positional_filter = F.least("a.remaining", "b.remaining") >= min_overlap
    is_match = F.arrow_udf(_check_min_overlaps, "boolean")(
        "a.grams", "b.grams", min_overlap
    )
    return classes, link_fn(
        _explode_prefixes(sets, percent),
        length_filter & positional_filter,
        sets,
        is_match,
    )


def _ngram_hash_sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    words = split_words(pc.ascii_lower(batch["text"]))
    word_hashes = words.hashes()[0]
    lengths = np.minimum(words.counts, n)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    rows, positions = enumerate_groups(counts)
    starts = words.bounds[rows] + positions
    ngram_hashes = np.empty(len(rows), np.int64)
    for length in np.unique(lengths):
        mask = lengths[rows] == length
        ngram_hashes[mask] = hash_ngrams(word_hashes, starts[mask], length)
    sorted_hashes = map(
        np.sort, np.split(ngram_hashes, counts_to_offsets(counts)[1:-1])
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def _extract_ngram_entries(batch: pa.RecordBatch, n: int) -> Entries:
    sets = _ngram_hash_sets(batch, n)
    return {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets))),
        "gram": np.concatenate(sets),
    }


def _group_identical_sets(texts: DataFrame, n: int) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``node``, the smallest id with the same n-gram set. Only nodes enter the join."""

    def fingerprint_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _ngram_hash_sets(batch, n)
            digests = [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": list(map(len, sets)),
                    "digest": digests,
                }
            )

    fingerprints = checkpoint_and_cleanup(
        texts.mapInArrow(
            fingerprint_sets, "doc_id bigint, size bigint, digest binary"
        ).distinct()
    )
    representatives = checkpoint_and_cleanup(
        fingerprints.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    classes = fingerprints.join(representatives, "digest", "left")
    return checkpoint_and_cleanup(
        classes.selectExpr("doc_id", "size", "coalesce(node, doc_id) AS node")
    )


def _sort_ngrams_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's ``grams`` in one global order, rarest first, dropping sets with too few shared n-grams to match.

    The high bits of each key hold the n-gram's log frequency, so a numeric sort gives that order.
    """
    has_enough_shared = f"100L * size(grams) >= {percent} * size"
    ngrams = checkpoint_and_cleanup(sets.where(has_enough_shared)).select(
        "node", "size", F.explode("grams").alias("gram")
    )
    frequencies = checkpoint_and_cleanup(
        ngrams.groupBy("gram").count().where("count > 1")
    )
    log_frequency = "least(floor(3 * log2(count)), 127)"
    sort_key = f"shiftleft({log_frequency}, {_HASH_BITS}) | shiftrightunsigned(gram, {64 - _HASH_BITS})"
    keyed_ngrams = (
        ngrams.join(frequencies, "gram")
        .selectExpr("node", "size", f"{sort_key} AS gram")
        .repartition("node")
    )
    sorted_sets = keyed_ngrams.groupBy("node", "size").agg(
        F.sort_array(F.collect_list("gram")).alias("grams")
    )
    return checkpoint_and_cleanup(sorted_sets.where(has_enough_shared))


def _explode_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix n-gram (``bucket``), with the number of n-grams ``remaining`` from that position on.

    Rows that fail the positional filter even against the smallest set in their bucket are dropped. The set with the
    fewest rarer n-grams is most likely the original of the others, so it ranks first in the bucket.
    """
    prefix = F.expr(
        f"slice(grams, 1, int(size(grams) - ({percent} * size + 99) DIV 100 + 1))"
    )
    members = sets.select(
        "node", "size", F.size("grams").alias("shared"), F.posexplode(prefix)
    ).selectExpr(
        "col AS bucket",
        "node",
        "size",
        "shared - pos AS remaining",
        "size - shared + pos AS priority",
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.count("*").alias("members")
    )
    candidates = members.join(
        checkpoint_and_cleanup(bucket_stats.where("members > 1")), "bucket"
    )
    return checkpoint_and_cleanup(
        candidates.where(
            f"{100 + percent}L * remaining >= {percent} * (size + smallest)"
        ).select(*members.columns)
    )


def _check_min_overlaps(
    left: pa.Array, right: pa.Array, overlaps: pa.Array
) -> pa.Array:
    left_sets, right_sets = (
        np.split(
            sets.flatten().to_numpy(),
            counts_to_offsets(sets.value_lengths().to_numpy())[1:-1],
        )
        for sets in (left, right)
    )
    return pa.array(
        map(reaches_overlap, left_sets, right_sets, overlaps.to_pylist()), pa.bool_()
    )


def reaches_overlap(left: np.ndarray, right: np.ndarray, overlap: int) -> bool:
    """Check whether two sorted sets share at least ``overlap`` elements, applying the suffix filter before intersecting."""
    # Elements smaller than the other set's first element cannot match; the rest form the suffix.
    left, right = (
        left[left.searchsorted(right[0]) :],
        right[right.searchsorted(left[0]) :],
    )
    if overlap_upper_bound(left, right, _SUFFIX_DEPTH) < overlap:
        return False
    return len(np.intersect1d(left, right, assume_unique=True)) >= overlap


def overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of two sorted sets by splitting them around ``depth`` levels of pivots."""
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    mid = len(left) // 2
    split_index = right.searchsorted(left[mid])
    pivot_found = int(split_index < len(right) and right[split_index] == left[mid])
    overlap_below = overlap_upper_bound(left[:mid], right[:split_index], depth - 1)
    return (
        overlap_below
        + pivot_found
        + overlap_upper_bound(
            left[mid + 1 :], right[split_index + pivot_found :], depth - 1
        )
    )
