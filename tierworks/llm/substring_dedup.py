"""Substring deduplication using anchor n-grams sampled at the positions of a difference cover.

Given a difference cover modulo a period, any two positions can be moved into the cover by a common shift smaller than
the period. Two identical windows therefore contain an identical, aligned *anchor* that is ``period - 1`` words shorter.
Only anchors are hashed over the whole corpus. Anchors shared by two documents are expanded to the surrounding windows,
which are grouped by a 128-bit hash, so the occurrences of a passage are never compared pairwise.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tierworks.llm.corpus import checkpoint_and_cleanup, select_texts
from tierworks.llm.repeats import Entries, estimate_bucket_count, find_duplicate_entries
from tierworks.llm.words import (
    EncodedWords,
    enumerate_groups,
    hash_ngrams,
    split_batches,
    split_words,
    counts_to_offsets,
)

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single
    spaces. Words are compared exactly, and windows are matched against the original input. No words are removed from a
    text that only repeats itself or is shorter than the window, and null text has no words. Duplicate rows all get the
    same result.

    ``period`` only affects performance: a longer period produces fewer but shorter anchors, with more false positives.
    """
    if not 1 <= period <= window:
        raise ValueError("period must be between 1 and the length of the window")
    texts = select_texts(docs)
    num_buckets = estimate_bucket_count(texts)

    extract_anchors = partial(
        _extract_anchors,
        length=window - period + 1,
        period=period,
        cover=difference_cover(period),
    )
    shared_anchors = checkpoint_and_cleanup(
        find_duplicate_entries(
            texts, extract_anchors, ["anchor"], "position", num_buckets
        )
    )

    extract_windows = partial(_expand_anchors_to_windows, window=window, period=period)
    candidates = texts.join(shared_anchors, "doc_id")
    duplicates = checkpoint_and_cleanup(
        find_duplicate_entries(
            candidates,
            extract_windows,
            ["high", "low"],
            "position",
            num_buckets,
            spare_first=True,
        )
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_windows(batch, window) for batch in split_batches(batches))

    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def difference_cover(period: int) -> list[int]:
    """Greedily choose a small set of residues whose differences take every value modulo ``period``.

    For example, a period of 7 gives ``[0, 1, 3]``.
    """
    cover, missing = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return missing & {
            sign * (residue - member) % period for member in cover for sign in (1, -1)
        }

    while missing:
        best = max(range(period), key=lambda residue: len(get_new_differences(residue)))
        missing -= get_new_differences(best)
        cover.append(best)
    return cover


def _extract_anchors(
    batch: pa.RecordBatch, length: int, period: int, cover: list[int]
) -> Entries:
    words = split_words(batch["text"])
    rows, positions = enumerate_groups(words.counts)
    starts = np.flatnonzero(
        np.isin(positions % period, cover) & (positions + length <= words.counts[rows])
    )
    return {
        "doc_id": batch["doc_id"].to_numpy()[rows[starts]],
        "position": positions[starts],
        "anchor": hash_ngrams(words.hashes()[0], starts, length),
    }


def _expand_anchors_to_windows(
    batch: pa.RecordBatch, window: int, period: int
) -> Entries:
    """Return a hashed entry for each window that contains one of the text's ``repeated`` anchors."""
    words = split_words(batch["text"])
    rows, positions = enumerate_groups(words.counts)
    contains_anchor = _proximity_mask(
        words, batch["repeated"], before=period - 1, after=0
    )
    starts = np.flatnonzero(
        contains_anchor & (positions + window <= words.counts[rows])
    )
    high, low = (hash_ngrams(hashes, starts, window) for hashes in words.hashes())
    return {
        "doc_id": batch["doc_id"].to_numpy()[rows[starts]],
        "position": positions[starts],
        "high": high,
        "low": low,
    }


def _remove_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(batch["text"])
    keep_mask = ~_proximity_mask(words, batch["repeated"], before=0, after=window - 1)
    offsets = counts_to_offsets(keep_mask)[words.bounds]
    remaining = pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[keep_mask])
    )
    text = pc.binary_join(remaining, pa.scalar(" ", words.vocabulary.type))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(offsets),
            "text": text,
        }
    )


def _proximity_mask(
    words: EncodedWords, positions: pa.ListArray, before: int, after: int
) -> np.ndarray:
    """Return a mask of the words in ``[p - before, p + after]`` for each position ``p``, clipped to its own text."""
    rows = pc.list_parent_indices(positions).to_numpy()
    doc_starts = words.bounds[rows]
    doc_ends = words.bounds[rows + 1]
    word_indices = doc_starts + positions.flatten().to_numpy()
    start_counts, end_counts = (
        np.bincount(
            np.clip(boundary, doc_starts, doc_ends), minlength=len(words.codes) + 1
        )
        for boundary in (word_indices - before, word_indices + after + 1)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
