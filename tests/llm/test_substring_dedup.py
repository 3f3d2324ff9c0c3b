"""Tests for substring deduplication against a brute-force reference that hashes every window."""

import random

import numpy as np
import pytest

from tests.llm.support import create_documents_df, generate_text, split_words
from tests.support import collect_multiset
from tierworks.llm.repeats import _min_max_doc_ids
from tierworks.llm.substring_dedup import difference_cover, remove_repeated_windows


def brute_force_substring_dedup(texts, window):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), deduped_text] = 1
    return results


@pytest.mark.parametrize("period", [1, 2, 7, 13, 40])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5


def test_detects_passage_at_any_alignment_only_at_full_window_length(spark):
    texts = []
    for length in (12, 13, 14):
        for first_offset in range(7):
            passage = generate_text(f"{length}-{first_offset}", length)
            texts += [
                f"{generate_text(len(texts) + i, offset)}\n{passage}"
                for i, offset in enumerate([first_offset, *range(7)])
            ]
    assert collect_multiset(
        remove_repeated_windows(create_documents_df(spark, texts).repartition(4))
    ) == brute_force_substring_dedup(texts, 13)


@pytest.mark.parametrize(("window", "period"), [(13, 7), (9, 3)])
def test_two_word_vocabulary_with_many_random_matches(spark, window, period):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aA", k=rng.randrange(60))) for _ in range(120)]
    actual = remove_repeated_windows(
        create_documents_df(spark, texts).repartition(5), window, period
    )
    assert collect_multiset(actual) == brute_force_substring_dedup(texts, window)


def test_edge_case_rows(spark):
    self_repeating_text = " ".join([generate_text("own", 20)] * 2)
    long_text = generate_text("long", 400_000)
    rows = [
        (1, None),
        (2, " \t"),
        (-5, self_repeating_text),
        (-5, self_repeating_text),
        (None, self_repeating_text),
        (3, long_text),
        (4, f"x y {long_text}"),
    ]
    assert collect_multiset(
        remove_repeated_windows(create_documents_df(spark, rows).coalesce(1))
    ) == {
        (1, 0, 0, ""): 1,
        (2, 0, 0, ""): 1,
        (-5, 40, 0, self_repeating_text): 2,
        (3, 400_000, 0, long_text): 1,
        (4, 400_001, 400_000, "x y"): 1,
    }


def test_empty_input(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).count() == 0


def test_distinguishes_keys_with_same_high_half():
    entries = {
        "high": np.zeros(4, np.int64),
        "low": np.array([1, 2, 1, 2]),
        "doc_id": np.array([5, 6, 7, 8]),
    }
    assert [
        doc_ids.tolist() for doc_ids in _min_max_doc_ids(entries, ["high", "low"])
    ] == [[5, 6, 5, 6], [7, 8, 7, 8]]
