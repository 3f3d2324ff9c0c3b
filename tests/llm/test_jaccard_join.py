"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    jaccard_components,
    generate_text,
    split_words,
)
from tests.support import collect_multiset
from tierworks.llm import linking
from tierworks.llm.jaccard_join import (
    overlap_upper_bound,
    reaches_overlap,
    similar_pairs,
    similarity_components,
)


def brute_force_jaccard_groups(texts, n=5, threshold_pct=75):
    def get_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return {
            tuple(words[start : start + n])
            for start in range(max(1, len(words) - n + 1))
            if words
        }

    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    return {
        (doc_id, len(sets[doc_id]), root): 1
        for doc_id, root in jaccard_components(sets, threshold_pct).items()
    }


@pytest.mark.usefixtures("split_small_keys")
def test_dense_sets_near_threshold(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 14)))
        for _ in range(300)
    ]
    components = similarity_components(
        create_documents_df(spark, texts).repartition(6), n=1, percent=70
    )
    assert collect_multiset(components) == brute_force_jaccard_groups(
        dict(enumerate(texts)), 1, 70
    )


def test_emits_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(9)
    sets = [set(rng.choices("abcdefghijkl", k=rng.randint(1, 12))) for _ in range(200)]
    classes, pairs = similar_pairs(
        create_documents_df(spark, list(map(" ".join, sets))), n=1
    )
    assert dict(classes.collect()) == dict(enumerate(map(sets.index, sets)))
    candidates = combinations(sorted(set(map(sets.index, sets))), 2)
    assert collect_multiset(pairs) == {
        (a, b): 1
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }


def test_transitive_matches_threshold_ties_and_edge_case_rows(spark):
    words = generate_text("tie", 104).split()
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "Few words",
        "few\x0bWORDS ",
        "few",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    texts += [
        " ".join(words),
        " ".join(words[:79]),
        " ".join(words[26:]),
        "a " * 500,
        "a " * 5,
    ]
    for step in range(15):
        texts.append(
            replace_random_words(
                texts[-1] if step else generate_text("chain", 200), step, 4
            )
        )
    texts_by_id = dict(enumerate(texts, start=-3))
    components = similarity_components(
        create_documents_df(
            spark, [*texts_by_id.items(), (1, texts_by_id[1]), (None, "few")]
        )
    )
    assert collect_multiset(components) == brute_force_jaccard_groups(texts_by_id)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    compared_pairs = []
    original_verify = linking._verified

    def verify_spy(pairs, *args):
        compared_pairs.extend(pairs.select("low", "high").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verified", verify_spy)
    original = generate_text("original", 150)
    texts = [
        replace_random_words(original, seed, 1 + seed % 6) for seed in range(300)
    ] + [original] * 300
    assert collect_multiset(
        similarity_components(create_documents_df(spark, texts))
    ) == brute_force_jaccard_groups(dict(enumerate(texts)))
    assert len(set(compared_pairs)) == len(compared_pairs) < 2 * len(texts)


def test_empty_input(spark):
    assert similarity_components(create_documents_df(spark, [])).count() == 0


@given(
    st.sets(st.integers(0, 30), min_size=1),
    st.sets(st.integers(0, 30), min_size=1),
    st.integers(0, 20),
)
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    sorted_arrays = [np.array(sorted(members)) for members in (left, right)]
    assert overlap_upper_bound(*sorted_arrays, depth=3) >= len(left & right)
    assert reaches_overlap(*sorted_arrays, min_overlap) == (
        len(left & right) >= min_overlap
    )
