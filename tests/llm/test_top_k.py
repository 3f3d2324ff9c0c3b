"""Tests for exact top-k search against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import collect_multiset
from tierworks.llm import top_k
from tierworks.llm.top_k import quantize, top_inner_products


def create_vectors_df(spark, rows):
    return table(spark, "vec_id bigint, vector array<bigint>", rows)


@pytest.mark.parametrize("spread", [1, 40], ids=["ties", "varied lengths"])
def test_tiled_search_matches_brute_force_ranking(spark, spread):
    rng = np.random.default_rng(spread)
    matrix = rng.integers(-2, 3, (600, 6)) * rng.integers(1, spread + 1, (600, 1))
    matrix[::3], matrix[10] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    result_df = top_inner_products(
        create_vectors_df(spark, rows[::10]), create_vectors_df(spark, rows), 7, 25, 30
    )

    expected = {}
    for query_id, query in rows[::10]:
        ranking = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ query)
            if vec_id != query_id
        )
        expected |= {
            (query_id, rank, vec_id, -score): 1
            for rank, (score, vec_id) in enumerate(ranking[:7], start=1)
        }
    assert collect_multiset(result_df) == expected


def test_handles_null_duplicate_ragged_and_large_vectors(spark):
    large_value = 2**31 + 1
    rows = [
        (1, [large_value, 1]),
        (2, [large_value]),
        (2, [large_value]),
        (3, []),
        (4, [-1, 0, 5]),
        (4, [7]),
    ]
    rows += [(5, None), (6, [1, None]), (None, [9]), (7, [2**62])]
    result_df = top_inner_products(
        create_vectors_df(spark, [rows[0], *rows[-4:]]),
        create_vectors_df(spark, rows),
        20,
    )
    assert collect_multiset(result_df) == {
        (1, 1, 2, large_value * large_value): 1,
        (1, 2, 3, 0): 1,
        (1, 3, 4, -large_value): 1,
    }


def test_returns_no_rows_without_candidate_pairs(spark):
    single_row_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    for queries_df, corpus_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = top_inner_products(queries_df, corpus_df, 3)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.count() == 0
        )


def test_quantize_returns_null_for_non_finite_and_overflowing_values(spark):
    embedding = F.lit([0.5, -0.001, float("nan"), float("-inf"), 1e300])
    assert spark.range(1).select(quantize(embedding, 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = (
        np.random.default_rng(0).normal(size=(4000, 16)) * 1000 / np.arange(1, 17)
    ).astype(np.int64)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    norms = [np.linalg.norm(part, axis=1) for part in (matrix, matrix[:, 4:])]
    block = top_k._VectorBlock(
        np.arange(4000), matrix, norms[0], matrix[:, :4].astype(float), norms[1]
    )
    pair_counts = []
    original_exact_scores = top_k._exact_scores
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[2])) or original_exact_scores(*args),
    )
    top_k._search_tile(
        top_k._VectorBlock(*(field[::40] for field in block)),
        block,
        np.full(100, -(2**63)),
        5,
    )
    assert sum(pair_counts) < 0.1 * 100 * 4000
