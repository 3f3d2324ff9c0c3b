"""Exact top-k maximum inner product search, with pruning by norms and partial inner products.

The bounds come from Li et al., "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender Systems" (2017).
Vectors are scanned in descending norm order, and a query terminates early once the product of the norms falls below
its k-th score. Queries and vectors are rotated onto the collection's singular vectors, so the leading dimensions carry
most of each inner product. The partial inner product over those dimensions, plus the product of the residual norms
(Cauchy-Schwarz), gives an upper bound that prunes most pairs. Bounds are computed in floating point with a tolerance;
the remaining candidates are scored in integer arithmetic.

The unit of work is a *tile*: one block of queries and one block of vectors. Vector blocks are searched in waves of
increasing size, each using the scores from earlier waves as pruning thresholds.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierworks.llm.corpus import checkpoint_and_cleanup
from tierworks.llm.words import enumerate_groups
from tierworks.operators.ranking import number_rows
from tierworks.operators.skew import task_count

_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Inner products of vectors with norms below this limit fit in 64 bits.
_MAX_NORM = 3e9
_LEADING_ENERGY = 0.85
_TOLERANCE = 1e-9
_WAVE_GROWTH = 16
_VECTORS_PER_STEP = 256
_COMPONENTS_PER_BATCH = 1 << 20


class _VectorBlock(NamedTuple):
    """A block of vectors with their norms, ``leading`` rotated coordinates and residual norms (``rest``)."""

    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    leading: np.ndarray
    rest: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, non-finite and out-of-range components become null."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < _MAX_NORM, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    queries_per_block: int = 1024,
    vectors_per_block: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Self-matches are excluded, and ties go to the
    smaller id. A row is skipped if its id, its vector or a component is null, or if its norm is so large that a score
    could overflow. Shorter arrays are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    queries = checkpoint_and_cleanup(_filter_valid_vectors(queries))
    vectors = checkpoint_and_cleanup(_filter_valid_vectors(vectors))
    query_count, query_dim = queries.selectExpr("count(*)", "max(size(vector))").first()
    vector_count, vector_dim = vectors.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    rotation, leading_dims = _singular_basis(
        vectors, max(query_dim or 1, vector_dim or 1)
    )

    def search(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        thresholds = query_table["floor"].fill_null(np.iinfo(np.int64).min).to_numpy()
        sorted_vectors = vector_table.sort_by([("norm", "descending")])
        matches = _search_tile(
            _build_vector_block(query_table, rotation, leading_dims),
            _build_vector_block(sorted_vectors, rotation, leading_dims),
            thresholds,
            k,
        )
        return pa.table(matches, ["query_id", "vec_id", "score"])

    ordered = number_rows(
        vectors.withColumn("shortness", -F.col("norm")),
        ["shortness", "vec_id"],
        "place",
        after=-1,
    )
    blocks = checkpoint_and_cleanup(
        ordered.selectExpr(
            "vec_id", "vector", "norm", f"int(place DIV {vectors_per_block}) AS block"
        )
    )
    num_query_blocks = math.ceil(query_count / queries_per_block)
    num_vector_blocks = math.ceil(vector_count / vectors_per_block)

    top_k = _rank_top_k(
        queries.sparkSession.createDataFrame([], _SCORE_SCHEMA).limit(0), k
    )
    start_block = 0
    while num_query_blocks and start_block < num_vector_blocks:
        wave = range(
            start_block, min(max(1, start_block * _WAVE_GROWTH), num_vector_blocks)
        )
        candidates = blocks.where(F.col("block").between(wave[0], wave[-1]))
        active_queries = _filter_active_queries(
            queries, top_k, k, candidates.select(F.max("norm")).first()[0]
        )
        matches = _cogroup_tiles(
            active_queries, candidates, num_query_blocks, wave
        ).applyInArrow(search, _SCORE_SCHEMA)
        top_k = checkpoint_and_cleanup(
            _rank_top_k(top_k.drop("rank").unionByName(matches), k)
        )
        start_block = wave.stop
    return top_k


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    with_norm = typed.withColumn(
        "norm",
        F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"),
    )
    in_range = F.when(F.col("norm") < _MAX_NORM, F.struct("vector", "norm"))
    return (
        with_norm.groupBy("vec_id")
        .agg(F.min(in_range).alias("own"))
        .dropna()
        .select("vec_id", "own.*")
    )


def _singular_basis(vectors: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, and the number needed to capture most of the energy.

    They are computed from the Gram matrix, which is summed across partitions. Its size depends only on ``dim``.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            _to_matrix(batch["vector"], dim).astype(np.float64) for batch in batches
        )
        if np.any(gram := sum(matrix.T @ matrix for matrix in matrices)):
            yield pa.record_batch({"cell": np.arange(dim * dim), "value": gram.ravel()})

    cells = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(
        summed["cell"].to_numpy(), summed["value"].to_numpy(), dim * dim
    ).reshape(dim, dim)
    basis, energies, _ = np.linalg.svd(gram)
    return basis, 1 + int(
        np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum())
    )


def _filter_active_queries(
    queries: DataFrame, top_k: DataFrame, k: int, max_norm: float
) -> DataFrame:
    """Keep queries whose top k a vector of norm ``max_norm`` could enter, adding their k-th score as ``floor``."""
    thresholds = top_k.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    can_improve = F.col("norm") * (max_norm * (1 + _TOLERANCE)) >= F.col("floor")
    return queries.join(thresholds, "vec_id", "left").where(
        F.isnull("floor") | can_improve
    )


def _cogroup_tiles(
    queries: DataFrame, vectors: DataFrame, num_query_blocks: int, wave: range
):
    queries = queries.withColumn(
        "query_block", F.pmod(F.hash("vec_id"), F.lit(num_query_blocks))
    )
    queries = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(wave[0]), F.lit(wave[-1])))
    )
    vectors = vectors.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them.
    tile_keys = ("query_block", "block")
    num_partitions = task_count(queries.sparkSession)
    return (
        queries.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(vectors.repartition(num_partitions, *tile_keys).groupBy(*tile_keys))
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[enumerate_groups(pc.list_value_length(vectors).to_numpy())] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _build_vector_block(
    rows: pa.Table, rotation: np.ndarray, leading_dims: int
) -> _VectorBlock:
    matrix = _to_matrix(rows["vector"], len(rotation))
    rotated = matrix @ rotation
    residual_norms = np.linalg.norm(rotated[:, leading_dims:], axis=1)
    return _VectorBlock(
        rows["vec_id"].to_numpy(),
        matrix,
        rows["norm"].to_numpy(),
        rotated[:, :leading_dims],
        residual_norms,
    )


def _search_tile(
    queries: _VectorBlock, vectors: _VectorBlock, thresholds: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query ids, vector ids and scores for each query's top ``k`` matches at or above its threshold."""
    top_k = np.zeros((3, 0), np.int64)
    thresholds = thresholds.copy()
    for start in range(0, len(vectors.ids), _VECTORS_PER_STEP):
        norm_bounds = queries.norms * vectors.norms[start]
        active = np.flatnonzero(norm_bounds * (1 + _TOLERANCE) >= thresholds)
        if not len(active):
            break
        step = slice(start, start + _VECTORS_PER_STEP)
        bounds = queries.leading[active] @ vectors.leading[step].T + np.outer(
            queries.rest[active], vectors.rest[step]
        )
        rows, columns = np.nonzero(
            bounds >= (thresholds - _TOLERANCE * norm_bounds)[active, None]
        )
        rows, columns = active[rows], columns + start

        scores = _exact_scores(queries.exact, vectors.exact, rows, columns)
        is_match = (scores >= thresholds[rows]) & (
            queries.ids[rows] != vectors.ids[columns]
        )
        top_k = np.hstack(
            [top_k, np.stack([rows, vectors.ids[columns], scores])[:, is_match]]
        )
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        _, ranks = enumerate_groups(np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    return [queries.ids[top_k[0]], top_k[1].copy(), top_k[2].copy()]


def _exact_scores(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    num_batches = 1 + len(rows) * queries.shape[1] // _COMPONENTS_PER_BATCH
    batches = zip(
        np.array_split(rows, num_batches),
        np.array_split(columns, num_batches),
        strict=True,
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[left], vectors[right])
            for left, right in batches
        ]
    )
