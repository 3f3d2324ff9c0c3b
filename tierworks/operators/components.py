"""Connected components by distributed union-find, using only DataFrame operations.

Each iteration hooks every root onto its smallest neighboring root (union), flattens the trees by pointer jumping
(find, with path compression) and keeps the edges that still connect two trees. Two iterations at least halve the
number of roots in a component, and each jump halves the depth of a tree.

Every join is between two materialized tables, the plan shape in which adaptive query execution (AQE) can split the
skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierworks.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for an edge list of two bigint columns; ``root`` is the component's smallest id.

    Roots and isolated nodes have no row of their own.
    """
    unique_edges = _deduplicate_edges(edges)
    return merge_components(_hook_and_compress(unique_edges), unique_edges)


def merge_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge materialized ``edges`` into a ``forest`` returned by ``connected_components``."""
    remaining_edges = edges.toDF("node", "root")
    trees = forest
    while not (remaining_edges := _contract_edges(remaining_edges, trees)).isEmpty():
        trees = _hook_and_compress(remaining_edges)
        forest = materialize(
            _replace_with_parent(forest, "root", trees).unionByName(trees)
        )
    return forest


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orienting each edge from its larger id (``node``) to its smaller (``root``)."""
    endpoints = edges.toDF("a", "b").where("a != b")
    return materialize(
        endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )


def _hook_and_compress(edges: DataFrame) -> DataFrame:
    """Hook each node onto its smallest lower-id neighbor, then compress paths so it points to its tree's root."""
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
    while (
        not parents.select(F.col("root").alias("node"))
        .distinct()
        .join(parents, "node")
        .isEmpty()
    ):
        parents = materialize(_replace_with_parent(parents, "root", parents))
    return parents


def _contract_edges(edges: DataFrame, trees: DataFrame) -> DataFrame:
    return _deduplicate_edges(
        _replace_with_parent(_replace_with_parent(edges, "node", trees), "root", trees)
    )


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace one endpoint of every edge with its parent, if it has one."""
    joined = edges.join(parents.toDF(endpoint_col, "parent"), endpoint_col, "left")
    return joined.withColumn(endpoint_col, F.coalesce("parent", endpoint_col)).select(
        "node", "root"
    )
