"""Connected components of similar nodes that share a bucket, without generating all pairs in each bucket.

The first pass compares every member with its bucket leader, which connects a cluster of near-duplicates in linear
time. The second pass compares only pairs that are still in different components. No other pair could merge two
components, so the result matches an all-pairs comparison.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.llm.corpus import checkpoint_and_cleanup
from tierworks.operators.components import connected_components, merge_components
from tierworks.operators.joins import fanout_join, prefilter_history
from tierworks.session import tuned

_PAIR_SIDES = (("hub", "a"), ("other", "b"))
# A sketch filter is a long join condition. It runs four times slower as one generated method than when split up.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 5000}


class SketchFilter(NamedTuple):
    """A candidate pair filter with no false negatives.

    ``sketches`` summarizes the contents per ``node``; ``admits`` is a predicate on the structs ``a`` and ``b``.
    """

    sketches: Callable[[DataFrame], DataFrame]
    admits: Column


def bucket_components(
    members: DataFrame,
    may_link: Column,
    contents: DataFrame,
    links: Column,
    screen: SketchFilter | None = None,
) -> DataFrame:
    """Return (``node``, ``root``) for every node that is connected to a smaller one.

    ``members`` is a materialized table with ``bucket``, ``node``, ``priority`` (the lowest is the leader) and any
    columns needed by ``may_link``, a cheap prefilter on two member rows, ``a`` and ``b``. ``contents`` is a
    materialized table with one row per ``node``. ``links`` is the match predicate on two content rows, also ``a`` and
    ``b``, and is evaluated once per pair. The optional ``screen`` prunes most candidates in the second pass, where each
    outlier of a large cluster is paired with the whole cluster.
    """
    members = members.select(
        "bucket",
        "node",
        F.struct("priority", *members.drop("bucket", "priority")).alias("b"),
    )
    leaders = checkpoint_and_cleanup(
        members.groupBy("bucket").agg(
            F.min("b").alias("a"), F.count("*").alias("members")
        )
    )
    leader_pairs = checkpoint_and_cleanup(
        _deduplicate_pairs(members.join(leaders, "bucket").where(may_link))
    )
    components = connected_components(_verified(leader_pairs, contents, links))

    unresolved = _find_multi_component_buckets(
        checkpoint_and_cleanup(_filter_non_leaders(members, leaders)), components
    )
    if unresolved.isEmpty():
        return components
    unresolved_nodes = checkpoint_and_cleanup(unresolved.select("node").distinct())
    contents = prefilter_history(contents, unresolved_nodes, ["node"])
    if screen:
        sketches = checkpoint_and_cleanup(
            screen.sketches(contents.join(unresolved_nodes, "node", "semi"))
        )
        with_sketch = F.struct("b.*", *sketches.drop("node").columns).alias("b")
        unresolved = checkpoint_and_cleanup(
            unresolved.join(sketches, "node").select(
                "bucket", "root", "main", with_sketch
            )
        )
        may_link &= screen.admits
    candidates = _deduplicate_pairs(
        _cross_component_pairs(unresolved).where(may_link)
    ).join(leader_pairs, ["low", "high"], "anti")
    with tuned(candidates.sparkSession, _CODEGEN_CONF):
        candidates = checkpoint_and_cleanup(candidates)
    return merge_components(
        components, checkpoint_and_cleanup(_verified(candidates, contents, links))
    )


def bucket_links(
    members: DataFrame, may_link: Column, contents: DataFrame, links: Column
) -> DataFrame:
    """Return every matching pair as an edge from its ``low`` to its ``high`` node.

    See ``bucket_components`` for the arguments. Clusters of near-duplicates produce a very large number of edges.
    """
    a, b = (
        members.select("bucket", F.struct(*members.drop("bucket")).alias(side))
        for side in "ab"
    )
    candidates = _deduplicate_pairs(
        fanout_join(a, b, "bucket").where("a.node < b.node").where(may_link)
    )
    return _verified(checkpoint_and_cleanup(candidates), contents, links).toDF(
        "low", "high"
    )


def _filter_non_leaders(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return the non-leaders of buckets with more than two members; only they have pairs left to compare."""
    large_buckets = leaders.where("members > 2").select(
        "bucket", F.col("a.node").alias("leader")
    )
    return members.join(large_buckets, "bucket").where("node != leader").drop("leader")


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets with their ``root`` and the bucket's most frequent root, ``main``."""
    with_roots = checkpoint_and_cleanup(
        members.join(components, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    root_counts = with_roots.groupBy("bucket", "root").count().groupBy("bucket")
    largest = root_counts.agg(
        F.max(F.struct("count", "root")).root.alias("main"), F.count("*").alias("parts")
    )
    return checkpoint_and_cleanup(
        with_roots.join(
            checkpoint_and_cleanup(largest.where("parts > 1").drop("parts")), "bucket"
        )
    )


def _cross_component_pairs(members: DataFrame) -> DataFrame:
    """Pair bucket members from different components, without ever self-joining the bucket's largest component."""
    outliers = members.where("root != main").selectExpr(
        "bucket", "b AS a", "root AS own_root"
    )
    return fanout_join(outliers, members, "bucket").where(
        "root = main OR own_root < root"
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return distinct (``low``, ``high``) node pairs with ``hub``, the endpoint that is paired with many nodes."""
    endpoints = F.least("a.node", "b.node").alias("low"), F.greatest(
        "a.node", "b.node"
    ).alias("high")
    return (
        pairs.where("a.node != b.node")
        .groupBy(*endpoints)
        .agg(F.min("a.node").alias("hub"))
    )


def _verified(pairs: DataFrame, contents: DataFrame, links: Column) -> DataFrame:
    """Return the pairs whose contents satisfy ``links``.

    Hub contents are joined first, in sorted order, so that the repeated values compress well. Each pair is then
    verified in the partition of its other endpoint.
    """
    hubs, others = (
        contents.selectExpr(f"node AS {endpoint}", f"struct(*) AS {side}")
        for endpoint, side in _PAIR_SIDES
    )
    directed = pairs.selectExpr("hub", "if(hub = low, high, low) AS other")
    return (
        directed.join(hubs.hint("merge"), "hub")
        .join(others, "other")
        .where(links)
        .select("hub", "other")
    )
