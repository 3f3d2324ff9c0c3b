"""Tests for which nodes the second linking pass processes."""

from pyspark.sql import functions as F

from tests.support import collect_multiset
from tierworks.llm.linking import SketchFilter, bucket_components


def test_sketches_only_nodes_with_remaining_candidate_pairs(spark):
    buckets = {10: [1, 2], 20: [3, 4, 5]}
    rows = [(bucket, node, 0) for bucket, nodes in buckets.items() for node in nodes]
    members = spark.createDataFrame(rows, "bucket bigint, node bigint, priority int")
    contents = spark.createDataFrame(
        list(enumerate("abcdd", start=1)), "node bigint, kind string"
    )
    sketched_nodes = []

    def sketch_spy(df):
        sketched_nodes.extend(row.node for row in df.collect())
        return df

    same_kind = F.expr("a.kind = b.kind")
    components = bucket_components(
        members, F.lit(True), contents, same_kind, SketchFilter(sketch_spy, same_kind)
    )
    assert collect_multiset(components, "node", "root") == {(5, 4): 1}
    assert sorted(sketched_nodes) == [4, 5]
