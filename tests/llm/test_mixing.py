"""Tests for source mixing by systematic sampling."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, table
from tests.support import collect_multiset, session_settings
from tierworks.llm.mixing import (
    allocate_copies,
    assign_cyclic_weights,
    replicate_documents,
)
from tierworks.llm.prefix_sums import with_exclusive_prefix_sum


def test_assigns_weights_in_source_code_point_order(spark):
    sources = ["b", None, "\U0001f600", "", "B", "￮", "b"]
    weights = assign_cyclic_weights(
        create_documents_df(spark, [""] * len(sources), sources.__getitem__), [5, 2, 1]
    )
    assert dict(weights.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "￮": 5,
        "\U0001f600": 2,
        None: 1,
    }


@pytest.mark.usefixtures("only_native_steps")
def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = ["a"] * 9 + ["b"] * 100 + ["c"] * 700 + [None] * 160
    docs = create_documents_df(
        spark,
        ["w " * rng.choice([1, 5, 5, 40, 300]) for _ in sources],
        sources.__getitem__,
    )
    weights = table(
        spark, "source string, weight int", [("a", 9), ("b", 3), ("c", 2), (None, 1)]
    )
    rows = allocate_copies(docs, weights).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert sorted(
            allocate_copies(docs.repartition(7), weights).collect()
        ) == sorted(rows)

    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    remaining = sum(sizes.values()) - 3 * sizes["a"] - 3 * sizes["b"]
    for source, target in {
        "a": 3 * sizes["a"],
        "b": 3 * sizes["b"],
        "c": remaining * 2 / 3,
        None: remaining / 3,
    }.items():
        source_rows, rate = rows_by_source[source], target / sizes[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) < 300


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (4, "w " * 200_000),
        (None, "no id"),
    ]
    docs = create_documents_df(
        spark, rows, {1: "silent", 2: "silent", 3: None, 4: "unweighted"}.get
    )
    allocation = allocate_copies(
        docs, table(spark, "source string, weight int", [("silent", 1), (None, 1)])
    )
    assert collect_multiset(
        allocation, "doc_id", "size", "source_size", "target", "taken"
    ) == {
        (1, 0, 0, 0.0, 0): 1,
        (2, 0, 0, 0.0, 0): 1,
        (3, 2, 4, 12.0, 12): 1,
        (4, 200_000, 200_000, 0.0, 0): 1,
    }
    mixed = replicate_documents(docs, allocation)
    assert mixed.dtypes == docs.dtypes
    assert collect_multiset(mixed, "doc_id", "copies") == {(3, "own"): 6}


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert (
        replicate_documents(
            docs, allocate_copies(docs, assign_cyclic_weights(docs, [1]))
        ).count()
        == 0
    )


def test_prefix_sums_match_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 7, 2), 0) AS key", "id % 5 AS level", "id % 11 AS n"
    )
    actual = with_exclusive_prefix_sum(
        df, "n", ["key"], F.xxhash64("id"), order_by=["level"]
    )
    expected = df.selectExpr(
        "*", "sum(n) OVER (PARTITION BY key ORDER BY level, xxhash64(id)) - n"
    )
    assert collect_multiset(actual) == collect_multiset(expected)
