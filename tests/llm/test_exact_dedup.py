"""Tests for exact deduplication against the persistent index."""

import pytest

from tests.llm.support import create_documents_df
from tests.support import collect_multiset, get_executed_plan
from tierworks.llm.exact_dedup import DigestIndex


@pytest.mark.usefixtures("only_native_steps")
def test_deduplicates_against_all_previous_batches(spark, tmp_path):
    def ingest_batch(*rows):
        index = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=len(rows))
        return collect_multiset(
            index.admit(create_documents_df(spark, list(rows))),
            "doc_id",
            "keep_id",
            "kept",
        )

    long_text = "Long " * 500_000
    first_batch = [
        (1, "Same"),
        (2, "sAME"),
        (3, None),
        (4, ""),
        (5, "É"),
        (5, "É"),
        (6, long_text),
        (None, "x"),
    ]
    expected = {
        (1, 2, False): 1,
        (2, 2, True): 1,
        (3, 4, False): 1,
        (4, 4, True): 1,
        (5, 5, True): 2,
        (6, 6, True): 1,
    }
    assert ingest_batch(*first_batch) == expected
    assert ingest_batch() == {}
    second_result = ingest_batch(
        (7, "same"), (8, "é"), (9, "same "), (10, long_text.upper())
    )
    assert second_result == {
        (7, 2, False): 1,
        (8, 8, True): 1,
        (9, 9, True): 1,
        (10, 6, False): 1,
    }
    assert ingest_batch(*first_batch) == expected

    reopened = DigestIndex(spark, str(tmp_path / "it's an index"))
    assert reopened.buckets == len(first_batch)
    assert collect_multiset(reopened.read(), "keep_id") == dict.fromkeys(
        [2, 4, 5, 6, 8, 9], 1
    )


def test_uses_sort_merge_join_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    index.admit(create_documents_df(spark, ["a", "b"]))
    plan = get_executed_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
