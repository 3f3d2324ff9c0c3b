"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random

import pytest

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    jaccard_components,
    generate_text,
)
from tests.support import collect_multiset, session_settings, get_stage_metrics
from tierworks.llm import line_dedup
from tierworks.llm.line_dedup import (
    LineSimilarity,
    _compute_line_signatures,
    dedup_lines,
)
from tierworks.operators.skew import MIN_ROWS_SETTING


def get_shingles(line):
    line = line.strip(" ").lower()
    return {line[start : start + 7] for start in range(max(1, len(line) - 6))}


def brute_force_line_dedup(texts):
    lines = {
        (doc_id, position): line
        for doc_id, text in enumerate(texts)
        for position, line in enumerate(text.split("\n"))
    }
    roots = jaccard_components(
        {key: get_shingles(line) for key, line in lines.items()}, 75
    )
    retained_lines = [
        (doc_id, line)
        for (doc_id, position), line in lines.items()
        if roots[doc_id, position] == (doc_id, position)
    ]
    return {
        doc_id: "\n".join(
            line for line_doc_id, line in retained_lines if line_doc_id == doc_id
        )
        for doc_id in range(len(texts))
    }


@pytest.mark.usefixtures("only_native_steps", "split_small_keys")
def test_keeps_one_line_per_connected_component(spark):
    rng = random.Random(1)
    chain = [generate_text("chain", 60)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    variants = [
        replace_random_words(
            generate_text("crowd", 60), seed, rng.choice([1, 1, 2, 9, 12])
        )
        for seed in range(120)
    ]
    lines = (
        chain
        + variants
        + [generate_text(seed, 12) for seed in range(60)]
        + ["cookie notice"] * 100
    )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    cleaned = dedup_lines(create_documents_df(spark, texts).repartition(5))
    assert dict(
        cleaned.select("doc.doc_id", "doc.text").collect()
    ) == brute_force_line_dedup(texts)


def test_edge_case_rows(spark):
    long_line = generate_text("long", 30_000)
    many_lines = "\n".join(generate_text(seed, 4) for seed in range(3000))
    rows = [
        (-(2**63), "ok\n\n \t\nOK \nok!"),
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice\nok"),
        (3, "twice\nok"),
    ]
    rows += [
        (4, long_line),
        (5, replace_random_words(long_line, 0, 50)),
        (6, "=" * 900 + "\n" + "=" * 70),
        (2**63 - 1, many_lines),
    ]
    docs = create_documents_df(spark, rows)
    cleaned = dedup_lines(docs)
    assert cleaned.select("doc.*").dtypes == docs.dtypes
    assert collect_multiset(
        cleaned, "doc.doc_id", "doc.text", "doc.kept", "n_lines", "n_removed"
    ) == {
        (-(2**63), "ok\n\n \t\nok!", "own", 3, 1): 1,
        (1, None, "own", 0, 0): 1,
        (2, "", "own", 0, 0): 1,
        (3, "twice", "own", 2, 1): 2,
        (4, long_line, "own", 1, 0): 1,
        (5, "", "own", 1, 1): 1,
        (6, "=" * 900, "own", 2, 1): 1,
        (2**63 - 1, many_lines, "own", 3000, 0): 1,
    }


def test_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_lsh_recall_is_high_just_above_threshold(spark):
    originals = [
        generate_text(seed, num_words)
        for seed in range(2000)
        for num_words in (12, 18, 30, 90)
    ]
    pairs = [
        (line, replace_random_words(line, line, max(1, len(line) // 100)))
        for line in originals
    ]
    pairs = [
        (a, b)
        for a, b in pairs
        if 0.75
        <= len(get_shingles(a) & get_shingles(b))
        / len(get_shingles(a) | get_shingles(b))
        < 0.8
    ]
    signatures = _compute_line_signatures(
        create_documents_df(spark, ["\n".join(pair) for pair in pairs]),
        LineSimilarity(),
    )
    bands = {
        (row.doc_id, row.position): set(row.bands) - {None}
        for row in signatures.collect()
    }
    num_matched = sum(
        bool(bands[doc_id, 0] & bands[doc_id, 1]) for doc_id in range(len(pairs))
    )
    assert len(pairs) > 1000 and num_matched / len(pairs) > 0.98


@pytest.mark.parametrize("bands, groups", [(12, 4), (5, 2)])
def test_multiple_bands_share_one_aggregation_group(spark, bands, groups):
    signatures = _compute_line_signatures(
        create_documents_df(spark, [generate_text(seed, 200) for seed in range(10)]),
        LineSimilarity(bands=bands),
    )
    assert [len(set(row.bands) - {None}) for row in signatures.collect()] == [
        bands
    ] * 10

    plan_node = signatures._jdf.queryExecution().executedPlan().executedPlan().plan()
    row_counts = []
    while plan_node.children().nonEmpty():
        if plan_node.nodeName() == "HashAggregate":
            row_counts.append(plan_node.metrics().apply("numOutputRows").value())
        plan_node = plan_node.children().head()
    assert max(row_counts) == 10 * groups


def test_jaccard_and_bitmap_filters_keep_pair_exactly_at_threshold(spark):
    sets = spark.createDataFrame(
        [(n, list(range(n))) for n in (74, 75, 100)], "node bigint, shingles array<int>"
    )
    sketches = line_dedup._parity_sketches(sets)
    for df, join_condition in [
        (sets, line_dedup._meets_jaccard_threshold(75)),
        (sketches, line_dedup._passes_bitmap_filter(75)),
    ]:
        a, b = (df.selectExpr(f"struct(*) AS {side}") for side in "ab")
        assert collect_multiset(
            a.join(b, join_condition).where("a.node < b.node"), "a.node", "b.node"
        ) == {(74, 75): 1, (75, 100): 1}


def test_candidate_generation_shuffles_text_once_without_per_band_rows(spark):
    lines = [generate_text(seed, 150) for seed in range(3000)]
    lines += [replace_random_words(line, 0, 1) for line in lines[:10]]
    docs = create_documents_df(
        spark,
        ["\n".join(lines[start : start + 10]) for start in range(0, len(lines), 10)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = get_stage_metrics(spark, lambda: dedup_lines(docs))
    assert (
        sum(stage.shuffleWriteBytes() > sum(map(len, lines)) / 2 for stage in stages)
        == 1
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * len(lines)


def test_hash_collision_does_not_merge_near_duplicate_groups(spark):
    # The second line is crafted to have the same xxhash64 as the first.
    line = "an ordinary line"
    colliding_line = "ghqmgkdmx4la1ta9"
    docs = create_documents_df(
        spark, [line, colliding_line, colliding_line, f"{line}s", f"{colliding_line}s"]
    )
    assert docs.where("doc_id < 2").selectExpr("xxhash64(text)").distinct().count() == 1
    assert dict(dedup_lines(docs).select("doc.doc_id", "doc.text").collect()) == {
        0: line,
        1: colliding_line,
        2: "",
        3: "",
        4: "",
    }


@pytest.mark.parametrize("blocks, hot", [(1, []), (7, []), (100, [5 << 40])])
def test_finds_all_band_collisions_regardless_of_block_count(spark, blocks, hot):
    collisions = [
        (bucket, digest)
        for bucket in (-(2**63), -1, 0, 2**63 - 1)
        for digest in (-1, 1)
    ]
    collisions += [(5 << 40, digest) for digest in range(50)]
    singletons = [(digest << 40, digest) for digest in range(6, 200)]
    members = spark.createDataFrame(
        collisions + singletons, "bucket bigint, digest bigint"
    ).repartition(3)
    assert collect_multiset(
        line_dedup._find_band_collisions(members, blocks, hot)
    ) == dict.fromkeys(collisions, 1)


def test_sampling_detects_hot_bands_in_single_long_document(spark):
    repetitive_text = "\n".join(
        f"{generate_text('crowd', 60)} {i}" for i in range(4000)
    )
    with session_settings(spark, {MIN_ROWS_SETTING: "1000"}):
        band_count, hot_bands = line_dedup._estimate_bands(
            create_documents_df(spark, [repetitive_text]), LineSimilarity()
        )
    assert band_count == pytest.approx(12 * 4000, rel=0.2) and len(hot_bands) == 12
