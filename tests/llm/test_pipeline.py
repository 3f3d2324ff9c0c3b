"""Stage-by-stage tests for the corpus pipeline. The texts and the toxic word are synthetic."""

import corpus_pipeline
from tests.llm.support import create_documents_df, generate_text, table
from tests.support import collect_multiset
from tierworks.llm.corpus import checkpoint_and_cleanup


def write_corpus(spark, output_dir, docs, labels):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_text = generate_text("story", 120)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40)
            + " zwurt" * (doc_id < 10)
            + "\nAll rights reserved.",
        )
        for doc_id in range(40)
    ]
    rewrapped = "\n".join(
        " ".join(base_text.split()[start : start + 10]) for start in range(0, 120, 10)
    )
    rows += [
        (40, base_text),
        (41, base_text),
        (42, rewrapped),
        (43, None),
        (44, ""),
        (45, "twice"),
        (45, "twice"),
    ]
    rows += [(46, generate_text("long", 50_000)), (None, "no id")]
    docs = create_documents_df(
        spark, rows, lambda doc_id: None if doc_id == 46 else "web"
    ).selectExpr("*", "0L AS n_chars")
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(doc_id, int(doc_id < 10)) for doc_id in range(40)]
    )

    results, current_df = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        results[name] = current_df = checkpoint_and_cleanup(
            stage(spark, current_df, corpus_dir)
        )
    ids = {name: collect_multiset(result, "doc_id") for name, result in results.items()}

    assert set(ids["toxicity"]) == set(range(10, 47))
    assert ids["toxicity"] - ids["line_dedup"] == {41: 1}
    assert collect_multiset(
        results["line_dedup"].where(
            "text LIKE '%reserved%' OR n_chars != length(text)"
        ),
        "doc_id",
    ) == {10: 1}
    assert ids["line_dedup"] - ids["ngram_jaccard_join"] == {42: 1}
    assert all(
        ids["mixing"][doc_id] == 3 * count
        for doc_id, count in ids["ngram_jaccard_join"].items()
        if doc_id != 46
    )
    assert (
        collect_multiset(results["packing"].where("start = 0"), "doc_id")
        == ids["mixing"]
    )


def test_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, create_documents_df(spark, []), [])
    )
    assert "sequence_id" in result.columns and result.count() == 0
