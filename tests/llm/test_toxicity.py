"""Tests for the toxicity classifier trained on document-level labels. The toxic words are synthetic."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_text, table
from tests.support import collect_multiset
from tierworks.llm.corpus import read_table
from tierworks.llm.queries import train_toxicity_model, toxicity_scores
from tierworks.llm.toxicity import score_toxicity, drop_toxic, train

TOXIC_WORDS = ["zwurt", "vyx", "qüzzle"]


def create_labels_df(spark, rows):
    return table(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    vocabulary = generate_text("vocabulary", 300).split()
    texts = []
    for doc_id in range(400):
        sentences = [rng.choices(vocabulary, k=8) for _ in range(rng.randint(1, 12))]
        if doc_id % 5 == 0:
            rng.choice(sentences)[3] = rng.choice(TOXIC_WORDS)
        texts.append(". ".join(map(" ".join, sentences)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (400, 0), (999, 1)]
    return train(
        create_documents_df(spark, [*texts, None, (5, texts[5])]),
        create_labels_df(spark, labels),
        per_class=200,
    )


def test_score_toxicity_returns_toxic_sentence_spans(spark, model):
    texts = [
        "Très bien 😀. You “ZWURT”, go! Fine.\nvyx,vyx",
        "Nothing here. " * 200_000 + "qüzzle",
        "Calm. " * 200_000,
    ]
    rows = (
        create_documents_df(spark, [*texts, "", None, " "])
        .coalesce(1)
        .select("text", score_toxicity(model, F.col("text")))
        .collect()
    )
    assert [prediction.score >= 0.5 for _, prediction in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert all(0 <= prediction.score <= 1 for _, prediction in rows)
    toxic_sentences = [
        [text[span.start : span.end] for span in prediction.sentences]
        for text, prediction in rows
    ]
    assert toxic_sentences == [
        ["You “ZWURT”, go! ", "vyx,vyx"],
        ["qüzzle"],
        [],
        [],
        [],
        [],
    ]


def test_drop_toxic_preserves_clean_rows_and_schema(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "vyx"), (2, None), (3, "kind"), (3, "kind"), (None, "kind")]
    )
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_multiset(clean_df, "doc_id", "text", "score") == {
        (2, None, "own"): 1,
        (3, "kind", "own"): 2,
    }
    assert drop_toxic(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "known", [[], [(0, 0)], [(0, 1)]], ids=["none", "only clean", "one toxic"]
)
def test_drops_no_rows_with_insufficient_labels(spark, known):
    docs_df = create_documents_df(spark, ["one text", "another", ""])
    assert (
        drop_toxic(docs_df, train(docs_df, create_labels_df(spark, known))).count() == 3
    )


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = (
        toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = collect_multiset(predictions_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    flipped_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_model, flipped_model = (
        train_toxicity_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert (
        original_model.features == flipped_model.features
        and original_model.weights.tolist() == flipped_model.weights.tolist()
    )
