"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's *evidence* is the sum of its word and stem weights, which a logistic function maps to a probability.
Noisy-OR combines the sentence probabilities with a small *leak* term for toxicity that no feature explains. The weights
are trained on document labels only, but also identify the toxic sentences. The logistic function is shifted so that a
sentence without evidence has zero probability, so length alone never makes a document toxic.

Probabilities are represented as hazards, ``-log(1 - p)``, which are additive under noisy-OR.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierworks.llm.corpus import checkpoint_and_cleanup, select_texts
from tierworks.llm.words import (
    enumerate_groups,
    split_batches,
    split_words,
    counts_to_offsets,
    text_slices,
)
from tierworks.operators.frames import union_all

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)
_STEM_LENGTH = 4
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from words.
_TYPOGRAPHIC_MARKS = "¡¿«»‘’“”„…–—"

_BASELINE_LOGIT = -5.0
_MIN_TOXIC_DOCUMENTS = 2
_L1_PENALTY = 0.25
_LEARNING_RATE = 0.3
_STEPS = 300
# Drop random sentences at each step, so that a toxic term is learned even if it always co-occurs with another.
_DROPOUT_RATE = 0.15


class ToxicityModel(NamedTuple):
    """Trained model parameters. ``features`` are lowercase words and stems; stems end in a hyphen."""

    features: list[str]
    weights: np.ndarray
    leak: float


class _FeatureHits(NamedTuple):
    """The sentence index and feature index of every feature occurrence in a batch of sentences."""

    sentences: np.ndarray
    features: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    max_features: int = 4_000,
    max_hits: int = 1_000,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    To bound the cost, training samples up to ``per_class`` documents per label by hash, reweights them to the original
    class sizes, and uses the ``max_features`` features most associated with toxic documents. Documents with more than
    ``max_hits`` feature occurrences are excluded. Null labels are ignored, and conflicting labels resolve to 1.
    Without toxic examples, the model classifies nothing as toxic.
    """
    labeled = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    labeled = checkpoint_and_cleanup(
        labeled.join(docs.select("doc_id"), "doc_id", "semi")
    )
    class_dfs = (labeled.where(F.col("toxic") == label) for label in (False, True))
    sampled_labels = union_all(
        df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for df in class_dfs
    )
    sample = checkpoint_and_cleanup(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id").distinct()
    )

    class_sizes = {False: 0, True: 0} | dict(labeled.groupBy("toxic").count().collect())
    sample_sizes = {
        label: max(1, min(size, per_class)) for label, size in class_sizes.items()
    }
    features = _select_toxic_features(
        sample, sample_sizes[True], sample_sizes[False], max_features
    )
    bags = (
        _build_feature_bags(sample, features)
        .where(F.size("features") <= max_hits)
        .toArrow()
        .sort_by("doc_id")
    )
    clean_weight = max(1, class_sizes[False] / sample_sizes[False]) / max(
        1, class_sizes[True] / sample_sizes[True]
    )
    return _fit(bags, features, clean_weight)


def score_toxicity(
    model: ToxicityModel, text: Column, min_sentence_score: float = 0.5
) -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and the ``sentences`` scoring at least ``min_sentence_score``.

    Each sentence has ``start`` and ``end`` (0-based code point offsets, end exclusive) and its own ``score``. A
    sentence ends with a line feed, or with a space after a period, question mark or exclamation mark. The score of a
    null or empty text comes from the leak term alone and is below 0.5.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_batch(model, texts[part], min_sentence_score)
                for part in text_slices(texts)
            ]
        )

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(F.coalesce(text, F.lit("")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` with a non-null ``doc_id`` and a toxicity score below ``threshold``."""
    return docs.where("doc_id IS NOT NULL").where(
        score_toxicity(model, F.col("text")).score < threshold
    )


def _predict_batch(
    model: ToxicityModel, texts: pa.Array, min_sentence_score: float
) -> pa.StructArray:
    sentences, doc_indices = _split_sentences(texts)
    hits = _find_features(sentences, model.features)
    hazards = _hazard(
        np.bincount(hits.sentences, model.weights[hits.features], len(sentences))
    )
    scores = -np.expm1(-hazards)

    offsets = counts_to_offsets(pc.utf8_length(sentences).to_numpy())
    flagged = np.flatnonzero(scores >= min_sentence_score)
    doc_starts = offsets[np.searchsorted(doc_indices, doc_indices[flagged])]
    spans = pa.StructArray.from_arrays(
        [
            offsets[flagged] - doc_starts,
            offsets[flagged + 1] - doc_starts,
            scores[flagged],
        ],
        ["start", "end", "score"],
    )
    doc_spans = pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[flagged], np.arange(len(texts) + 1)), spans
    )
    doc_scores = -np.expm1(-model.leak - np.bincount(doc_indices, hazards, len(texts)))
    return pa.StructArray.from_arrays([doc_scores, doc_spans], ["score", "sentences"])


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all sentences, with ASCII punctuation replaced by spaces, and the index of each one's source text."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())
    byte_values = np.frombuffer(content, np.uint8)
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    spaces = np.flatnonzero(byte_values == ord(" "))
    end_spaces = spaces[np.isin(byte_values[spaces - 1], list(b".!?"))]
    ends = np.concatenate(
        [
            np.flatnonzero(byte_values == ord("\n")),
            end_spaces[~np.isin(end_spaces, offsets)],
        ]
    )
    sentence_offsets = np.union1d(offsets, ends + 1)
    buffers = [
        None,
        pa.py_buffer(sentence_offsets),
        pa.py_buffer(content.translate(_PUNCTUATION_TO_SPACES)),
    ]
    sentences = pa.Array.from_buffers(
        pa.large_string(), len(sentence_offsets) - 1, buffers
    )
    return sentences, np.searchsorted(offsets, sentence_offsets[:-1], "right") - 1


def _word_features(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased words and their stems. The stem is null for words that are too short."""
    terms = pc.utf8_lower(pc.utf8_trim(words.cast(pa.string()), _TYPOGRAPHIC_MARKS))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH), "-", ""
    )
    return [
        terms,
        pc.if_else(pc.greater_equal(pc.utf8_length(terms), _STEM_LENGTH), stems, None),
    ]


def _find_features(sentences: pa.Array, features: list[str]) -> _FeatureHits:
    words = split_words(sentences)
    feature_array = pa.array(features, pa.string())
    lookups = [
        pc.index_in(forms, feature_array).fill_null(-1).to_numpy()
        for forms in _word_features(words.vocabulary)
    ]
    feature_ids = np.stack(lookups, axis=1).take(words.codes, axis=0)
    positions, forms = np.nonzero(feature_ids >= 0)
    return _FeatureHits(
        np.searchsorted(words.bounds, positions, "right") - 1,
        feature_ids[positions, forms],
    )


def _select_toxic_features(
    sample: DataFrame, toxic_total: int, clean_total: int, limit: int
) -> list[str]:
    """Select up to ``limit`` features at least twice as frequent in toxic documents, most informative first."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences, doc_indices = _split_sentences(batch["text"])
            words = split_words(sentences)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for forms in _word_features(words.vocabulary):
                encoded = forms.dictionary_encode(null_encoding="encode")
                size = max(1, len(encoded.dictionary))
                pairs = pc.unique(
                    np.repeat(doc_indices, words.counts) * size
                    + encoded.indices.to_numpy()[words.codes]
                )
                pair_docs, codes = np.divmod(pairs.to_numpy(), size)
                num_toxic = np.bincount(
                    codes[is_toxic[pair_docs]], minlength=len(encoded.dictionary)
                )
                yield pa.record_batch(
                    {
                        "feature": encoded.dictionary,
                        "toxic": num_toxic,
                        "total": np.bincount(codes),
                    }
                )

    counts = sample.mapInArrow(
        count_doc_frequencies, "feature string, toxic bigint, total bigint"
    ).where("feature != ''")
    totals = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.expr("sum(total - toxic) AS clean")
    )
    lift = (F.col("toxic") / toxic_total) / ((F.col("clean") + 0.5) / clean_total)
    candidates = totals.where((F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (lift >= 2))
    return [
        row.feature
        for row in candidates.orderBy(
            (F.col("toxic") * F.log(lift)).desc(), "feature"
        ).take(limit)
    ]


def _build_feature_bags(sample: DataFrame, features: list[str]) -> DataFrame:
    """Return each document's label and feature occurrences, as parallel ``sentences`` and ``features`` index arrays."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sentences, doc_indices = _split_sentences(batch["text"])
            hits = _find_features(sentences, features)
            offsets = np.searchsorted(
                doc_indices[hits.sentences], np.arange(len(batch) + 1)
            )
            doc_hits = hits._replace(
                sentences=hits.sentences
                - np.searchsorted(doc_indices, doc_indices[hits.sentences])
            )
            lists = (
                pa.ListArray.from_arrays(offsets, column.astype(np.int32))
                for column in doc_hits
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["toxic"], *lists],
                ["doc_id", "toxic", *_FeatureHits._fields],
            )

    return sample.mapInArrow(
        encode,
        "doc_id bigint, toxic boolean, sentences array<int>, features array<int>",
    )


def _fit(bags: pa.Table, features: list[str], clean_weight: float) -> ToxicityModel:
    """Maximize the label likelihood with adaptive gradient steps, keeping the weights sparse and non-negative."""
    is_toxic = bags["toxic"].to_numpy()
    if not is_toxic.any():
        return ToxicityModel([], np.zeros(0), 0.0)
    hit_bags, _ = enumerate_groups(pc.list_value_length(bags["features"]).to_numpy())
    hit_sentences, hit_features = (
        pc.list_flatten(bags[name]).to_numpy() for name in _FeatureHits._fields
    )
    instances, hit_instances = np.unique(
        hit_bags << 32 | hit_sentences, return_inverse=True
    )
    instance_bags = instances >> 32

    # The last parameter is the log of the leak, clipped so that the leak alone cannot flag a document as toxic.
    parameters = np.append(np.ones(len(features)), -3.0)
    lower = np.append(np.zeros(len(features)), -12.0)
    upper = np.append(np.full(len(features), np.inf), -1.0)
    mean_sq_grad = np.zeros_like(parameters)
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        leak = np.exp(parameters[-1])
        keep_mask = rng.random(len(instances)) > _DROPOUT_RATE
        evidence = np.bincount(hit_instances, parameters[hit_features], len(instances))
        hazards = leak + np.bincount(
            instance_bags, keep_mask * _hazard(evidence), len(is_toxic)
        )
        hazard_grad = np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), clean_weight
        )
        evidence_grad = (
            keep_mask
            * hazard_grad[instance_bags]
            / (1 + np.exp(-evidence - _BASELINE_LOGIT))
        )
        weight_grad = (
            np.bincount(hit_features, evidence_grad[hit_instances], len(features))
            + _L1_PENALTY
        )
        gradient = np.append(weight_grad, leak * hazard_grad.sum())
        mean_sq_grad += (gradient**2 - mean_sq_grad) / min(step + 1, 10)
        update = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * gradient
            / (np.sqrt(mean_sq_grad) + 1e-9)
        )
        parameters = np.clip(parameters - update, lower, upper)

    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        [features[i] for i in nonzero],
        parameters[nonzero],
        float(np.exp(parameters[-1])),
    )


def _hazard(evidence: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, evidence + _BASELINE_LOGIT) - np.logaddexp(
        0, _BASELINE_LOGIT
    )
