"""Tests that tokenization and sequence packing preserve every token ID and add little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, generate_text
from tierworks.llm.corpus import read_table
from tierworks.llm.packing import assemble_sequences, pack_chunks, plan_patterns
from tierworks.llm.queries import TOKENIZER_FILE, packed_sequences
from tierworks.llm.tokenizing import TOKEN_DTYPE, tokenize_and_chunk


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], TOKEN_DTYPE) for encoding in encodings]


def get_sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_patterns_cover_histogram_within_capacity(histogram):
    patterns = plan_patterns(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert 0 < pattern.used == sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            packed_counts[length] += pattern.packs
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_fills_shortest_pack_first():
    assert {(p.lengths, p.packs) for p in plan_patterns({7: 1, 6: 2, 3: 2}, 10)} == {
        ((7,), 1),
        ((6, 3), 2),
    }


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_sequences(spark, name, by_word):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ é ́x y\x1cz 😀 <|endoftext|>'s 12",
        "x" * 3000,
        generate_text(0, 9000),
    ]
    texts.append("a \x01 b\x01")
    rows = [*enumerate(texts), (3, texts[3])]
    docs = create_documents_df(spark, [*rows, (None, "no id")])
    packed = pack_chunks(
        tokenize_and_chunk(docs, get_tokenizer_path(name), 1, 48, by_word).selectExpr(
            "*", "'own' AS before"
        ),
        48,
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 48, 7).collect()
    }

    expected = encode_texts(texts, name)
    assert Counter(
        (chunk.doc_id, chunk.start, chunk.before) for chunk in chunks
    ) == Counter(
        (doc_id, start, "own")
        for doc_id, _ in rows
        for start in range(0, len(expected[doc_id]), 48)
    )
    for chunk in chunks:
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, TOKEN_DTYPE)[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            ids.tolist()
            == expected[chunk.doc_id][chunk.start : chunk.start + 48].tolist()
        )
    for sequence_id, num_tokens in get_sequence_lengths(chunks).items():
        padding = np.frombuffer(sequences[sequence_id].ids, TOKEN_DTYPE)[
            num_tokens:
        ].tolist()
        assert num_tokens <= 48 and padding == (
            [] if num_tokens.bit_count() == 1 else [7] * (48 - num_tokens)
        )


def test_packs_corpus_with_under_one_percent_padding(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = dict(zip(texts, encode_texts(texts.values()), strict=True))
    chunks = packed_sequences(spark, sample_dir).collect()
    for chunk in chunks:
        ids = expected[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
    lengths = get_sequence_lengths(chunks).values()
    assert max(lengths) <= 2048 and sum(lengths) == sum(
        map(len, expected.values())
    ) > 0.99 * 2048 * len(lengths)


def test_accepts_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(
                create_documents_df(spark, []), get_tokenizer_path(), 1, 8
            ),
            8,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="length"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
