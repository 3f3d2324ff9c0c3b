"""Tokenize documents and split the token ids into chunks."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tierworks.llm.corpus import select_texts
from tierworks.llm.words import to_python_list, split_batches, split_words

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
# Cache size limit per Python worker: about a million words with their token ids.
_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the ids into chunks of at most ``max_length``.

    Returns ``doc_id``, ``start`` (the chunk's token offset), ``length``, ``doc_tokens`` and ``ids`` (``TOKEN_DTYPE``
    bytes). A null or empty text yields only ``eos_token_id``. Rows are not deduplicated, since a data mixture repeats
    rows on purpose.

    ``tokenizer_path`` points to a ``tokenizers`` library file and is read only on the driver. ``by_word`` encodes each
    distinct word once. That is several times faster, but correct only for tokenizers that split on whitespace and
    discard it.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # A worker deserializes a broadcast once, so its tasks share the loaded tokenizer and the word cache.
    cache = pa.record_batch(
        {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    )
    state = SimpleNamespace(definition=tokenizer_json, tokenizer=None, known=cache)
    encoder = docs.sparkSession.sparkContext.broadcast(state)
    encode = _encode_words if by_word else _encode_texts
    eos_bytes = np.array([eos_token_id], TOKEN_DTYPE).tobytes()
    itemsize = TOKEN_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(),
                encode(encoder.value, batch["text"]),
                strict=True,
            ):
                ids = encoded + eos_bytes
                num_tokens = len(ids) // itemsize
                for start in range(0, num_tokens, max_length):
                    chunk = ids[start * itemsize : (start + max_length) * itemsize]
                    chunks.append(
                        (doc_id, start, len(chunk) // itemsize, num_tokens, chunk)
                    )
            yield pa.record_batch(
                list(zip(*chunks, strict=True)),
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return select_texts(docs).mapInArrow(tokenize_partition, _CHUNK_SCHEMA)


def _encode_texts(encoder: SimpleNamespace, texts: pa.Array) -> list[bytes]:
    return [_tokenize(encoder, text).tobytes() for text in texts.to_pylist()]


def _encode_words(encoder: SimpleNamespace, texts: pa.Array) -> list[bytes]:
    words, cache = split_words(texts), encoder.known
    vocabulary = words.vocabulary.cast(pa.string())
    cached_codes = pc.index_in(cache["word"], vocabulary)
    cache_hits = cached_codes.drop_null().to_numpy()
    cache_misses = np.delete(np.arange(len(vocabulary)), cache_hits)

    new_words = vocabulary.take(cache_misses)
    id_batches = (
        _tokenize_words(encoder, batch)
        for batch in batched(to_python_list(new_words), _WORDS_PER_CALL)
    )
    new_ids = pa.array(list(chain.from_iterable(id_batches)), pa.binary())
    if cache.nbytes < _CACHE_BYTES:
        encoder.known = pa.concat_batches(
            [cache, pa.record_batch({"word": new_words, "ids": new_ids})]
        )

    ids = pa.concat_arrays([cache["ids"].filter(cached_codes.is_valid()), new_ids])
    code_to_index = np.argsort(np.concatenate([cache_hits, cache_misses]))
    ids_by_text = pa.ListArray.from_arrays(
        words.bounds, ids.take(code_to_index[words.codes])
    )
    return pc.binary_join(ids_by_text, b"").to_pylist()


def _tokenize_words(encoder: SimpleNamespace, words: Sequence[str]) -> list[bytes]:
    """Return each word's token ids. Encoding one separator-joined string costs half as much as one call per word."""
    ids = _tokenize(encoder, "".join(f"{word} {_SEPARATOR} " for word in words))
    sep_ids = _tokenize(encoder, _SEPARATOR)
    id_bytes = ids.tobytes()
    ends = (
        (np.flatnonzero(ids == sep_ids[0]) * TOKEN_DTYPE.itemsize).tolist()
        if len(sep_ids) == 1
        else []
    )
    if len(ends) != len(words):
        # Fall back to one call per word: a word contains the separator, or the separator is not a single token.
        return [_tokenize(encoder, word).tobytes() for word in words]
    return [
        id_bytes[prev + TOKEN_DTYPE.itemsize : end]
        for prev, end in pairwise([-TOKEN_DTYPE.itemsize, *ends])
    ]


def _tokenize(encoder: SimpleNamespace, text: str) -> np.ndarray:
    if encoder.tokenizer is None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder.tokenizer = Tokenizer.from_str(encoder.definition)
        encoder.tokenizer.no_truncation()
        encoder.tokenizer.no_padding()
    return np.array(
        encoder.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )
