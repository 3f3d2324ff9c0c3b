"""Vectorized word splitting and n-gram hashing for Arrow text batches, using NumPy arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use about 30 times as much memory as the input text.
_SLICE_BYTES = 2 << 20
# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words.

    Word ``i`` is ``vocabulary[codes[i]]``; text ``t`` spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, num_words)``."""
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                to_python_list(self.vocabulary.cast(pa.binary())),
            )
        )
        return (
            np.frombuffer(digests, np.uint64).reshape(-1, 2).T.take(self.codes, axis=1)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Texts must not be null."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    offsets = counts_to_offsets(is_word)[
        counts_to_offsets(parts.value_lengths().to_numpy())
    ]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def to_python_list(strings: pa.Array) -> list:
    """Convert to a list about 20 times faster than ``to_pylist``, which creates an Arrow scalar for each value."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_ngrams(word_hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of the ``length``-word n-gram at each position in ``starts``."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        state = mix64(state + word_hashes[offset:].take(starts))
    return state.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.view(np.uint64) * _MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each within ``_SLICE_BYTES`` excluding its last text."""
    slice_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _SLICE_BYTES
    )
    offsets = [*np.unique(slice_ids, return_index=True)[1].tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(offsets))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column to limit memory use."""
    return (batch[part] for batch in batches for part in text_slices(batch["text"]))
