"""Tokenize batches of texts into flat word arrays and hash word sequences."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemill.llm.arrays import (
    to_string_array,
    unpack_string_array,
    sizes_to_offsets,
    splitmix64,
)


class TokenizedTexts(NamedTuple):
    """All words in a batch, in order. ``offsets`` marks text boundaries; ``starts`` and ``ends`` are byte offsets."""

    strings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocab, word_ids = self.distinct()
        return hash_strings(vocab)[word_ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
    offsets, data = unpack_string_array(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return TokenizedTexts(
        to_string_array(sizes_to_offsets(ends - starts), data[in_word]),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(strings),
    )


def hash_sequences(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    seed: int = 0,
) -> np.ndarray:
    """Return a signed 64-bit polynomial rolling hash per word sequence, each computed from prefix sums in O(1)."""
    base = xxhash.xxh3_64_intdigest(b"", seed) & ~7 | 5
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(splitmix64(word_hashes + seed) * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    ).view(np.int64)


class WordCache:
    """Memoize an expensive per-word function across batches, using up to roughly ``max_bytes`` of memory.

    Entries are never evicted, since the first words seen in any text include the most frequent ones.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 32 << 20
    ):
        self._compute, self._capacity = compute, max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(misses.to_pylist())])
        if self._words.nbytes + self._values.nbytes < self._capacity:
            self._words, self._values = pa.concat_arrays([self._words, misses]), values
        return values.take(cache_idx)
