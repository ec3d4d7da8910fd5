"""Word splitting and 64-bit hashing of words, word n-grams and byte n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandloom.llm.arrays import RaggedArray, list_lengths, concat_ranges

# Word delimiters, formatted for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# SplitMix64 generator constants.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_SPLITMIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_HASH_BASE = int(_SPLITMIX_INCREMENT)
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers that decorrelates nearby values."""
    mixed = values.astype(np.uint64) + _SPLITMIX_INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _SPLITMIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SPLITMIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw_bytes = RaggedArray.from_binary(strings)
    return RaggedArray(
        mix64(concat_ranges(0, raw_bytes.lengths) * 256 + raw_bytes.values),
        raw_bytes.bounds,
    ).sums()


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of ``texts`` and each text as vocabulary indices. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = RaggedArray.of(
        is_word.astype(np.int64), list_lengths(word_lists)
    ).sums()
    encoded = words.filter(is_word).dictionary_encode()
    return encoded.dictionary, RaggedArray.of(encoded.indices.to_numpy(), word_counts)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text."""
    vocabulary, indices = split_words(texts)
    return RaggedArray(hash_strings(vocabulary)[indices.values], indices.bounds)


class RollingHash:
    """Polynomial rolling hash over any contiguous range of ``symbols``, which are either bytes or hashes."""

    def __init__(self, symbols: np.ndarray) -> None:
        terms = _powers(_HASH_BASE, len(symbols))
        terms *= (
            mix64(np.arange(256))[symbols] if symbols.dtype == np.uint8 else symbols
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(_HASH_BASE_INVERSE, len(symbols))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` symbols."""
        hashes = self._sums[length:] - self._sums[:-length]
        hashes *= self._shifts[: len(hashes)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
