"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from demandloom.llm.arrays import RaggedArray, concat_ranges
from demandloom.llm.hashing import split_words, hash_strings

# Each worker caches token ids per word in a fixed-size hash table of about 60 MB.
MEMORY_BUCKETS = 2**19
_WORDS_PER_BUCKET = 4
_IDS_PER_WORD = 10

_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer for use inside tasks. The file is read once and broadcast, so executors do not need access to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition.decode()})

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncation or added special tokens. Null text yields no ids."""
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"].encode(texts)


class CachingEncoder:
    """Caches token ids per word, provided the tokenizer drops whitespace and encodes each word independently."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _splits_on_whitespace(self._tokenizer)
        id_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._hashes = np.zeros((MEMORY_BUCKETS, _WORDS_PER_BUCKET), np.uint64)
        self._lengths = np.zeros(self._hashes.size, np.uint8)
        self._ids = np.zeros(self._hashes.size * _IDS_PER_WORD, id_dtype)

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._is_wordwise:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in _decode_texts(texts)
            ]
            return RaggedArray.of(
                np.concatenate([[], *ids]).astype(np.uint32),
                np.fromiter(map(len, ids), np.int64),
            )
        vocabulary, words = split_words(texts)
        ids_by_word = self._ids_of(vocabulary).take(words.values)
        return RaggedArray(ids_by_word.values, ids_by_word.bounds[words.bounds])

    def _ids_of(self, vocabulary: pa.Array) -> RaggedArray:
        hashes = hash_strings(vocabulary)
        buckets = (hashes % np.uint64(len(self._hashes))).astype(np.int64)
        hits, slot_in_bucket = np.nonzero(self._hashes[buckets] == hashes[:, None])
        slots = buckets[hits] * _WORDS_PER_BUCKET + slot_in_bucket
        misses = np.delete(np.arange(len(hashes)), hits)
        lengths = self._lengths[slots].astype(np.int64)
        cached_ids = self._ids[concat_ranges(slots * _IDS_PER_WORD, lengths)]

        encoded = self._encode_words(_decode_texts(vocabulary.take(misses)))
        self._remember(hashes[misses], buckets[misses], encoded)
        combined = RaggedArray.of(
            np.append(cached_ids, encoded.values), np.append(lengths, encoded.lengths)
        )
        return combined.take(np.append(hits, misses).argsort(kind="stable"))

    def _remember(
        self, hashes: np.ndarray, buckets: np.ndarray, ids: RaggedArray
    ) -> None:
        """Cache token ids. A full bucket only evicts its last slot, since the words seen first tend to be the most frequent."""
        cacheable = np.flatnonzero(ids.lengths <= _IDS_PER_WORD)
        buckets, first_per_bucket = np.unique(buckets[cacheable], return_index=True)
        slots = buckets * _WORDS_PER_BUCKET + np.count_nonzero(
            self._hashes[buckets, :-1], axis=1
        )
        ids = ids.take(cacheable[first_per_bucket])
        self._hashes.flat[slots], self._lengths[slots] = (
            hashes[cacheable[first_per_bucket]],
            ids.lengths,
        )
        self._ids[concat_ranges(slots * _IDS_PER_WORD, ids.lengths)] = ids.values

    def _encode_words(self, words: list[str]) -> RaggedArray:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return RaggedArray.of(np.array(ids, np.uint32), lengths)


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.split() != [token.content] for token in added_tokens
    ):
        return False
    probe = " a b\tc\nd\ve\ff\rg  h . . 1 1 "
    normalized = (
        tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe
    )
    return [
        piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    ] == probe.split()


def _decode_texts(texts: pa.Array) -> list[str]:
    text_bytes = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in text_bytes]
