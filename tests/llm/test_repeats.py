"""Tests for word- and byte-level deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from demandloom.llm import queries, repeats, substring_dedup, suffix_dedup
from demandloom.llm.arrays import RaggedArray
from demandloom.llm.substring_dedup import remove_repeated_passages
from demandloom.llm.suffix_array import build_suffix_arrays
from demandloom.llm.suffix_dedup import remove_repeated_bytes
from demandloom.llm.winnowing import winnow, winnow_skew_aware
from tests.llm.corpora import (
    make_documents_df,
    make_overlapping_texts,
    random_words,
    add_dirty_data,
    split_words,
)
from tests.support import assert_same_rows

small_alphabet_texts = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes) | st.binary(),
    max_size=6,
)


def reference_repeat_masks(symbols_by_id, window, within_document):
    """Return a mask per document ID that flags the symbols covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, symbols in sorted(symbols_by_id.items()):
        doc_windows, masks[doc_id] = set(), [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            (seen if within_document else doc_windows).add(
                symbols[start : start + window]
            )
        seen |= doc_windows
    return masks


def mask_to_spans(mask):
    runs = (
        [pos for pos, _ in run]
        for is_repeat, run in groupby(enumerate(mask), lambda pair: pair[1])
        if is_repeat
    )
    return [{"start": positions[0], "length": len(positions)} for positions in runs]


def assert_words_removed(docs, texts, window):
    expected = []
    for doc_id, mask in reference_repeat_masks(
        {key: tuple(split_words(text)) for key, text in texts.items()}, window, False
    ).items():
        prefix, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", texts[doc_id] or ""
        )
        deduped_text = texts[doc_id] and prefix + "".join(
            word for word, is_repeat in zip(words, mask, strict=True) if not is_repeat
        )
        expected.append(
            (doc_id, deduped_text, len(mask), sum(mask), mask_to_spans(mask))
        )
    result = remove_repeated_passages(docs, window)
    assert_same_rows(
        result.select("doc_id", "text", "n_words", "n_removed", "spans"), expected
    )
    assert set(docs.columns) <= set(result.columns) and len(set(result.columns)) == len(
        result.columns
    )


def expected_byte_dedup_rows(texts, window):
    bytes_by_id = {key: (text or "").encode() for key, text in texts.items()}
    for doc_id, mask in reference_repeat_masks(bytes_by_id, window, True).items():
        yield doc_id, bytes(
            byte for byte, is_repeat in zip(bytes_by_id[doc_id], mask) if not is_repeat
        ), sum(mask), mask_to_spans(mask)


def assert_bytes_removed(docs, texts, window):
    result = remove_repeated_bytes(docs, window)
    assert_same_rows(
        result.select("doc_id", "kept", "n_removed", "spans"),
        expected_byte_dedup_rows(texts, window),
    )


PARAMETRIZE_WORDS_AND_BYTES = pytest.mark.parametrize(
    ("check", "window"), [(assert_words_removed, 13), (assert_bytes_removed, 100)]
)


@settings(deadline=None, derandomize=True, database=None)
@given(rows=small_alphabet_texts)
def test_suffix_arrays_equal_sorted_suffixes(rows):
    texts = RaggedArray.from_binary(pa.array(rows, pa.binary()))
    sorted_suffixes = (
        sorted((row[offset:], offset) for offset in range(len(row))) for row in rows
    )
    expected = [
        start + offset
        for start, suffixes in zip(texts.starts, sorted_suffixes)
        for _, offset in suffixes
    ]
    assert build_suffix_arrays(texts).tolist() == expected


@settings(deadline=None, derandomize=True, database=None)
@given(rows=small_alphabet_texts)
def test_every_window_has_one_segment_and_equal_windows_share_an_anchor(rows):
    texts = RaggedArray.from_binary(pa.array(rows, pa.binary()))
    hot_anchors = np.unique(
        np.concatenate([winnow(texts, 6, gram_size).anchor for gram_size in (2, 4)])
    )[::2]
    segments = winnow_skew_aware(texts, 6, (2, 4), hot_anchors)
    anchor_by_window = {}
    positions = []
    for anchor, _, start, length in zip(*segments):
        for pos in range(start, start + length - 5):
            assert (
                anchor_by_window.setdefault(
                    texts.values[pos : pos + 6].tobytes(), anchor
                )
                == anchor
            )
            positions.append(pos)
    assert sorted(positions) == [
        start + offset
        for start, row in zip(texts.starts, rows)
        for offset in range(len(row) - 5)
    ]


def test_word_dedup_matches_known_output(spark):
    texts = {
        3: "x a b\nc d  y\n",
        1: "a b c",
        2: "b c d",
        4: "p q r p q r",
        5: "A b c a b",
    }
    deduped_df = remove_repeated_passages(make_documents_df(spark, texts), min_words=3)
    assert_same_rows(
        deduped_df.select("doc_id", "text"), (texts | {3: "x y\n"}).items()
    )


@pytest.mark.parametrize("max_seeds", [1, substring_dedup.MAX_SEEDS_PER_ANCHOR])
def test_removes_frequently_repeated_passage_without_anchor_skew(
    spark, monkeypatch, max_seeds
):
    shuffled_anchors = []
    original_shared_segments = repeats._shared_segments

    def spy_shared_segments(segments, search):
        shuffled_anchors.extend(segments.select("anchor").collect())
        return original_shared_segments(segments, search)

    monkeypatch.setattr(repeats, "_shared_segments", spy_shared_segments)
    monkeypatch.setattr(substring_dedup, "MAX_SEEDS_PER_ANCHOR", max_seeds)
    passage = random_words(random.Random(3), 40)
    texts = {
        1: " ".join(passage[5:22]),
        2: " ".join(passage * 200),
        3: "la " * 5000,
        4: "la " * 5000,
    }
    one_doc_per_partition_df = reduce(
        DataFrame.union, (make_documents_df(spark, [row]) for row in texts.items())
    )
    assert_words_removed(one_doc_per_partition_df, texts, 13)
    assert max(Counter(shuffled_anchors).values()) <= 5


def test_byte_dedup_matches_known_output(spark):
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, {1: "aaaaaa", 2: "abcd-abcd", 3: "xab", 4: "cdéabcd"}),
        min_bytes=4,
    )
    assert_same_rows(
        deduped_df.select("doc_id", "kept"),
        [(1, b"a"), (2, b"abcd-"), (3, b"xab"), (4, "cdé".encode())],
    )


@pytest.mark.parametrize(
    ("check", "window"),
    [
        *((assert_words_removed, n_words) for n_words in (5, 13, 50)),
        *((assert_bytes_removed, n_bytes) for n_bytes in (20, 100)),
    ],
)
def test_overlapping_texts_match_reference(spark, check, window):
    texts = make_overlapping_texts(seed=window)
    check(make_documents_df(spark, texts), texts, window)


@PARAMETRIZE_WORDS_AND_BYTES
def test_hot_anchors_and_oversized_groups_do_not_affect_results(
    spark, monkeypatch, check, window
):
    monkeypatch.setattr(repeats, "SAMPLE_ONE_IN", 3)
    monkeypatch.setattr(repeats, "MAX_CROWDED_ANCHORS", 20)
    monkeypatch.setattr(substring_dedup, "MAX_SEEDS_PER_ANCHOR", 2)
    monkeypatch.setattr(suffix_dedup, "MAX_SEGMENTS_PER_ARRAY", 2)
    texts = make_overlapping_texts(seed=1)
    check(make_documents_df(spark, texts), texts, window)


@PARAMETRIZE_WORDS_AND_BYTES
def test_handles_very_long_texts_and_dirty_data(spark, check, window):
    long_text = " ".join(random_words(random.Random(2), 200_000))
    texts = {
        1: long_text,
        2: f"new {long_text[-3000:]}",
        3: "la " * 20_000,
        4: "la " * 50,
        5: None,
    }
    check(
        add_dirty_data(
            make_documents_df(
                spark, [*texts.items(), (2, "a lesser text under a known id")]
            )
        ),
        texts,
        window,
    )


@PARAMETRIZE_WORDS_AND_BYTES
def test_handles_empty_input(spark, check, window):
    check(make_documents_df(spark, {}), {}, window)


def test_repeated_bytes_query_matches_reference(spark, small):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    }
    expected = [
        (
            doc_id,
            len(deduped_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, n_removed, spans in expected_byte_dedup_rows(
            texts, 100
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small), expected)
