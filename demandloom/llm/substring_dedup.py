"""Word-level substring deduplication across documents, using seed-and-extend matching."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from demandloom.functions.evaluation import evaluate_once
from demandloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_key_runs,
    iter_text_slices,
)
from demandloom.llm.frames import deduplicate_by_key
from demandloom.llm.hashing import RollingHash, word_hashes
from demandloom.llm.repeats import (
    SPANS,
    RepeatSearchConfig,
    CandidateSegments,
    Spans,
    find_repeats,
)

MAX_SEEDS_PER_ANCHOR = 2000

_RESULTS = {"text": "string", "n_words": "long", "n_removed": "long", "spans": SPANS}


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in a document with a smaller ``doc_id``.

    Documents are joined on winnowed anchors, each match is extended in both directions, and maximal repeats of at
    least ``min_words`` are removed. Words are split on ASCII whitespace and compared by 64-bit fingerprint, without
    normalization. Repeats are detected against the original input, and repeats within a single document are kept.

    Returns the rows of ``docs`` with the deduplicated ``text`` (all other whitespace is preserved), ``n_words``,
    ``n_removed`` and ``spans`` (the maximal removed spans, in words). These overwrite input columns of the same
    name. Null text stays null and has zero words; long texts are never truncated. Rows with a null id are dropped,
    and duplicate ids keep the row with the greatest text. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    seed_length = max(1, min(min_words // 2, 8))
    search = RepeatSearchConfig(
        symbols=word_hashes,
        dtype=np.uint64,
        window=min_words,
        grams=(
            (seed_length, min_words - seed_length)
            if min_words > 4 * seed_length
            else (seed_length,)
        ),
        within_document=False,
        match=extend_seeds,
        max_rivals=MAX_SEEDS_PER_ANCHOR,
    )
    docs_with_spans = docs.drop("spans").join(
        find_repeats(docs, search), "doc_id", "left"
    )
    result_struct = arrow_udf(
        _remove_word_spans,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULTS.items()),
    )("text", "spans")
    return docs_with_spans.withColumn(
        "spans", evaluate_once(result_struct)
    ).withColumns({name: col("spans")[name] for name in _RESULTS})


def extend_seeds(
    rivals: CandidateSegments, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Extend seeds and return the spans, at least one window long, that match an earlier document.

    Each seed is only extended against the earliest seed in its group. A window that crosses a mismatch can only
    equal windows that diverge from the earliest seed at the same offset and with the same word, so those are grouped
    together for the next pass. Each pass lengthens a group's common context and avoids an all-pairs comparison.
    """
    words, window = rivals.symbols, search.window
    position, min_left, max_left = _find_seeds(rivals, search)
    group_keys = [rivals.anchor[words.row_at(position)]]
    matches = [np.zeros((2, 0), np.int64)]
    while len(position):
        row = words.row_at(position)
        order = np.lexsort([rivals.doc_id[row], *group_keys])
        position = position[order]
        min_left = min_left[order]
        max_left = max_left[order]
        row = row[order]
        run_starts, run_lengths = find_key_runs(*(key[order] for key in group_keys))
        earliest = run_starts.repeat(run_lengths)

        left_limit = position - words.bounds[row]
        right_limit = words.bounds[row + 1] - position
        left_length = _match_lengths(
            words.values,
            position - 1,
            earliest,
            np.minimum(left_limit, left_limit[earliest]),
            -1,
        )
        right_length = _match_lengths(
            words.values,
            position,
            earliest,
            np.minimum(right_limit, right_limit[earliest]),
            1,
        )
        is_repeat = (left_length + right_length >= window) & (
            rivals.doc_id[row[earliest]] < rivals.doc_id[row]
        )
        matches.append(
            np.stack([position - left_length, position + right_length])[:, is_repeat]
        )

        left_unmatched = [
            position,
            np.maximum(min_left, left_length + 1),
            max_left,
            earliest,
            -left_length - 1,
        ]
        right_unmatched = [
            position,
            min_left,
            np.minimum.reduce([max_left, left_length, window - right_length - 1]),
            earliest,
            right_length,
        ]
        unmatched = np.concatenate([left_unmatched, right_unmatched], axis=1)
        position, min_left, max_left, group, mismatch_offset = unmatched[
            :, unmatched[1] <= unmatched[2]
        ]
        group_keys = [words.values[position + mismatch_offset], mismatch_offset, group]
    starts, ends = np.concatenate(matches, axis=1)
    return starts, ends


def _find_seeds(rivals: CandidateSegments, search: RepeatSearchConfig) -> np.ndarray:
    """Return each anchor's position and the minimum and maximum number of words a window can have to its left."""
    words, seeds = rivals.symbols, []
    rolling_hash = RollingHash(words.values)
    anchors = rivals.anchor.repeat(words.lengths)
    for gram_size in (*search.grams, search.window):
        gram_hashes = rolling_hash.sliding(gram_size).view(np.int64)
        position = np.flatnonzero(gram_hashes == anchors[: len(gram_hashes)])
        row = words.row_at(position)
        min_left = np.maximum(0, position + search.window - words.bounds[row + 1])
        max_left = np.minimum(position - words.bounds[row], search.window - gram_size)
        seeds.append(np.stack([position, min_left, max_left])[:, min_left <= max_left])
    return np.concatenate(seeds, axis=1)


def _match_lengths(
    words: np.ndarray,
    place: np.ndarray,
    reference: np.ndarray,
    limit: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from ``place`` and ``place[reference]`` in direction ``step``, up to ``limit``."""
    shifts = step * concat_ranges(0, limit)
    starts = lengths_to_offsets(limit)[:-1]
    is_mismatch = (
        words[place.repeat(limit) + shifts]
        != words[place[reference].repeat(limit) + shifts]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
    return np.minimum(mismatches[np.searchsorted(mismatches, starts)] - starts, limit)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], Spans.from_lists(spans[chunk]))
            for chunk in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: Spans) -> pa.Array:
    """Remove the words in ``spans`` along with their trailing whitespace."""
    text_bytes = RaggedArray.from_binary(texts)
    is_space = (text_bytes.values == 32) | (
        (text_bytes.values >= 9) & (text_bytes.values <= 13)
    )
    follows_space = np.append(True, is_space)
    follows_space[text_bytes.starts] = True
    word_starts = np.flatnonzero(follows_space[:-1] & ~is_space)
    row_offsets = np.searchsorted(word_starts, text_bytes.bounds)

    first_word = row_offsets[spans.row] + spans.start
    ends = np.minimum(
        np.append(word_starts, len(text_bytes.values))[first_word + spans.length],
        text_bytes.bounds[spans.row + 1],
    )
    byte_spans = Spans(
        spans.row,
        word_starts[first_word] - text_bytes.starts[spans.row],
        ends - word_starts[first_word],
    )
    deduplicated = byte_spans.removed_from(text_bytes).to_binary().view(pa.string())
    deduplicated = deduplicated.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
    fields = [
        deduplicated,
        np.diff(row_offsets),
        spans.totals(len(texts)),
        spans.to_lists(len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, list(_RESULTS))
