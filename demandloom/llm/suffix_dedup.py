"""Byte-level substring deduplication using suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from demandloom.functions.evaluation import evaluate_once
from demandloom.llm.arrays import (
    RaggedArray,
    concat_ranges,
    find_key_runs,
    iter_text_slices,
)
from demandloom.llm.frames import deduplicate_by_key
from demandloom.llm.repeats import (
    SPANS,
    RepeatSearchConfig,
    CandidateSegments,
    Spans,
    find_repeats,
)
from demandloom.llm.suffix_array import build_suffix_arrays

MAX_SEGMENTS_PER_ARRAY = 32

_RESULTS = {"kept": "binary", "n_removed": "long", "spans": SPANS}


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Substrings
    may overlap, never cross document boundaries and are matched against the original input. The corpus is sharded by
    content so that equal substrings land in the same shard, and identical segments in a shard are deduplicated by
    fingerprint, keeping the earliest. A suffix array is then built per shard, in which repeats are adjacent.

    Returns the rows of ``docs`` with ``kept`` (the remaining bytes; a removal may split a multi-byte character),
    ``n_removed`` and ``spans`` (the maximal removed spans). These overwrite input columns of the same name. Null
    text is treated as empty; long texts are never truncated. Rows with a null id are dropped, and duplicate ids keep
    the row with the greatest text. Empty input produces empty output.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    search = RepeatSearchConfig(
        symbols=RaggedArray.from_binary,
        dtype=np.uint8,
        window=min_bytes,
        grams=(max(1, min_bytes // 3), min_bytes * 7 // 8),
        within_document=True,
        match=later_neighbours,
        max_rivals=MAX_SEGMENTS_PER_ARRAY,
    )
    docs_with_spans = docs.drop("spans").join(
        find_repeats(docs, search), "doc_id", "left"
    )
    result_struct = arrow_udf(
        _remove_byte_spans,
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULTS.items()),
    )("text", "spans")
    return docs_with_spans.withColumn(
        "spans", evaluate_once(result_struct)
    ).withColumns({name: col("spans")[name] for name in _RESULTS})


def later_neighbours(
    rivals: CandidateSegments, search: RepeatSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of equal windows in each shard's suffix array and return all but the earliest window of each run."""
    segments, window = rivals.symbols, search.window
    run_starts, _ = find_key_runs(rivals.anchor)
    suffixes = build_suffix_arrays(
        RaggedArray(
            segments.values, segments.bounds[np.append(run_starts, len(segments))]
        )
    )

    is_window_start = np.zeros(len(segments.values), bool)
    is_window_start[concat_ranges(segments.starts, segments.lengths - window + 1)] = (
        True
    )
    suffixes = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(segments.values, window)[suffixes]
    run_starts, run_lengths = find_key_runs(windows.view(f"V{window}").ravel())
    # Segments within a shard are in corpus order, so the smallest offset is the earliest occurrence.
    repeat_starts = suffixes[
        suffixes > np.minimum.reduceat(suffixes, run_starts).repeat(run_lengths)
    ]
    return repeat_starts, repeat_starts + window


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[chunk], Spans.from_lists(spans[chunk]))
            for chunk in iter_text_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: Spans) -> pa.Array:
    deduplicated = spans.removed_from(RaggedArray.from_binary(texts)).to_binary()
    return pa.StructArray.from_arrays(
        [deduplicated, spans.totals(len(texts)), spans.to_lists(len(texts))],
        list(_RESULTS),
    )
