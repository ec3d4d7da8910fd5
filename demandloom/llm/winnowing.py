"""Split texts into segments by winnowing, so that identical windows always fall in segments with the same anchor.

A window's anchor is the minimum fingerprint of its n-grams (Schleimer et al., 2003). It depends only on the
window's contents, and adjacent windows usually share it. A segment is a run of windows whose leftmost anchor
occurrence is at the same text offset, so a segment never contains duplicate windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from demandloom.llm.arrays import RaggedArray, search_sorted, merge_spans
from demandloom.llm.hashing import RollingHash


class Segments(NamedTuple):
    """Parallel arrays of each segment's anchor, content hash (``digest``), start offset (``place``) and length."""

    anchor: np.ndarray
    digest: np.ndarray
    place: np.ndarray
    length: np.ndarray


def winnow(texts: RaggedArray, window_size: int, ngram_size: int) -> Segments:
    """Split every row of ``texts`` into segments. Each window belongs to exactly one segment."""
    has_window = texts.lengths >= window_size
    starts = texts.starts[has_window]
    stops = texts.bounds[1:][has_window] - window_size + 1
    if not len(starts):
        return Segments(*np.zeros((4, 0), np.int64))

    hasher = RollingHash(texts.values)
    ngram_hashes = hasher.sliding(ngram_size).view(np.int64)
    anchors = _sliding_minimum(ngram_hashes, window_size - ngram_size + 1)
    is_boundary = np.zeros(len(anchors) + 1, bool)
    # A segment ends when a smaller hash enters the window or the anchor n-gram leaves, even if an equal one remains.
    is_boundary[1:-1] = (anchors[1:] < anchors[:-1]) | (
        ngram_hashes[: len(anchors) - 1] == anchors[:-1]
    )
    is_boundary[starts] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary[starts[0] :]) + starts[0]
    within_row = (
        boundaries[:-1] < stops[np.searchsorted(starts, boundaries[:-1], "right") - 1]
    )
    offsets = boundaries[:-1][within_row]
    lengths = np.diff(boundaries)[within_row] + window_size - 1
    return Segments(
        anchors[offsets], hasher.at(offsets, lengths).view(np.int64), offsets, lengths
    )


def winnow_skew_aware(
    texts: RaggedArray,
    window_size: int,
    ngram_sizes: Sequence[int],
    hot_anchors: np.ndarray,
) -> Segments:
    """Like :func:`winnow`, but re-anchor windows whose anchor is in ``hot_anchors`` using the next n-gram size.

    ``hot_anchors`` must be sorted. The final fallback hashes the whole window, so only identical windows are grouped.
    """
    results = []
    spans, span_starts = texts, texts.starts
    for ngram_size in (*ngram_sizes, window_size):
        segments = winnow(spans, window_size, ngram_size)
        offsets = (
            segments.place + (span_starts - spans.starts)[spans.row_at(segments.place)]
        )
        is_hot = search_sorted(hot_anchors, segments.anchor)[1] & (
            ngram_size < window_size
        )
        results.append(np.stack(segments._replace(place=offsets))[:, ~is_hot])
        span_starts, span_stops = merge_spans(
            offsets[is_hot], (offsets + segments.length - window_size + 1)[is_hot]
        )
        spans = texts.cut(span_starts, span_stops - span_starts + window_size - 1)
    return Segments(*np.concatenate(results, axis=1))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
