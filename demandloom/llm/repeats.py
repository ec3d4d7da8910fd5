"""Candidate generation and matching shared by word-level and byte-level substring deduplication.

1. Split texts into anchored segments and shuffle only their fingerprints, keyed by anchor.
2. Drop segments with a unique anchor, which cannot be repeats. Among identical segments, only the earliest remains
   a candidate.
3. Fetch the symbols of the remaining candidates (``rivals``) and run a matcher on each anchor group.

Exact copies are collapsed map-side, as are intra-document duplicates: segments that are identical to an earlier one
in the same document and inherit its result. The other source of skew is a common phrase that appears in many
different contexts. These hot anchors are detected by sampling, and their windows are assigned longer anchors. The
sample only affects which group equal windows land in, never whether they are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from demandloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    list_lengths,
    merge_spans,
    find_key_runs,
    rebatch_by_text_size,
    rebatch_by_group,
)
from demandloom.llm.frames import prepare_for_python_udf, scratch_tables
from demandloom.llm.hashing import mix64
from demandloom.llm.winnowing import winnow, winnow_skew_aware
from demandloom.runtime import materialize, default_partition_count

SPANS = "array<struct<start: int, length: int>>"

# Document sampling rate (1 in N) for hot anchor detection, and the maximum number of hot anchors to broadcast.
SAMPLE_ONE_IN = 25
MAX_CROWDED_ANCHORS = 2**18

_SEGMENTS_PER_MATCH = 4000


class CandidateSegments(NamedTuple):
    """Distinct segments with shared anchors, ordered so that each anchor group is contiguous."""

    anchor: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    symbols: RaggedArray


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Defines what counts as a repeat and how candidate segments are compared.

    ``symbols`` converts texts to rows of ``dtype``. A window of ``window`` symbols is a repeat if it also occurs in
    a document with a smaller id or, with ``within_document``, earlier in the same document. ``match`` returns the
    start and end offsets of the repeated spans in the candidates' ``symbols.values``. It receives at most
    ``max_rivals`` segments per anchor; larger groups are exploded into individual windows, with the same result.
    """

    symbols: Callable[[pa.Array], RaggedArray]
    dtype: type
    window: int
    grams: tuple[int, ...]
    within_document: bool
    match: Callable[
        [CandidateSegments, RepeatSearchConfig], tuple[np.ndarray, np.ndarray]
    ]
    max_rivals: int

    def __post_init__(self) -> None:
        if self.window < 2:
            raise ValueError("A repeat must be at least 2 symbols long")

    @property
    def precedence(self) -> list[str]:
        return ["doc_id", "start"] if self.within_document else ["doc_id"]


def find_repeats(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with repeated windows. Spans may overlap; ids must be unique."""
    texts = texts.select(col("doc_id").cast("long"), "text")
    span_columns = ["doc_id", "start", "length", "origin"]
    with scratch_tables(texts.sparkSession, "repeats") as write_scratch:
        shared = write_scratch(
            _shared_segments(
                _build_segments(prepare_for_python_udf(texts), search), search
            )
        )
        candidates = write_scratch(
            _attach_symbols(shared.filter(~col("is_copy")), texts, search)
        )
        is_small_group = col("rivals") <= search.max_rivals
        is_intra_doc_duplicate = col("origin").isNotNull()
        spans = (
            shared.filter(col("is_copy") & ~is_intra_doc_duplicate)
            .withColumn("origin", col("start"))
            .select(span_columns)
            .union(_match_groups(candidates.filter(is_small_group), search))
            .union(
                _match_windows(candidates.filter(~is_small_group), search).select(
                    span_columns
                )
            )
        )
        if not search.within_document:
            spans = _propagate_to_duplicates(
                spans, shared.filter(is_intra_doc_duplicate)
            )
        return materialize(
            spans.groupBy("doc_id").agg(
                collect_list(struct("start", "length")).alias("spans")
            )
        )


class Spans(NamedTuple):
    """Sorted, non-overlapping, non-adjacent intervals within the rows of a batch."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def union(cls, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Spans:
        packed_starts = (rows << 32) + starts
        packed_starts, packed_ends = merge_spans(packed_starts, packed_starts + lengths)
        return cls(
            packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends - packed_starts
        )

    @classmethod
    def from_lists(cls, span_lists: pa.Array) -> Spans:
        spans = span_lists.flatten()
        rows = np.arange(len(span_lists)).repeat(list_lengths(span_lists))
        return cls.union(
            rows, spans.field("start").to_numpy(), spans.field("length").to_numpy()
        )

    def to_lists(self, row_count: int) -> pa.Array:
        fields = [self.start.astype(np.int32), self.length.astype(np.int32)]
        offsets = lengths_to_offsets(np.bincount(self.row, minlength=row_count)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["start", "length"])
        )

    def totals(self, row_count: int) -> np.ndarray:
        return np.bincount(self.row, self.length, row_count).astype(np.int64)

    def removed_from(self, rows: RaggedArray) -> RaggedArray:
        starts = rows.starts[self.row] + self.start
        boundaries = np.concatenate(
            [
                [0],
                np.stack([starts, starts + self.length], axis=1).ravel(),
                rows.bounds[-1:],
            ]
        )
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        return RaggedArray.of(
            rows.values[keep_mask], rows.lengths - self.totals(len(rows))
        )


def _find_hot_anchors(texts: DataFrame, search: RepeatSearchConfig) -> np.ndarray:
    """Return a sorted array of the anchors with the most distinct segments in a sample of the documents."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            symbols = search.symbols(batch["text"])
            for gram_size in search.grams:
                yield pa.record_batch(
                    list(winnow(symbols, search.window, gram_size)[:2]),
                    ["anchor", "digest"],
                )

    sample = texts.filter(pmod(xxhash64("doc_id"), SAMPLE_ONE_IN) == 0)
    segment_counts = (
        sample.mapInArrow(compute_fingerprints, "anchor long, digest long")
        .distinct()
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        segment_counts.filter(col("count") > 1)
        .orderBy(desc("count"), "anchor")
        .limit(MAX_CROWDED_ANCHORS)
    )
    return np.sort(hot_anchors.select("anchor").toArrow()["anchor"].to_numpy())


def _build_segments(texts: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Split texts into fingerprinted segments. Duplicates found within a task get a null digest and a salted anchor.

    Of those, copies are emitted as merged spans, and intra-document duplicates with their ``origin``: the start
    offset of the segment they duplicate.
    """
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, search)
    )

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recurring = np.zeros((4, 0), np.int64)
        for batch in rebatch_by_text_size(batches):
            symbols = search.symbols(batch["text"])
            ids = batch["doc_id"].to_numpy()
            anchor, digest, position, length = winnow_skew_aware(
                symbols, search.window, search.grams, hot_anchors.value
            )
            row = symbols.row_at(position)
            start = position - symbols.starts[row]

            (origin, origin_id), recurring = _find_first_occurrences(
                [start, ids[row], digest, anchor], recurring
            )
            is_same_doc = origin_id == ids[row]
            is_first = is_same_doc & (origin == start)
            is_intra_doc_duplicate = (
                is_same_doc & ~is_first & (not search.within_document)
            )
            is_copy = ~is_first & ~is_intra_doc_duplicate

            null_origins = pa.nulls(len(row), pa.int32())
            yield _build_span_batch(
                ids[row],
                start,
                length,
                anchor=anchor,
                digest=digest,
                origin=null_origins,
            ).filter(is_first)
            copies = Spans.union(row[is_copy], start[is_copy], length[is_copy])
            yield _salted_span_batch(
                ids[copies.row],
                copies.start,
                copies.length,
                null_origins[: len(copies.row)],
            )
            yield _salted_span_batch(
                ids[row[is_intra_doc_duplicate]],
                start[is_intra_doc_duplicate],
                length[is_intra_doc_duplicate],
                pa.array(origin[is_intra_doc_duplicate], pa.int32()),
            )

    return texts.mapInArrow(
        split_into_segments,
        "doc_id long, start int, length int, anchor long, digest long, origin int",
    )


def _salted_span_batch(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, origins: pa.Array
) -> pa.RecordBatch:
    salted_anchors = mix64(mix64(ids).view(np.int64) + starts).view(np.int64)
    return _build_span_batch(
        ids,
        starts,
        lengths,
        anchor=salted_anchors,
        digest=pa.nulls(len(ids), pa.int64()),
        origin=origins,
    )


def _find_first_occurrences(
    segments: list[np.ndarray], recurring: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and document id of each segment's first occurrence, and the updated ``recurring`` state.

    Both inputs hold start, document id, digest and anchor, and both are searched. The new state is the first
    occurrence of each segment seen more than once. Carrying it across batches reduces a very common segment to one
    row per task.
    """
    _, _, digest, anchor = combined = np.concatenate([segments, recurring], axis=1)
    order = np.lexsort(combined[:3])
    run_starts, run_lengths = find_key_runs(digest[order], anchor[order])
    first_index = np.empty_like(order)
    first_index[order] = order[run_starts].repeat(run_lengths)
    return (
        combined[:2, first_index[: len(segments[0])]],
        combined[:, order[run_starts[run_lengths > 1]]],
    )


def _shared_segments(segments: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Keep segments that duplicate an earlier one (``is_copy``) or have other candidates (``rivals``) to compare with."""
    by_anchor = Window.partitionBy("anchor")
    by_fingerprint = Window.partitionBy("anchor", "digest").orderBy(search.precedence)
    is_known_copy = col("digest").isNull()
    candidate_doc_id = when(~col("is_copy"), col("doc_id"))
    candidate_count = count(candidate_doc_id).over(by_anchor)
    has_multiple_docs = F.min(candidate_doc_id).over(by_anchor) < F.max(
        candidate_doc_id
    ).over(by_anchor)
    return (
        segments.withColumn("is_shared", count("*").over(by_anchor) > 1)
        .filter(is_known_copy | col("is_shared"))
        .withColumn("is_copy", is_known_copy | (F.rank().over(by_fingerprint) > 1))
        .withColumns(
            {
                "rivals": candidate_count,
                "is_open": (
                    candidate_count > 1 if search.within_document else has_multiple_docs
                ),
            }
        )
        .filter(col("is_copy") | col("is_open"))
        .withColumn("anchor", when(~col("is_copy"), col("anchor")))
        .select("doc_id", "start", "length", "is_copy", "origin", "rivals", "anchor")
    )


def _attach_symbols(
    segments: DataFrame, texts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    def extract_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            symbols = search.symbols(batch["text"])
            row = np.arange(len(batch)).repeat(list_lengths(batch["wanted"]))
            anchor, candidate_count, start, length = (
                field.to_numpy() for field in batch["wanted"].flatten().flatten()
            )
            content = symbols.cut(symbols.starts[row] + start, length).to_binary()
            ids = batch["doc_id"].to_numpy()[row]
            yield _build_span_batch(
                ids,
                start,
                length,
                anchor=anchor,
                rivals=candidate_count,
                symbols=content,
            )

    segment_list = collect_list(struct("anchor", "rivals", "start", "length")).alias(
        "wanted"
    )
    texts_with_segments = texts.join(
        segments.groupBy("doc_id").agg(segment_list), "doc_id"
    )
    return texts_with_segments.mapInArrow(
        extract_symbols,
        "doc_id long, start int, length int, anchor long, rivals long, symbols binary",
    )


def _match_groups(rivals: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"], _SEGMENTS_PER_MATCH):
            symbols = RaggedArray.from_binary(batch["symbols"], search.dtype)
            candidates = CandidateSegments(
                *(batch[name].to_numpy() for name in ("anchor", "doc_id", "start")),
                symbols,
            )
            starts, ends = search.match(candidates, search)
            row = symbols.row_at(starts)
            matches = Spans.union(row, starts - symbols.starts[row], ends - starts)
            origin = candidates.start[matches.row]
            yield _build_span_batch(
                candidates.doc_id[matches.row],
                origin + matches.start,
                matches.length,
                origin=origin,
            )

    partitioned = rivals.repartition(
        default_partition_count(rivals.sparkSession), "anchor"
    )
    ordered = partitioned.sortWithinPartitions("rivals", "anchor", "doc_id", "start")
    return ordered.mapInArrow(
        match_batches, "doc_id long, start int, length int, origin int"
    )


def _match_windows(rivals: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    symbol_bytes = np.dtype(search.dtype).itemsize
    offsets = explode(sequence(lit(0), col("length") - search.window))
    content = substring(
        "symbols", col("offset") * symbol_bytes + 1, search.window * symbol_bytes
    )
    windows = rivals.withColumn("offset", offsets).select(
        "anchor",
        xxhash64(content).alias("digest"),
        "doc_id",
        col("start").alias("origin"),
        (col("start") + col("offset")).alias("start"),
    )
    rank = F.rank().over(
        Window.partitionBy("anchor", "digest").orderBy(search.precedence)
    )
    return windows.withColumns({"rank": rank, "length": lit(search.window)}).filter(
        col("rank") > 1
    )


def _propagate_to_duplicates(spans: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each span plus a shifted copy for every intra-document duplicate of the segment at its ``origin``."""
    join_keys = ["doc_id", "origin"]
    shifts = duplicates.groupBy(join_keys).agg(
        collect_list(col("start") - col("origin")).alias("shifts")
    )
    shift = explode(array_prepend(coalesce("shifts", array()), 0))
    shifted = spans.join(shifts, join_keys, "left").withColumn("shift", shift)
    return shifted.select(
        "doc_id", (col("start") + col("shift")).alias("start"), "length"
    )


def _build_span_batch(
    ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    **extra_columns: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "doc_id": ids,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }
    return pa.record_batch(columns | extra_columns)
