"""Pack tokenized documents into training sequences with minimal padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from demandloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from demandloom.llm.frames import prepare_for_python_udf
from demandloom.llm.pack_plan import PlacementRun, plan_packing
from demandloom.llm.tokenizing import BroadcastTokenizer
from demandloom.operators.ordering import with_running_totals
from demandloom.runtime import stage_to_parquet


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens (the last may be shorter).

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``,
    encoded as little-endian unsigned integers of ``id_bytes`` bytes. A token id that does not fit raises an error.
    A null or empty text yields only ``end_id``. Every row is treated as a document, including duplicates and rows
    with a null id, and other columns are ignored. Empty input produces empty output.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            tokens = tokenizer.encode(batch["text"])
            piece_counts = tokens.lengths // capacity + 1
            row = np.arange(len(batch)).repeat(piece_counts)
            piece = concat_ranges(0, piece_counts)
            length = np.minimum(tokens.lengths[row] + 1 - piece * capacity, capacity)
            ids_with_eos = np.insert(tokens.values, tokens.bounds[1:], end_id)
            if int(ids_with_eos.max()) >= 256**id_bytes:
                raise ValueError(
                    f"The token id {ids_with_eos.max()} does not fit {id_bytes} bytes"
                )
            ids = RaggedArray.of(
                ids_with_eos.astype(f"<u{id_bytes}"), length
            ).to_binary()
            columns = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                piece * capacity,
                length,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts = prepare_for_python_udf(docs.select(col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows of ``doc_id``, ``piece`` and ``length`` into sequences, adding ``sequence_id`` and ``offset``.

    Only the length histogram is collected to the driver. The resulting plan assigns a position to the n-th piece of
    each length. Pieces are ranked over range partitions, so a common length does not cause skew. Pieces of equal length
    are ordered by id hash, which shuffles the corpus deterministically. Duplicate rows are placed separately.

    Sequence ids are consecutive from 0. The new columns overwrite input columns of the same names.
    A length that is null or outside 1 to ``capacity`` raises an error. Empty input produces empty output.
    """
    # sequence_id serves as a temporary unique row id until the pieces are placed.
    staged = stage_to_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            "sequence_id", monotonically_increasing_id()
        )
    )
    keys = staged.select(
        col("sequence_id").alias("row"),
        "length",
        xxhash64("doc_id", "piece").alias("draw"),
    )
    ranked = with_running_totals(keys, ["length"], ["draw", "row"], {"count": lit(1)})
    index = col("running_count") - 1 - col("first_piece")
    placements = (
        ranked.join(broadcast(_build_packing_plan(keys, capacity)), "length")
        .filter((index >= 0) & (index < col("count")))
        .select(
            "row",
            (
                col("first_sequence") + call_function("div", index, col("per_sequence"))
            ).alias("sequence_id"),
            (col("first_offset") + index % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )
    return staged.join(placements, staged["sequence_id"] == placements["row"]).drop(
        staged["sequence_id"], placements["row"]
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _build_packing_plan(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return one row per placement run, with the zero-based rank of its ``first_piece`` among pieces of that length."""
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have a length outside 1 to {capacity}")
    columns = (
        np.array(sorted(plan_packing(histogram)), np.int64)
        .reshape(-1, len(PlacementRun._fields))
        .T
    )
    plan = dict(zip(PlacementRun._fields, columns))
    plan["first_piece"] = (
        lengths_to_offsets(plan["count"])[:-1]
        - lengths_to_offsets(histogram)[plan["length"]]
    )
    return pieces.sparkSession.createDataFrame(pa.table(plan))
