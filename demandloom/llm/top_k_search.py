"""Exact top-k inner product search using vector-approximation files (VA-files; Weber et al., 1998)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from demandloom.llm.vectors import (
    prepare_vectors,
    count_and_dimension,
    is_finite,
    to_matrix,
)
from demandloom.runtime import default_partition_count

# Approximate number of elements in a block of vectors and in each intermediate matrix of a task.
VALUES_PER_BLOCK = 2**21

_TILE_KEYS = ["query_block", "candidate_block"]


class QuantizedVectors(NamedTuple):
    """Int8-quantized vectors, with each component rounded to the nearest multiple of its vector's ``cell_width``."""

    cells: np.ndarray
    cell_width: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        cell_width = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        return cls(np.rint(vectors / cell_width[:, None]).astype(np.int8), cell_width)

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a score upper bound per query and cell. Cells are widened slightly to allow for rounding error."""
        bounds = queries @ self.cells.T.astype(float)
        bounds += 0.501 * np.abs(queries).sum(axis=1, keepdims=True)
        bounds *= self.cell_width
        return bounds


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
    The score is the double-precision inner product, with shorter vectors zero-padded; ties go to the smaller id.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the greatest vector. If there are fewer than ``k`` candidates, all are returned. Empty input gives
    an empty result.

    Both sides are hash-partitioned into blocks by id, and each (query block, candidate block) tile is searched
    independently.
    """
    queries, candidates = (
        prepare_vectors(df).filter(is_finite("embedding"))
        for df in (queries, candidates)
    )
    (query_count, query_dimension), (candidate_count, dimension) = map(
        count_and_dimension, (queries, candidates)
    )
    dimension = max(dimension, query_dimension)
    spark = queries.sparkSession
    candidate_blocks = max(
        -(-candidate_count * dimension // block_values),
        min(spark.sparkContext.defaultParallelism, 8),
    )
    query_blocks = max(-(-query_count * dimension // block_values), 1)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        bucketed_df = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        return replicated_df.repartition(
            default_partition_count(spark), *_TILE_KEYS
        ).groupBy(_TILE_KEYS)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, dimension, k)

    matches_df = (
        group_by_tile(
            queries.toDF("vec_id", "query"),
            "query_block",
            query_blocks,
            "candidate_block",
            candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, dimension: int, k: int
) -> pa.Table:
    candidate_table = candidate_table.sort_by("vec_id")
    vec_ids = candidate_table["vec_id"].to_numpy()
    vectors = to_matrix(candidate_table["embedding"], dimension)
    query_ids = query_table["vec_id"].to_numpy()
    queries = to_matrix(query_table["query"], dimension)
    quantized = QuantizedVectors.of(vectors)
    results = [(vec_ids[:0], vec_ids[:0], np.zeros(0))]
    batch_size = max(1, VALUES_PER_BLOCK // max(len(vec_ids), 1))
    for start in range(0, len(queries) if len(vec_ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        bounds = quantized.score_bounds(queries[batch])
        bounds[query_ids[batch, None] == vec_ids] = -np.inf
        top_rows, scores = rerank_exact(queries[batch], vectors, bounds, k)
        query_idx, rank_idx = np.nonzero(scores > -np.inf)
        results.append(
            (
                query_ids[batch][query_idx],
                vec_ids[top_rows[query_idx, rank_idx]],
                scores[query_idx, rank_idx],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def rerank_exact(
    queries: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Score vectors exactly, highest upper bound first, until no remaining one can reach a query's ``k``-th score.

    Returns the top row indices and their scores, padded with -inf scores if there are too few candidates.
    ``bounds`` is modified in place: the entries of scored vectors are set to -inf.
    """
    top_rows = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    pending = np.arange(len(queries))
    target_size = 2 * k
    while len(pending):
        batch_size = min(
            target_size,
            len(vectors),
            max(1, VALUES_PER_BLOCK // (len(pending) * vectors.shape[1])),
        )
        rows = np.argpartition(bounds[pending], -batch_size, axis=1)[:, -batch_size:]
        exact_scores = np.einsum("qd,qrd->qr", queries[pending], vectors[rows])
        exact_scores[bounds[pending[:, None], rows] == -np.inf] = -np.inf
        bounds[pending[:, None], rows] = -np.inf

        rows = np.hstack([top_rows[pending], rows])
        exact_scores = np.hstack([scores[pending], exact_scores])
        order = np.lexsort([rows, -exact_scores])[:, :k]
        top_rows[pending], scores[pending] = np.take_along_axis(
            rows, order, 1
        ), np.take_along_axis(exact_scores, order, 1)
        max_remaining_bound = bounds[pending].max(axis=1)
        pending = pending[
            (max_remaining_bound >= scores[pending, -1])
            & (max_remaining_bound > -np.inf)
        ]
        target_size = 2 * batch_size
    return top_rows, scores
