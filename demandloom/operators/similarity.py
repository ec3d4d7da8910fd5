"""Approximate nearest neighbours of every series, by Pearson correlation.

Series are sorted by a locality-sensitive signature and split into equal-sized blocks, and each series
is compared only within its block. Several independent sort orders recover neighbours separated by a block
boundary. Equal-sized blocks avoid skew and keep the cost close to linear, even if many series are identical.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.operators.blocks import column_to_matrix
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.ordering import with_running_totals
from demandloom.runtime import partition_count_for
from demandloom.settings import SEED

# A series' signature encodes its nearest landmark in each of several sets of randomly sampled series.
LANDMARKS = 128
LANDMARK_SETS = 4
BLOCK_SIZE = 512
BLOCKS_PER_TASK = 256

_NAMES = ["neighbor_product", "neighbor_customer"]
_NEIGHBOUR = "struct<correlation: double, {}: string, {}: string>".format(*_NAMES)


def find_nearest_neighbours(
    matrix: SeriesMatrix,
    n_neighbours: int = 5,
    orders: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Find the approximate nearest neighbours of each non-constant series, with their exact ``correlation``.

    ``orders`` is the number of independent sort orders; more of them improve recall. By default it grows
    with the logarithm of the series count.
    """
    non_constant = matrix.rows.filter(
        array_min("quantities") < array_max("quantities")
    ).select(*SERIES_KEYS, "quantities")
    series = matrix.with_rows(non_constant).materialized()
    series_count = series.rows.count()
    block_count = max(series_count // max(BLOCK_SIZE, n_neighbours + 1), 1)
    if block_count == 1:
        orders = 1
        with_blocks = series.rows.withColumn("block", lit(0))
    else:
        orders = orders or 1 + math.ceil(math.log(block_count, 3))
        with_blocks = series.for_join().join(
            _assign_blocks(series, series_count, block_count, orders, seed), SERIES_KEYS
        )

    def search_block(block: pa.Table) -> pa.Table:
        return _top_neighbours_in_block(block, n_neighbours)

    partition_count = partition_count_for(
        with_blocks.sparkSession, block_count * orders, BLOCKS_PER_TASK
    )
    by_block = with_blocks.repartition(partition_count, "block").groupBy("block")
    block_neighbours = by_block.applyInArrow(
        search_block, f"{PRODUCT} string, {CUSTOMER} string, best array<{_NEIGHBOUR}>"
    )
    candidates = sort_array(array_distinct(flatten(collect_list("best"))), asc=False)
    top_neighbours = block_neighbours.groupBy(SERIES_KEYS).agg(
        F.slice(candidates, 1, n_neighbours).alias("best")
    )
    ranked = top_neighbours.select(
        *SERIES_KEYS, posexplode("best").alias("position", "other")
    ).select("*", "other.*")
    return ranked.select(
        *SERIES_KEYS,
        (col("position") + 1).alias("neighbor_rank"),
        *_NAMES,
        "correlation",
    )


def _assign_blocks(
    series: SeriesMatrix, count: int, block_count: int, orders: int, seed: int
) -> DataFrame:
    """Return one row per series and sort order, with a ``block`` ID that is unique across sort orders."""
    sample_size = orders * LANDMARK_SETS * LANDMARKS
    sample = (
        series.rows.orderBy(xxhash64(lit(seed), *SERIES_KEYS))
        .limit(sample_size)
        .select("quantities")
        .toArrow()
    )
    sample_vectors = _center_and_normalize(
        column_to_matrix(sample["quantities"].combine_chunks())
    ).astype(np.float32)
    landmarks = np.random.default_rng(seed).choice(
        sample_vectors, (orders * LANDMARK_SETS, LANDMARKS)
    )

    def compute_signatures(quantities: np.ndarray) -> list[np.ndarray]:
        unit_vectors = _center_and_normalize(quantities).astype(np.float32)
        nearest_landmarks = np.column_stack(
            [
                (unit_vectors @ landmark_set.T).argmax(axis=1)
                for landmark_set in landmarks
            ]
        )
        return [
            nearest_landmarks.reshape(-1, orders, LANDMARK_SETS)
            @ LANDMARKS ** np.arange(LANDMARK_SETS)
        ]

    signatures = series.map_blocks(compute_signatures, "signatures array<bigint>")
    signatures = signatures.select(
        *SERIES_KEYS, posexplode("signatures").alias("order", "signature")
    )
    numbered = with_running_totals(
        signatures, ["order"], ["signature", *SERIES_KEYS], {"count": lit(1)}
    )
    block_id = expr(
        f"`order` * {block_count}L + (running_count - 1) * decimal({block_count}) div {count}"
    )
    return numbered.select(*SERIES_KEYS, block_id.alias("block"))


def _center_and_normalize(quantities: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalize each row, so that dot products are Pearson correlations."""
    centred = quantities - quantities.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _top_neighbours_in_block(block: pa.Table, n_neighbours: int) -> pa.Table:
    unit_vectors = _center_and_normalize(
        column_to_matrix(block["quantities"].combine_chunks())
    )
    distances = -unit_vectors @ unit_vectors.T
    np.fill_diagonal(distances, np.inf)
    k = min(n_neighbours, len(block) - 1)
    neighbour_indices = np.argpartition(distances, k, axis=1)[:, :k]
    # Recompute each correlation per pair so that it is bitwise identical in every block and can be deduplicated.
    correlations = np.clip(
        (unit_vectors[:, None] * unit_vectors[neighbour_indices]).sum(axis=2), -1.0, 1.0
    )
    neighbour_keys = [
        block[key].combine_chunks().take(neighbour_indices.ravel())
        for key in SERIES_KEYS
    ]
    top_neighbours = pa.StructArray.from_arrays(
        [correlations.ravel(), *neighbour_keys], ["correlation", *_NAMES]
    )
    offsets = np.arange(len(block) + 1, dtype=np.int32) * k
    return block.select(SERIES_KEYS).append_column(
        "best", pa.ListArray.from_arrays(offsets, top_neighbours)
    )
