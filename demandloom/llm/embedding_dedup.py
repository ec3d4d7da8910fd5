"""Near-duplicate detection for embeddings, using a similarity self-join keyed on spherical-cap filters."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from demandloom.llm.arrays import list_lengths, find_key_runs, rebatch_by_group
from demandloom.llm.cap_filters import SphericalCapFilters, normalize_rows
from demandloom.llm.components import connected_components
from demandloom.llm.frames import (
    Materializer,
    prepare_for_python_udf,
    join_on_ids,
    scratch_tables,
)
from demandloom.llm.vectors import (
    prepare_vectors,
    count_and_dimension,
    is_finite,
    to_matrix,
)
from demandloom.runtime import materialize, default_partition_count

# Larger filters are split into blocks of about this size, and each pair of blocks (a tile) is compared independently.
VECTORS_PER_BLOCK = 256

_TILE_KEYS = ["filter", "low_block", "high_block"]
_VECTORS_PER_DECODE = 1024

# Radii around a pivot (the ``hub`` column), in multiples of the threshold angle. Vectors within 0.5 form a clique,
# and no vector beyond 1.5 can link to any of them.
_CLIQUE_RADIUS = 0.499
_CLIQUE_SEARCH_RADIUS = 1.5

_NearPivotFilter = Callable[[DataFrame, float], DataFrame]


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 0.002,
    seed: int = 0,
    block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` for each ``vec_id``.

    Two rows are linked if their ``embedding`` values pass a common filter and their double-precision cosine similarity
    is at least ``threshold``. A pair at the threshold is missed with probability about ``miss_rate``, closer pairs less
    often, and identical vectors never. Shorter vectors are zero-padded. Vectors that are null, zero, or contain a null
    or non-finite element have no links. Rows with a null id are dropped, duplicate ids keep only the greatest vector,
    and other columns are ignored. Empty input produces empty output.

    Pairs are never materialized: each task emits a vector's link count and a single edge into its component.
    Large groups of identical or near-identical vectors are counted in aggregate, without pairwise comparison.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vectors = prepare_vectors(df)
    valid_df = vectors.filter(
        is_finite("embedding") & exists("embedding", lambda x: x != 0)
    )
    hashed_df = valid_df.withColumn(
        "key", array(*(xxhash64(lit(salt), "embedding") for salt in range(2)))
    )
    with scratch_tables(df.sparkSession, "embedding-duplicates") as checkpoint:
        dedup_aggs = [
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        ]
        distinct_df = checkpoint(hashed_df.groupBy("key").agg(*dedup_aggs))
        filters = SphericalCapFilters.design(
            *count_and_dimension(distinct_df), threshold, miss_rate, seed
        )
        small_postings, large_postings = _split_by_filter_size(
            checkpoint(_build_postings(distinct_df, filters)), block, checkpoint
        )
        filter_near_pivot = partial(
            _filter_near_pivot,
            vectors=distinct_df,
            dimension=filters.dimension,
            threshold=threshold,
        )
        cliques = checkpoint(
            _find_cliques(large_postings, filter_near_pivot, checkpoint)
        )
        postings = _prefilter_by_sketch(small_postings, filters).union(
            _assign_blocks(
                large_postings, cliques, filter_near_pivot, block, checkpoint
            )
        )
        tiles = _build_tiles(
            postings, distinct_df.join(cliques.drop("copies"), "id", "left")
        )
        matches = checkpoint(
            _compare_tiles(tiles, filters.dimension, threshold).union(
                _count_clique_links(cliques, checkpoint)
            )
        )
        components = connected_components(
            matches.select(col("id").alias("left"), col("root").alias("right"))
        )
        link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
        results_by_key = checkpoint(
            distinct_df.drop("embedding")
            .join(link_counts, "id", "left")
            .join(components, "id", "left")
        )

        results_by_id = hashed_df.select("vec_id", "key").join(results_by_key, "key")
        component_id = coalesce("component_id", "id", "vec_id")
        result_df = vectors.join(results_by_id, "vec_id", "left").select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return materialize(result_df)


def _build_postings(vectors: DataFrame, filters: SphericalCapFilters) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = filters.rotation()
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_DECODE):
                chunk = batch[start : start + _VECTORS_PER_DECODE]
                rotated = (
                    normalize_rows(to_matrix(chunk["embedding"], filters.dimension))
                    @ rotation
                )
                row_idx, filter_ids = filters.decode(rotated)
                sketch_front, sketch_back = filters.sketches(rotated)[row_idx].T
                yield pa.record_batch(
                    {
                        "filter": filter_ids,
                        "id": chunk["id"].take(row_idx),
                        "front": sketch_front,
                        "back": sketch_back,
                    }
                )

    schema = "filter long, id long, front long, back long"
    return prepare_for_python_udf(vectors.select("id", "embedding")).mapInArrow(
        decode_batches, schema
    )


def _split_by_filter_size(
    postings: DataFrame, block: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split postings by whether their filter fits in one block. Larger filters get a random member as pivot (``hub``)."""
    filter_sizes = postings.groupBy("filter").agg(
        count("*").alias("size"), min_by("id", xxhash64("id")).alias("hub")
    )
    pivots = checkpoint(filter_sizes.filter(col("size") > block).drop("size"))
    return join_on_ids(postings, pivots, "left_anti"), checkpoint(
        join_on_ids(postings, pivots, "inner").select("filter", "id", "hub")
    )


def _prefilter_by_sketch(
    postings: DataFrame, filters: SphericalCapFilters
) -> DataFrame:
    """Keep small-filter postings that have a close sketch in the same filter, so that few embeddings are shuffled."""
    hamming_distance = sum(
        bit_count(col(f"a.{half}").bitwiseXOR(col(f"b.{half}")))
        for half in ("front", "back")
    )
    join_condition = (col("a.filter") == col("b.filter")) & (col("a.id") != col("b.id"))
    candidates = postings.alias("a").join(
        postings.alias("b"),
        join_condition & (hamming_distance <= filters.max_sketch_distance),
        "semi",
    )
    return candidates.select(
        "id", "filter", lit(0).alias("block"), lit(1).alias("partners")
    )


def _filter_near_pivot(
    pairs: DataFrame,
    link_angles: float,
    vectors: DataFrame,
    dimension: int,
    threshold: float,
) -> DataFrame:
    """Keep rows whose vector is within ``link_angles`` times the threshold angle of their pivot (``hub``)."""

    @arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (
                normalize_rows(to_matrix(left, dimension))
                * normalize_rows(to_matrix(right, dimension))
            ).sum(axis=1)
        )

    pivots = vectors.select(col("id").alias("hub"), col("embedding").alias("centre"))
    joined = pairs.join(vectors, "id").join(pivots, "hub")
    return joined.filter(
        cosine_similarity("embedding", "centre")
        >= math.cos(link_angles * math.acos(threshold))
    )


def _find_cliques(
    postings: DataFrame, filter_near_pivot: _NearPivotFilter, checkpoint: Materializer
) -> DataFrame:
    """Return the vectors within the clique radius of their most frequent pivot, with the pivot's id as ``clique``."""
    pivot_assignments = checkpoint(
        postings.groupBy("id").agg(mode("hub", deterministic=True).alias("hub"))
    )
    return filter_near_pivot(pivot_assignments, _CLIQUE_RADIUS).select(
        "id", col("hub").alias("clique"), "copies"
    )


def _count_clique_links(cliques: DataFrame, checkpoint: Materializer) -> DataFrame:
    clique_sizes = checkpoint(
        cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    )
    return cliques.join(clique_sizes, "clique").select(
        "id", col("size") - col("copies"), "clique"
    )


def _assign_blocks(
    postings: DataFrame,
    cliques: DataFrame,
    filter_near_pivot: _NearPivotFilter,
    block: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Assign each posting to a ``block``, which is compared against the filter's first ``partners`` blocks.

    Members of the filter's largest clique occupy the last blocks. These blocks are not compared with each other,
    and are dropped entirely if no other vector in the filter is within the clique's search radius.
    """
    members = checkpoint(
        postings.join(cliques, "id", "left").select("filter", "id", "clique")
    )
    clique_counts = members.groupBy("filter", "clique").agg(
        count("*").alias("all"), count("clique").alias("joined")
    )
    block_layouts = clique_counts.groupBy("filter").agg(
        max_by("clique", "joined").alias("hub"),
        ceil(F.max("joined") / block).cast("int").alias("inner"),
        ceil((F.sum("all") - F.max("joined")) / block).cast("int").alias("outer"),
    )
    members_with_layout = members.join(checkpoint(block_layouts), "filter")
    in_largest_clique = coalesce(col("clique") == col("hub"), lit(False))
    filters_with_neighbours = (
        filter_near_pivot(
            members_with_layout.filter(~in_largest_clique), _CLIQUE_SEARCH_RADIUS
        )
        .select("filter", "inner")
        .distinct()
    )

    num_clique_blocks = zeroifnull("inner")
    num_other_blocks = col("outer")
    id_hash = F.hash("id")
    block_id = when(
        in_largest_clique, num_other_blocks + pmod(id_hash, num_clique_blocks)
    ).otherwise(pmod(id_hash, num_other_blocks))
    num_partners = when(in_largest_clique, num_other_blocks).otherwise(
        num_other_blocks + num_clique_blocks
    )
    candidates = (
        members_with_layout.drop("inner")
        .join(checkpoint(filters_with_neighbours), "filter", "left")
        .filter(~in_largest_clique | (num_clique_blocks > 0))
    )
    return candidates.select(
        "id", "filter", block_id.alias("block"), num_partners.alias("partners")
    )


def _build_tiles(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replicate each vector to every tile (pair of blocks) it belongs to, along with the list of all its ``filters``."""
    block_assignments = collect_list(struct("filter", "block", "partners")).alias(
        "meetings"
    )
    payload_cols = ["id", "copies", "embedding", "clique"]
    tiles = (
        vectors.join(postings.groupBy("id").agg(block_assignments), "id")
        .select(
            *payload_cols, col("meetings.filter").alias("filters"), inline("meetings")
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .drop("other", "partners")
    )
    return tiles.repartition(
        default_partition_count(vectors.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "id")


def _compare_tiles(tiles: DataFrame, dimension: int, threshold: float) -> DataFrame:
    """Return the link count and smallest reachable id of each linked vector within each tile."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS, 128):
            adjacency = _find_tile_links(batch, dimension, threshold)
            linked_rows = np.flatnonzero(adjacency.any(axis=1))
            adjacency = adjacency[linked_rows][:, linked_rows]
            ids = batch["id"].to_numpy()[linked_rows]
            link_counts = adjacency @ batch["copies"].to_numpy()[linked_rows]
            yield pa.record_batch(
                {
                    "id": ids,
                    "links": link_counts,
                    "root": ids[_min_reachable_indices(adjacency)],
                }
            )

    return tiles.mapInArrow(compare_batches, "id long, links long, root long")


def _find_tile_links(
    batch: pa.RecordBatch, dimension: int, threshold: float
) -> np.ndarray:
    """Build the adjacency matrix for a batch of complete tiles, excluding pairs within the same clique.

    To avoid double counting, a pair is linked only in the smallest filter id that both vectors share.
    """
    tile_starts, tile_sizes = find_key_runs(
        *(batch[key].to_numpy() for key in _TILE_KEYS)
    )
    tile_ids = tile_starts.repeat(tile_sizes)
    block_ids = batch["block"].to_numpy()
    clique_ids = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    is_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    pair_mask = np.triu(tile_ids[:, None] == tile_ids, 1) & (
        (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
    )
    pair_mask &= is_diagonal_tile | (block_ids[:, None] != block_ids)

    row_idx = np.arange(len(batch)).repeat(list_lengths(batch["filters"]))
    filter_ids = batch["filters"].flatten().to_numpy()
    is_smaller_filter = filter_ids < batch["filter"].to_numpy()[row_idx]
    smaller_filters, col_idx = np.unique(
        filter_ids[is_smaller_filter], return_inverse=True
    )
    membership = np.zeros((len(batch), len(smaller_filters)), np.float32)
    membership[row_idx[is_smaller_filter], col_idx] = 1
    pair_mask &= membership @ membership.T == 0
    if pair_mask.any():
        unit_vectors = normalize_rows(to_matrix(batch["embedding"], dimension))
        pair_mask &= unit_vectors @ unit_vectors.T >= threshold
    return pair_mask | pair_mask.T


def _min_reachable_indices(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while len(adjacency):
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels[new_labels]
    return labels
