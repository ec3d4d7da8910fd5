"""Tests for top-k search and embedding deduplication against a brute-force similarity matrix."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandloom.llm import queries
from demandloom.llm.cap_filters import NUM_SUBCODES, SphericalCapFilters, normalize_rows
from demandloom.llm.embedding_dedup import find_embedding_duplicates
from demandloom.llm.top_k_search import QuantizedVectors, rerank_exact, search_top_k
from tests.llm.corpora import (
    VECTORS_SCHEMA,
    reference_connected_components,
    add_dirty_data,
)
from tests.support import make_arrow_table, assert_same_rows, make_df

INVALID_VECTORS = {-1: None, -2: [1.0, None], -3: [np.nan, 1.0], -4: [1.0, -np.inf]}


def make_vectors_df(spark, rows):
    rows = rows.items() if isinstance(rows, dict) else enumerate(rows.tolist())
    return make_df(spark, VECTORS_SCHEMA, rows)


def rotate_to_cosines(rng, unit_vectors, cosines):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


class TestTopK:
    @pytest.mark.parametrize("spread", [2, 1000])
    def test_matches_full_sort_with_multiple_blocks_ties_and_outliers(
        self, spark, spread
    ):
        vectors = (
            np.random.default_rng(spread)
            .integers(-spread, spread + 1, (400, 8))
            .astype(float)
        )
        vectors[:100], vectors[101], vectors[102] = vectors[0], 0, vectors[102] * 10**6
        scores = vectors @ vectors.T
        expected = [
            (query_id, rank, neighbor_id, scores[query_id, neighbor_id])
            for query_id in range(150)
            for rank, neighbor_id in enumerate(
                sorted(
                    {*range(400)} - {query_id}, key=lambda i: (-scores[query_id, i], i)
                )[:7],
                1,
            )
        ]
        result_df = search_top_k(
            make_vectors_df(spark, vectors[:150]),
            make_vectors_df(spark, vectors),
            k=7,
            block_values=500,
        )
        assert_same_rows(result_df, expected, tolerance=0)

    def test_reranking_reads_few_full_precision_vectors(self):
        vectors = np.random.default_rng(0).standard_normal((5000, 64))
        bounds = QuantizedVectors.of(vectors).score_bounds(vectors[:50])
        assert (bounds >= vectors[:50] @ vectors.T).all()
        top_indices, _ = rerank_exact(vectors[:50], vectors, bounds, 10)
        assert np.array_equal(
            top_indices, np.argsort(-vectors[:50] @ vectors.T)[:, :10]
        )
        assert np.isinf(bounds).mean() < 0.01

    def test_handles_edge_case_vectors_and_dirty_data(self, spark):
        vectors_df = add_dirty_data(
            make_vectors_df(spark, INVALID_VECTORS | {1: [2.0, 1.0], 2: [3.0], 3: []}),
            "vec_id",
        )
        expected = [
            (1, 1, 2, 6.0),
            (1, 2, 3, 0.0),
            (2, 1, 1, 6.0),
            (2, 2, 3, 0.0),
            (3, 1, 1, 0.0),
            (3, 2, 2, 0.0),
        ]
        assert_same_rows(search_top_k(vectors_df, vectors_df, k=5), expected)

    def test_returns_no_rows_for_empty_input_or_self_match(self, spark):
        single_row_df = make_vectors_df(spark, {1: [1.0]})
        empty_df = make_vectors_df(spark, {})
        assert all(
            search_top_k(*inputs, k=3).isEmpty()
            for inputs in product([single_row_df, empty_df], repeat=2)
        )

    def test_nearest_embeddings_query_rounds_components_down(self, spark, tmp_path):
        rows = INVALID_VECTORS | {
            0: [1.0, 0.5],
            1: [-0.001, 0.03],
            2: [0.999, -0.5],
            20: [np.nan, 0.0],
        }
        table = make_arrow_table("vec_id long, embedding array<float>", rows.items())
        pq.write_table(table, tmp_path / "embeddings.parquet")
        assert_same_rows(
            queries.nearest_embeddings(spark, str(tmp_path)),
            [(0, 1, 2, 3008), (0, 2, 1, -32)],
        )


class TestCapFilters:
    def test_decode_returns_exactly_the_filters_meeting_the_threshold(self):
        filters = SphericalCapFilters.design(1000, 64, 0.95, 0.1, seed=1)
        unit_vectors = normalize_rows(
            np.random.default_rng(2).standard_normal((50, filters.dimension))
        )
        expected = set()
        for filter_id, (code, *codewords) in enumerate(
            product(range(filters.codes), *[range(filters.words)] * NUM_SUBCODES)
        ):
            scores = filters.word_scores(unit_vectors, code)[
                range(NUM_SUBCODES), :, codewords
            ].sum(axis=0)
            expected |= {
                (row, filter_id) for row in np.flatnonzero(scores >= filters.height)
            }
        assert set(zip(*filters.decode(unit_vectors))) == expected

    @pytest.mark.parametrize("count", [10**3, 10**6, 10**9])
    def test_recall_at_threshold_holds_across_corpus_sizes(self, count):
        filters = SphericalCapFilters.design(count, 64, 0.95, 0.002, seed=0)
        rng = np.random.default_rng(count)
        base_vectors = normalize_rows(rng.standard_normal((500, filters.dimension)))
        filter_hits = [
            set(zip(*filters.decode(vectors)))
            for vectors in (
                base_vectors,
                rotate_to_cosines(rng, base_vectors, np.full(500, 0.95)),
            )
        ]
        assert len({row for row, _ in filter_hits[0] & filter_hits[1]}) >= 495


class TestEmbeddingDuplicates:
    @staticmethod
    def true_links(vectors):
        return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
            len(vectors), dtype=bool
        )

    @pytest.mark.parametrize("dimension", [3, 64])
    def test_has_high_recall_and_no_false_positives(self, spark, dimension):
        rng = np.random.default_rng(dimension)
        unit_vectors = normalize_rows(rng.standard_normal((600, dimension)))
        vectors = np.vstack(
            [
                unit_vectors,
                7 * rotate_to_cosines(rng, unit_vectors, rng.uniform(0.94, 0.96, 600)),
            ]
        )
        actual = (
            find_embedding_duplicates(make_vectors_df(spark, vectors))
            .toPandas()
            .sort_values("vec_id")["n_links"]
            .to_numpy()
        )
        expected = self.true_links(vectors).sum(axis=1)
        assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0

    def test_groups_exact_duplicates_chains_and_dense_clusters_with_and_without_border_points(
        self, spark
    ):
        rng = np.random.default_rng(5)
        unit_vectors = normalize_rows(rng.standard_normal((50, 64)))
        chain = [unit_vectors[2:3]]
        for _ in range(12):
            chain.append(rotate_to_cosines(rng, chain[-1], np.array([0.968])))
        dense_clusters = rotate_to_cosines(
            rng, unit_vectors[[0, 3] * 150], np.full(300, 0.999)
        )
        border_points = rotate_to_cosines(
            rng, unit_vectors[[0] * 60], np.full(60, 0.986)
        )
        vectors = rng.permutation(
            np.vstack(
                [
                    unit_vectors,
                    unit_vectors[[0, 1] * 40],
                    dense_clusters,
                    border_points,
                    *chain[1:],
                ]
            )
        )
        adjacency = self.true_links(vectors)
        root_by_id = reference_connected_components(
            range(len(vectors)), np.argwhere(adjacency).tolist()
        )
        expected = [
            (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
            for vec_id, root in root_by_id.items()
        ]
        assert_same_rows(
            find_embedding_duplicates(make_vectors_df(spark, vectors), block=40),
            expected,
        )

    def test_handles_edge_case_vectors_and_dirty_data(self, spark):
        singletons = INVALID_VECTORS | {
            -5: None,
            0: [0.0, 0.0],
            1: [0.0, 0.0],
            2: [],
            3: [-1.0, 0.0],
        }
        vectors_df = make_vectors_df(
            spark, singletons | {4: [1e300, 1.0], 5: [1e-300], 6: [1.0, -0.0]}
        )
        expected = [
            *((vec_id, 0, vec_id, True) for vec_id in singletons),
            (4, 2, 4, True),
            (5, 2, 4, False),
            (6, 2, 4, False),
        ]
        assert_same_rows(
            find_embedding_duplicates(add_dirty_data(vectors_df, "vec_id")), expected
        )

    def test_handles_empty_input(self, spark):
        assert find_embedding_duplicates(make_vectors_df(spark, {})).isEmpty()

    def test_near_duplicate_embeddings_query_matches_reference(self, spark, medium):
        vectors = np.array(
            pq.read_table(f"{medium}/embeddings.parquet")
            .sort_by("vec_id")["embedding"]
            .to_pylist()
        )
        result_pdf = (
            queries.near_duplicate_embeddings(spark, medium)
            .toPandas()
            .sort_values("vec_id")
        )
        assert (
            result_pdf["n_links"].tolist()
            == self.true_links(vectors).sum(axis=1).tolist()
        )
