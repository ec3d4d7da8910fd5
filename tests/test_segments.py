"""Test scaling, PCA, clustering and nearest-neighbour search against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from demandloom.columns import SERIES_KEYS
from demandloom.operators.projection import MonthScaler, PrincipalComponents
from demandloom.operators.segment_review import (
    predict_segments,
    compute_silhouette_scores,
)
from demandloom.operators.segmentation import (
    assign_segments,
    recluster_from_segments,
    cluster_for_each_k,
)
from demandloom.operators.similarity import find_nearest_neighbours
from demandloom.queries import segments
from demandloom.queries.inputs import load_matrix
from tests.support import (
    assert_same_rows,
    to_pandas_by_series,
    make_df,
    make_series_matrix,
    load_sheet_totals_by_month,
)


def z_scores(values):
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), np.inf
    )


def components(values):
    """Return the scaled series, the top two principal components as columns, and their explained variance ratios."""
    scaled = z_scores(values)
    _, singular_values, vt = np.linalg.svd(scaled, full_matrices=False)
    signed_components = [row * np.sign(row[np.abs(row).argmax()]) for row in vt[:2]]
    return (
        scaled,
        np.column_stack(signed_components),
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def reference_pca_scores(data_dir):
    scaled, loadings, _ = components(load_sheet_totals_by_month(data_dir).to_numpy())
    return scaled @ loadings


def read_stored_labels(data_dir):
    labels = pd.read_parquet(f"{data_dir}/segment_labels.parquet").set_index(
        SERIES_KEYS
    )["cluster_group"]
    return labels.reindex(load_sheet_totals_by_month(data_dir).index).to_numpy(float)


def make_labels_df(spark, labels):
    rows = [
        (f"p{i:03d}", "c", label) for i, label in enumerate(labels) if label is not None
    ]
    return make_df(spark, "segment_labels", rows)


def squared_distances(points, other_points):
    return ((points[:, None] - other_points) ** 2).sum(axis=2)


def distances_to_centroids(points, labels):
    centroids = [
        points[labels == label].mean(axis=0) for label in range(labels.max() + 1)
    ]
    return squared_distances(points, np.array(centroids))


def test_scaling_uses_population_stddev(spark):
    matrix = make_series_matrix(spark, [[1, 0.1, 10], [2, 0.1, 30], [3, 0.1, 20]])
    scaled = to_pandas_by_series(MonthScaler.fit(matrix).z_scores(matrix), "month")[
        "z_score"
    ]
    assert scaled.tolist() == pytest.approx(
        np.sqrt(1.5) * np.array([-1, 0, -1, 0, 0, 1, 1, 0, 0])
    )


def test_projection_and_loadings_match_svd(spark, odd):
    values = load_sheet_totals_by_month(odd).to_numpy()
    scaled, loadings, variance_ratios = components(values)
    residuals = np.linalg.norm(scaled - scaled @ loadings @ loadings.T, axis=1)
    projected = to_pandas_by_series(segments.pca_projection(spark, odd))
    np.testing.assert_allclose(
        projected, np.column_stack([scaled @ loadings, residuals]), atol=1e-8
    )
    loadings_pdf = (
        segments.pca_loadings(spark, odd).toPandas().sort_values(["component", "month"])
    )
    expected = [
        np.tile(values.mean(axis=0), 2),
        np.tile(values.std(axis=0), 2),
        loadings.T.ravel(),
        variance_ratios.repeat(81),
    ]
    np.testing.assert_allclose(
        loadings_pdf.iloc[:, 2:], np.column_stack(expected), atol=1e-8
    )


def test_zero_variance_component_is_empty_and_sign_ties_use_earliest_month(spark):
    matrix = make_series_matrix(spark, [[5, 0, 7], [5, 3, 1]])
    model = PrincipalComponents.fit(matrix)
    sqrt_half = np.sqrt(0.5)
    assert_same_rows(
        model.describe(matrix).select("component", "loading"),
        [(1, 0.0), (1, sqrt_half), (1, -sqrt_half)],
    )
    np.testing.assert_allclose(
        to_pandas_by_series(model.project(matrix))["point"].tolist(),
        [[-2 * sqrt_half, 0], [2 * sqrt_half, 0]],
    )


class TestClustering:
    def test_clusters_converge_and_are_independent_of_partitioning(self, spark, medium):
        result = to_pandas_by_series(segments.segment_series(spark, medium))
        points = result[["pc1", "pc2"]].to_numpy()
        labels = result["cluster_group"].to_numpy()
        np.testing.assert_allclose(points, reference_pca_scores(medium), atol=1e-8)
        assert set(labels) == {0, 1, 2, 3}
        assert (
            distances_to_centroids(points, labels).argmin(axis=1) == labels
        ).mean() >= 0.999
        matrix = load_matrix(spark, medium)
        repartitioned_result = assign_segments(
            matrix.with_rows(matrix.rows.repartition(7)).materialized()
        )
        assert np.array_equal(
            to_pandas_by_series(repartitioned_result)["cluster_group"], labels
        )

    def test_recovers_synthetic_clusters(self, spark):
        values = np.repeat([10, 1000, 2000, 3000], 5)[:, None] + np.random.default_rng(
            0
        ).uniform(-1, 1, (20, 24))
        labels = to_pandas_by_series(
            assign_segments(make_series_matrix(spark, values))
        )["cluster_group"]
        assert labels.tolist() == np.repeat(range(4), 5).tolist()

    def test_extreme_outlier_leaves_no_empty_clusters(self, spark):
        matrix = make_series_matrix(spark, [[level] * 3 for level in (1, 1, 2, 3, 1e6)])
        labels = to_pandas_by_series(assign_segments(matrix))["cluster_group"].tolist()
        assert len(set(labels)) == 4 and labels[0] == labels[1]

    def test_identical_series_share_a_cluster(self, spark):
        assert (
            to_pandas_by_series(
                assign_segments(make_series_matrix(spark, [[1, 2]] * 5))
            )["cluster_group"].tolist()
            == [0] * 5
        )

    @pytest.mark.parametrize(
        "values", [[[1, 2], [3, 4], [5, 9]], [[1], [2], [3], [4], [5]]]
    )
    def test_too_few_series_or_months_return_null_clusters(self, spark, values):
        result = to_pandas_by_series(assign_segments(make_series_matrix(spark, values)))
        assert len(result) == len(values) and result.isna().all(axis=None)

    def test_sweep_reports_inertia_for_each_k(self, spark, odd):
        results_by_k = dict(
            list(
                to_pandas_by_series(segments.cluster_count_sweep(spark, odd)).groupby(
                    "k"
                )
            )
        )
        assert list(results_by_k) == list(range(2, 9))
        for k, rows in results_by_k.items():
            labels = rows["cluster_group"].to_numpy()
            distances = distances_to_centroids(reference_pca_scores(odd), labels)
            assert set(labels) == set(range(k)) and np.array_equal(
                distances.argmin(axis=1), labels
            )
            np.testing.assert_allclose(rows["inertia"], distances.min(axis=1).sum())
        assert results_by_k[8]["inertia"].max() < results_by_k[2]["inertia"].min()

    @pytest.mark.parametrize(
        ("levels", "counts"),
        [([0.1, 0.1, 0.1, 0.7, 0.7, 5], {2, 3}), ([4, 4, 4], set())],
    )
    def test_sweep_caps_k_at_distinct_point_count(self, spark, levels, counts):
        matrix = make_series_matrix(spark, [[level, level**2] for level in levels])
        assert (
            set(to_pandas_by_series(cluster_for_each_k(matrix, range(2, 6)))["k"])
            == counts
        )

    def test_refresh_matches_reference_lloyd_iterations(self, spark, odd):
        points = reference_pca_scores(odd)
        stored_labels = read_stored_labels(odd)
        centroids, labels = (
            np.array(
                [points[stored_labels == label].mean(axis=0) for label in range(4)]
            ),
            None,
        )
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [
                    points[labels == n].mean(axis=0) if n in labels else centroids[n]
                    for n in range(4)
                ]
            )
        expected = np.column_stack(
            [stored_labels, labels, np.linalg.norm(points - centroids[labels], axis=1)]
        )
        np.testing.assert_allclose(
            to_pandas_by_series(segments.segment_refresh(spark, odd)),
            expected,
            atol=1e-8,
        )

    def test_refresh_preserves_stored_cluster_ids(self, spark):
        matrix = make_series_matrix(spark, [[1, 1], [2, 2], [50, 50], [51, 51]])
        refreshed = to_pandas_by_series(
            recluster_from_segments(matrix, make_labels_df(spark, [3, 1, None, 1]))
        )
        assert refreshed["cluster_group"].tolist() == [3, 3, 1, 1]
        assert (
            to_pandas_by_series(
                recluster_from_segments(matrix, make_labels_df(spark, []))
            )
            .isna()
            .all(axis=None)
        )


class TestStoredSegments:
    def test_silhouette_scores_match_pairwise_reference(self, spark, odd):
        stored_labels = read_stored_labels(odd)
        scaled = z_scores(load_sheet_totals_by_month(odd).to_numpy())[
            stored_labels >= 0
        ]
        labels = stored_labels[stored_labels >= 0].astype(int)
        is_member = labels[:, None] == np.arange(4)
        mean_distances = (
            squared_distances(scaled, scaled)
            @ is_member
            / (is_member.sum(axis=0) - is_member)
        )
        intra_cluster = mean_distances[is_member]
        inter_cluster = np.where(is_member, np.inf, mean_distances)
        silhouette = (inter_cluster.min(axis=1) - intra_cluster) / np.maximum(
            inter_cluster.min(axis=1), intra_cluster
        )
        expected = np.column_stack([labels, inter_cluster.argmin(axis=1), silhouette])
        np.testing.assert_allclose(
            to_pandas_by_series(segments.segment_silhouette(spark, odd)),
            expected,
            atol=1e-8,
        )

    def test_silhouette_is_zero_for_singletons_and_null_for_single_cluster(self, spark):
        matrix = make_series_matrix(spark, [[1, 1], [1, 1], [9, 9]])
        expected = [(0, 2, 1.0), (0, 2, 1.0), (2, 0, 0.0)]
        assert_same_rows(
            compute_silhouette_scores(matrix, make_labels_df(spark, [0, 0, 2])).drop(
                *SERIES_KEYS
            ),
            expected,
        )
        assert_same_rows(
            compute_silhouette_scores(matrix, make_labels_df(spark, [1, None, 1])).drop(
                *SERIES_KEYS
            ),
            [(1, None, None)] * 2,
        )

    def test_predictions_beat_majority_class_baseline(self, spark, odd):
        result = to_pandas_by_series(segments.segment_new_series(spark, odd))
        stored_labels = read_stored_labels(odd)
        assert np.array_equal(result["stored_group"], stored_labels, equal_nan=True)
        assert set(result["predicted_group"]) == {0, 1, 2, 3}
        labelled = result.dropna()
        baseline_accuracy = labelled["stored_group"].value_counts(normalize=True).max()
        assert (
            labelled["stored_group"] == labelled["predicted_group"]
        ).mean() > baseline_accuracy + 0.3

    @pytest.mark.parametrize(
        ("stored", "expected"),
        [([0, 0, 3], [0, 0, 0]), ([2, None, None], [None, 2, 2]), ([], [None] * 3)],
    )
    def test_prediction_does_not_leak_own_label(self, spark, stored, expected):
        result = predict_segments(
            make_series_matrix(spark, [[1] * 6, [1] * 6, [900] * 6]),
            make_labels_df(spark, stored),
        )
        assert [
            row["predicted_group"] for row in result.orderBy(SERIES_KEYS).collect()
        ] == expected


class TestSimilarSeries:
    @staticmethod
    def check(result, values):
        """Validate the neighbour rows and return their mean correlation relative to an exact top-5 search."""
        values = values[np.ptp(values.to_numpy(), axis=1) > 0]
        corr_matrix = np.corrcoef(values)
        series_idx = values.index.get_indexer(result.index)
        neighbour_idx = values.index.get_indexer(
            pd.MultiIndex.from_frame(result[["neighbor_product", "neighbor_customer"]])
        )
        assert (
            np.array_equal(series_idx, np.repeat(range(len(values)), 5))
            and (series_idx != neighbour_idx).all()
        )
        assert len(set(zip(series_idx, neighbour_idx))) == len(series_idx)
        assert result["neighbor_rank"].tolist() == [1, 2, 3, 4, 5] * len(values)
        np.testing.assert_allclose(
            result["correlation"], corr_matrix[series_idx, neighbour_idx], atol=1e-12
        )
        assert (np.diff(result["correlation"].to_numpy().reshape(-1, 5)) <= 0).all()
        return (
            result["correlation"].mean()
            / np.sort(corr_matrix - 3 * np.eye(len(corr_matrix)))[:, -5:].mean()
        )

    def test_search_is_exact_for_small_input(self, spark, odd):
        result = to_pandas_by_series(
            segments.similar_series(spark, odd), "neighbor_rank"
        )
        assert self.check(result, load_sheet_totals_by_month(odd)) == pytest.approx(1)

    def test_search_is_near_exact_for_large_input_with_many_duplicates(
        self, spark, medium
    ):
        base = load_sheet_totals_by_month(medium).to_numpy()
        values = np.vstack(
            [base, base[:, ::-1], np.roll(base, 5), np.tile(np.arange(81), (1500, 1))]
        )
        series_pdf = pd.DataFrame(
            values,
            pd.MultiIndex.from_product(
                [[f"p{n:04d}" for n in range(len(values))], ["c"]]
            ),
        )
        result = to_pandas_by_series(
            find_nearest_neighbours(
                make_series_matrix(spark, dict(zip(series_pdf.index, values)))
            ),
            "neighbor_rank",
        )
        assert self.check(result, series_pdf) > 0.98

    @pytest.mark.parametrize(
        ("values", "rows"), [([[1, 2], [2, 1], [3, 3]], 2), ([[1, 2], [3, 3]], 0)]
    )
    def test_fewer_series_than_neighbours(self, spark, values, rows):
        assert to_pandas_by_series(
            find_nearest_neighbours(make_series_matrix(spark, values))
        )["correlation"].tolist() == pytest.approx([-1] * rows)
