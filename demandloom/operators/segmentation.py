"""Series segmentation using k-means on the principal components of scaled monthly demand."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from demandloom.columns import SERIES_KEYS
from demandloom.functions.quantities import denoise
from demandloom.operators import kmeans
from demandloom.operators.kmeans import Clustering
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.projection import MAX_PROJECTED_MONTHS, PrincipalComponents
from demandloom.runtime import collect_bounded, materialize
from demandloom.settings import SEED

log = logging.getLogger(__name__)

# K-means stops once at most this fraction of the series is closer to another cluster's centroid than to its own.
TOLERANCE = 0.001
MAX_SEGMENTS = 100
# Sentinel segment ID under which reports group the series that have no label.
UNLABELLED = -1


def assign_segments(
    matrix: SeriesMatrix, n_components: int = 2, n_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Return each series' PCA scores as ``point`` and its ``cluster_group``, numbered along the first component.

    Both are null if there are fewer series than clusters, fewer months than components, or more than
    ``MAX_PROJECTED_MONTHS`` months. The matrix is read three times, so it should be materialized.
    """
    null_columns = {
        "point": lit(None).cast("array<double>"),
        "cluster_group": lit(None).cast("int"),
    }
    if len(matrix.months) > MAX_PROJECTED_MONTHS:
        log.warning(
            "Left the series without clusters, as they span %d months; check the dates",
            len(matrix.months),
        )
        return matrix.rows.select(SERIES_KEYS).withColumns(null_columns)
    pca = PrincipalComponents.fit(matrix, n_components)
    if pca.scaling.series_count < n_clusters or len(matrix.months) < n_components:
        return matrix.rows.select(SERIES_KEYS).withColumns(null_columns)
    points = materialize(pca.project(matrix).select(*SERIES_KEYS, "point"))
    assigned = kmeans.assign_clusters(
        points, _run_kmeans(points, pca, [n_clusters], seed)
    )
    return assigned.select(*SERIES_KEYS, "point", col("cluster").alias("cluster_group"))


def cluster_for_each_k(
    matrix: SeriesMatrix,
    k_values: Sequence[int],
    n_components: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Return every series' ``cluster_group`` for each ``k`` in ``k_values``, with that clustering's ``inertia``.

    Any ``k`` greater than the number of distinct points is omitted. All values of ``k`` share the same passes over the data.
    """
    pca = PrincipalComponents.fit(matrix, n_components)
    points = materialize(pca.project(matrix).select(*SERIES_KEYS, "point"))
    clusterings = (
        _run_kmeans(points, pca, k_values, seed) if pca.scaling.series_count else []
    )
    valid_clusterings = [
        clustering for clustering in clusterings if clustering.sizes.all()
    ]
    if not valid_clusterings:
        columns = [
            lit(0).alias("k"),
            *SERIES_KEYS,
            lit(0).alias("cluster_group"),
            lit(0.0).alias("inertia"),
        ]
        return points.limit(0).select(columns)
    return kmeans.assign_clusters(points, valid_clusterings).select(
        lit([len(clustering.centres) for clustering in valid_clusterings])[
            col("run")
        ].alias("k"),
        *SERIES_KEYS,
        col("cluster").alias("cluster_group"),
        denoise(
            lit([clustering.inertia for clustering in valid_clusterings])[col("run")]
        ).alias("inertia"),
    )


def recluster_from_segments(
    matrix: SeriesMatrix, labels: DataFrame, n_components: int = 2
) -> DataFrame:
    """Run k-means to convergence, warm-started from the stored segments' centroids so their IDs are preserved.

    Returns ``stored_group``, the new ``cluster_group`` and the ``distance`` to its centroid.
    """
    scores = (
        PrincipalComponents.fit(matrix, n_components)
        .project(matrix)
        .select(*SERIES_KEYS, "point")
    )
    points = materialize(
        join_segment_labels(scores, labels).withColumnRenamed(
            "cluster_group", "stored_group"
        )
    )
    centroids = points.dropna(subset="stored_group").groupBy("stored_group")
    centroids = centroids.agg(
        *(avg(col("point")[axis]) for axis in range(n_components))
    )
    centroid_rows = sorted(collect_bounded(centroids, MAX_SEGMENTS, "stored segments"))
    if not centroid_rows:
        null_columns = {
            "cluster_group": lit(None).cast("int"),
            "distance": lit(None).cast("double"),
        }
        return points.drop("point").withColumns(null_columns)
    clusterings = kmeans.run_lloyd(
        points, [np.array([row[1:] for row in centroid_rows])]
    )
    return kmeans.assign_clusters(points, clusterings).select(
        *SERIES_KEYS,
        "stored_group",
        lit([row[0] for row in centroid_rows])[col("cluster")].alias("cluster_group"),
        denoise(col("distance")).alias("distance"),
    )


def join_segment_labels(
    df: DataFrame, labels: DataFrame, default_label: int | None = None
) -> DataFrame:
    """Left join each series' ``cluster_group`` from ``labels``, which must have at most one row per series."""
    joined = df.join(labels.select(*SERIES_KEYS, "cluster_group"), SERIES_KEYS, "left")
    return (
        joined
        if default_label is None
        else joined.fillna(default_label, "cluster_group")
    )


def _run_kmeans(
    points: DataFrame, pca: PrincipalComponents, k_values: Sequence[int], seed: int
) -> list[Clustering]:
    component_stddevs = np.sqrt(
        pca.explained_shares * np.count_nonzero(pca.scaling.deviations)
    )
    initial_centroids = kmeans.initialize_centroids(
        points, pca.scaling.series_count, component_stddevs, k_values, seed
    )
    return kmeans.run_lloyd(points, initial_centroids, TOLERANCE, refill=True)
