"""Euclidean k-means over a ``point`` array column.

MLlib's k-means does not accept initial centroids, fits one k per run and gives results that depend on
the partitioning. Here each iteration is a single shuffle-free pass over the points, shared by any
number of clusterings. The input should be materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, col, count, desc, floor, posexplode

from demandloom.functions.quantities import EPSILON
from demandloom.operators.blocks import append_columns, column_to_matrix
from demandloom.runtime import collect_bounded, persisted, default_partition_count

MAX_ITERATIONS = 300

# Initial centroids come from a histogram of the points with at most HISTOGRAM_CELLS cells. Cell width
# is uniform within UNIFORM_CELL_RADIUS standard deviations of the mean and increases beyond that.
HISTOGRAM_CELLS = 65_536
UNIFORM_CELL_RADIUS = 0.25
NUM_RESTARTS = 4


@dataclass(frozen=True)
class Clustering:
    """Centroids (``centres``) and the statistics of the clusters formed by nearest-centroid assignment."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float


def initialize_centroids(
    points_df: DataFrame,
    num_points: int,
    stddevs: np.ndarray,
    k_values: Sequence[int],
    seed: int,
) -> list[np.ndarray]:
    """Return initial centroids for each of ``k_values``; these usually converge in two or three passes.

    The points must have mean 0 and the given standard deviations. They are aggregated into a histogram,
    which is clustered with k-means++ initialization. Centroids are sorted along the first axis.
    """
    num_dims = len(stddevs)
    num_bins = int(HISTOGRAM_CELLS ** (1 / num_dims))
    # No point lies more than sqrt(num_points) standard deviations from the mean.
    bound = float(np.arcsinh(np.sqrt(num_points) / UNIFORM_CELL_RADIUS))
    coord_cols = [col("point")[axis] for axis in range(num_dims)]
    scales = [UNIFORM_CELL_RADIUS * stddev or 1.0 for stddev in stddevs.tolist()]
    bin_cols = [
        floor((asinh(coord / scale) / bound + 1) * num_bins / 2)
        for coord, scale in zip(coord_cols, scales)
    ]
    histogram_df = points_df.groupBy(bin_cols).agg(count("*"), *map(avg, coord_cols))
    cells = np.array(
        sorted(collect_bounded(histogram_df, HISTOGRAM_CELLS, "histogram cells"))
    )
    weights = cells[:, num_dims]
    cell_means = cells[:, num_dims + 1 :]

    def find_best_centroids(k: int) -> np.ndarray:
        rng = np.random.default_rng([seed, k])
        candidates = (
            _cluster_histogram_cells(cell_means, weights, k, rng)
            for _ in range(NUM_RESTARTS)
        )
        centroids = min(
            candidates,
            key=lambda candidate: weights
            @ _squared_distances(cell_means, candidate).min(axis=0),
        )
        return centroids[np.argsort(centroids[:, 0])]

    return [find_best_centroids(k) for k in k_values]


def run_lloyd(
    points_df: DataFrame,
    initial_centroids: Sequence[np.ndarray],
    tolerance: float = 0.0,
    refill: bool = False,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centroids.

    A run converges when the fraction of reassigned points is at most ``tolerance``. An empty cluster
    keeps its centroid or, with ``refill``, is reseeded at the point farthest from any centroid.
    """
    with persisted(
        points_df.select("point").coalesce(
            default_partition_count(points_df.sparkSession)
        )
    ) as (cached_df,):
        return _run_lloyd(cached_df, initial_centroids, tolerance, refill)


def _run_lloyd(
    points_df: DataFrame,
    initial_centroids: Sequence[np.ndarray],
    tolerance: float,
    refill: bool,
) -> list[Clustering]:
    active_runs = dict(enumerate(initial_centroids))
    results: dict[int, Clustering] = {}
    for _ in range(MAX_ITERATIONS):
        updates = [
            (results[run].centres if run in results else centroids, centroids)
            for run, centroids in active_runs.items()
        ]
        for run, (clustering, num_reassigned) in zip(
            list(active_runs), _lloyd_step(points_df, updates)
        ):
            outlier = (
                _find_farthest_point(points_df, clustering)
                if refill and not clustering.sizes.all()
                else None
            )
            started_at_means = run in results and np.array_equal(
                results[run].means, clustering.centres
            )
            if (
                outlier is None
                and started_at_means
                and num_reassigned <= tolerance * clustering.sizes.sum()
            ):
                del active_runs[run]
                continue
            results[run], active_runs[run] = clustering, clustering.means.copy()
            if outlier is not None:
                active_runs[run][clustering.sizes.argmin()] = outlier
        if not active_runs:
            break
    return [results[run] for run in range(len(initial_centroids))]


def assign_clusters(
    points_df: DataFrame, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Return one row per point and clustering (zero-based ``run``), with its ``cluster`` and ``distance`` to the cluster mean."""

    def assign_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        points = column_to_matrix(batch["point"])
        assignments = [
            _squared_distances(points, clustering.centres).argmin(axis=0)
            for clustering in clusterings
        ]
        distances = [
            np.linalg.norm(points - clustering.means[labels], axis=1)
            for clustering, labels in zip(clusterings, assignments)
        ]
        return [np.column_stack(assignments), np.column_stack(distances)]

    return (
        append_columns(
            points_df, assign_batch, "clusters array<int>, distances array<double>"
        )
        .select("*", posexplode("clusters").alias("run", "cluster"))
        .withColumn("distance", col("distances")[col("run")])
        .drop("clusters", "distances")
    )


def _lloyd_step(
    points_df: DataFrame, updates: Sequence[tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple[Clustering, float]]:
    """Yield the new clustering and the number of reassigned points for each (previous, new) pair of centroid sets."""

    def sum_by_cluster(
        points: np.ndarray, previous_centroids: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        distances = _squared_distances(points, centroids)
        labels = distances.argmin(axis=0)
        is_reassigned = (
            _squared_distances(points, previous_centroids).argmin(axis=0) != labels
        )
        measures = [
            np.ones(len(labels)),
            is_reassigned,
            distances.min(axis=0),
            *(points - centroids[labels]).T,
        ]
        return np.column_stack(
            [np.bincount(labels, measure, len(centroids)) for measure in measures]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (column_to_matrix(batch["point"]) for batch in batches)
        sums = sum(
            (
                np.vstack([sum_by_cluster(block, *update) for update in updates])
                for block in blocks
            ),
            np.zeros(shape),
        )
        yield pa.record_batch({"sums": [sums.ravel()]})

    shape = sum(len(centroids) for _, centroids in updates), 3 + updates[0][1].shape[1]
    totals = np.sum(
        points_df.mapInArrow(aggregate_partition, "sums array<double>").collect(),
        axis=0,
    ).reshape(shape)
    for _, centroids in updates:
        run_totals, totals = np.split(totals, [len(centroids)])
        sizes, reassigned_counts, sse = run_totals[:, :3].T
        shifts = run_totals[:, 3:] / np.maximum(sizes, 1)[:, None]
        inertia = max(sse.sum() - sizes @ (shifts**2).sum(axis=1), 0.0)
        yield Clustering(
            centroids, centroids + shifts, sizes, float(inertia)
        ), reassigned_counts.sum()


def _find_farthest_point(
    points_df: DataFrame, clustering: Clustering
) -> list[float] | None:
    farthest = (
        assign_clusters(points_df.select("point"), [clustering])
        .orderBy(desc("distance"), "point")
        .first()
    )
    return farthest["point"] if farthest["distance"] > EPSILON else None


def _cluster_histogram_cells(
    cell_means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = cell_means[rng.choice(len(cell_means), 1, p=weights / weights.sum())]
    while len(centroids) < k:
        costs = weights * _squared_distances(cell_means, centroids).min(axis=0)
        centroids = np.vstack(
            [
                centroids,
                cell_means[
                    rng.choice(
                        len(cell_means), p=costs / costs.sum() if costs.any() else None
                    )
                ],
            ]
        )
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            _squared_distances(cell_means, centroids).argmin(axis=0)
            == np.arange(k)[:, None]
        ) * weights
        totals = member_weights.sum(axis=1, keepdims=True)
        previous_centroids = centroids
        centroids = np.divide(
            member_weights @ cell_means, totals, out=centroids.copy(), where=totals > 0
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centroid and one column per point."""
    return sum(
        (points[:, axis] - centroids[:, axis, None]) ** 2
        for axis in range(points.shape[1])
    )
