"""Queries that scale, project, cluster and compare series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.columns import SERIES_KEYS
from demandloom.operators.projection import MonthScaler, PrincipalComponents
from demandloom.operators.segment_review import (
    predict_segments,
    profile_segments,
    compute_silhouette_scores,
)
from demandloom.operators.segmentation import (
    assign_segments,
    recluster_from_segments,
    cluster_for_each_k,
)
from demandloom.operators.similarity import find_nearest_neighbours
from demandloom.queries.inputs import SERIES_KEYS_SQL, PANEL, load_matrix
from demandloom.sources.tables import read_table


def standardize_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each quantity to a z-score within its month, across all series."""
    matrix = load_matrix(spark, data_dir).materialized()
    return MonthScaler.fit(matrix).z_scores(matrix)


_SCALED = """scaled AS (
    SELECT *, if(min(qty) OVER m = max(qty) OVER m, 0, (qty - avg(qty) OVER m) / stddev_pop(qty) OVER m) AS z_score
    FROM panel WINDOW m AS (PARTITION BY month))"""

STANDARDIZE_MONTHS_SQL = f"WITH {PANEL}, {_SCALED} SELECT * FROM scaled"


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each series onto the first two principal components and report the residual distance."""
    matrix = load_matrix(spark, data_dir).materialized()
    return (
        PrincipalComponents.fit(matrix)
        .project(matrix)
        .select(*SERIES_KEYS, *_pca_score_columns(), "residual")
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's scaling and loadings on the first two principal components, with explained variance."""
    matrix = load_matrix(spark, data_dir).materialized()
    return PrincipalComponents.fit(matrix).describe(matrix)


def segment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all series to four clusters using their scores on the first two principal components."""
    return assign_segments(load_matrix(spark, data_dir).materialized()).select(
        *SERIES_KEYS, *_pca_score_columns(), "cluster_group"
    )


def _pca_score_columns() -> list[Column]:
    return [col("point")[axis].alias(f"pc{axis + 1}") for axis in range(2)]


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all series for each k from 2 to 8, reporting inertia to help choose k."""
    return cluster_for_each_k(load_matrix(spark, data_dir).materialized(), range(2, 9))


def segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster the current series, initializing from the stored segments to keep segment IDs stable."""
    return recluster_from_segments(
        load_matrix(spark, data_dir).materialized(),
        read_table(spark, data_dir, "segment_labels"),
    )


def segment_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' segment from its demand, to classify new series and detect suspect stored labels."""
    return predict_segments(
        load_matrix(spark, data_dir), read_table(spark, data_dir, "segment_labels")
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly demand profile of each stored segment, assigning unlabelled series to segment -1."""
    return profile_segments(
        load_matrix(spark, data_dir), read_table(spark, data_dir, "segment_labels")
    )


SEGMENT_PROFILES_SQL = f"""
WITH {PANEL}
SELECT coalesce(cluster_group, -1) AS cluster_group, month, count(*) AS series_count,
    count(nullif(qty, 0)) AS active_count, sum(qty) AS total_qty, avg(qty) AS mean_qty, median(qty) AS median_qty
FROM panel LEFT JOIN segment_labels USING ({SERIES_KEYS_SQL}) GROUP BY ALL"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled series' silhouette score for its stored segment and find the nearest other segment."""
    return compute_silhouette_scores(
        load_matrix(spark, data_dir).materialized(),
        read_table(spark, data_dir, "segment_labels"),
    )


SEGMENT_SILHOUETTE_SQL = f"""
WITH {PANEL}, {_SCALED},
labelled AS (SELECT * FROM scaled JOIN segment_labels USING ({SERIES_KEYS_SQL})),
moments AS (
    SELECT cluster_group AS other, month, count(*) AS size, avg(z_score) AS mean, var_pop(z_score) AS variance
    FROM labelled GROUP BY ALL),
distances AS (
    SELECT {SERIES_KEYS_SQL}, cluster_group, other, size, round(sum((z_score - mean) ** 2 + variance), 12) AS distance
    FROM labelled JOIN moments USING (month) GROUP BY ALL),
sides AS (
    SELECT {SERIES_KEYS_SQL}, cluster_group,
        first(other ORDER BY distance, other) FILTER (other <> cluster_group) AS nearest_group,
        max(distance * size / nullif(size - 1, 0)) FILTER (other = cluster_group) AS a,
        min(distance) FILTER (other <> cluster_group) AS b
    FROM distances GROUP BY ALL)
SELECT * EXCLUDE (a, b), if(b IS NULL, NULL, coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides"""


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by demand correlation for each non-constant series."""
    return find_nearest_neighbours(load_matrix(spark, data_dir))
