"""Profiling and evaluation of the stored segments, and segment prediction for new series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    asinh,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.constants import struct_array_literal
from demandloom.functions.quantities import array_mean, denoise
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.ordering import exact_quantile, value_counts
from demandloom.operators.projection import MonthScaler
from demandloom.operators.segmentation import (
    MAX_SEGMENTS,
    UNLABELLED,
    join_segment_labels,
)
from demandloom.runtime import collect_bounded, materialize

# Variance smoothing: each segment gets one pseudo-observation with this squared deviation from the mean.
PRIOR_VARIANCE = 0.25


def profile_segments(matrix: SeriesMatrix, labels: DataFrame) -> DataFrame:
    """Aggregate demand by segment and month: series counts, total, mean and exact median."""
    panel = matrix.with_rows(
        join_segment_labels(matrix.rows, labels, UNLABELLED)
    ).panel("cluster_group")
    qty, count = col("qty"), col("count")
    return (
        value_counts(panel, ["cluster_group", "month"], "qty")
        .groupBy("cluster_group", "month")
        .agg(
            F.sum(count).alias("series_count"),
            F.sum(when(qty != 0, count).otherwise(0)).alias("active_count"),
            F.sum(qty * count).alias("total_qty"),
            (F.sum(qty * count) / F.sum(count)).alias("mean_qty"),
            exact_quantile("qty", 0.5).alias("median_qty"),
        )
    )


def compute_silhouette_scores(matrix: SeriesMatrix, labels: DataFrame) -> DataFrame:
    """Compute each labelled series' ``silhouette`` and ``nearest_group``, using squared distance over the scaled months.

    The mean squared distance to a cluster equals the squared distance to its centroid plus its variance,
    so no pairwise comparisons are needed.
    """
    scaler = MonthScaler.fit(matrix)
    labelled = matrix.with_rows(
        materialize(matrix.for_join().join(labels, SERIES_KEYS))
    )
    moments = (
        labelled.by_month()
        .groupBy("cluster_group", "position")
        .agg(F.count("*"), avg("qty"), var_pop("qty"))
    )
    moment_rows = sorted(
        collect_bounded(moments, MAX_SEGMENTS * len(matrix.months), "segment months")
    )
    # Each array has shape (clusters, months).
    cluster_ids, _, sizes, means, variances = np.reshape(
        moment_rows, (-1, len(matrix.months), 5)
    ).transpose(2, 0, 1)
    if len(cluster_ids) < 2:
        null_columns = {
            "nearest_group": lit(None).cast("int"),
            "silhouette": lit(None).cast("double"),
        }
        return labelled.rows.select(*SERIES_KEYS, "cluster_group").withColumns(
            null_columns
        )
    centroids = scaler.apply(means)
    cluster_variances = variances @ scaler.factors**2

    def compute_mean_distances(quantities: np.ndarray) -> list[np.ndarray]:
        scaled = scaler.apply(quantities)
        return [
            np.column_stack(
                [((scaled - centroid) ** 2).sum(axis=1) for centroid in centroids]
            )
            + cluster_variances
        ]

    clusters = arrays_zip(
        transform("distances", denoise).alias("distance"),
        lit(cluster_ids[:, 0].astype(int).tolist()).alias("number"),
        lit(sizes[:, 0].tolist()).alias("size"),
    )
    own_cluster = F.filter(
        "groups", lambda cluster: cluster["number"] == col("cluster_group")
    )[0]
    nearest_cluster = array_min(
        F.filter("groups", lambda cluster: cluster["number"] != col("cluster_group"))
    )
    intra_distance = try_divide(
        own_cluster["distance"] * own_cluster["size"], own_cluster["size"] - 1
    )
    inter_distance = nearest_cluster["distance"]
    silhouette = coalesce(
        try_divide(
            inter_distance - intra_distance, greatest(intra_distance, inter_distance)
        ),
        lit(0.0),
    )
    return (
        labelled.map_blocks(compute_mean_distances, "distances array<double>")
        .withColumn("groups", clusters)
        .select(
            *SERIES_KEYS,
            "cluster_group",
            nearest_cluster["number"].alias("nearest_group"),
            denoise(silhouette).alias("silhouette"),
        )
    )


def predict_segments(matrix: SeriesMatrix, labels: DataFrame) -> DataFrame:
    """Return each series' ``stored_group`` and a ``predicted_group`` based on its volume and growth.

    The classifier is Gaussian naive Bayes. Its sufficient statistics are per-segment sums, so subtracting
    a labelled series' own contribution gives leave-one-out predictions for every series in a single pass.
    """
    window_size = max(len(matrix.months) // 3, 1)
    early_mean = array_mean(F.slice("quantities", 1, window_size))
    late_mean = array_mean(F.slice("quantities", -window_size, window_size))
    features = {
        "volume": asinh(array_mean("quantities")),
        "growth": coalesce(
            try_divide(late_mean - early_mean, F.abs(late_mean) + F.abs(early_mean)),
            lit(0.0),
        ),
    }
    features_df = join_segment_labels(
        matrix.rows.withColumns(features).select(*SERIES_KEYS, *features), labels
    )
    series = materialize(features_df.withColumnRenamed("cluster_group", "stored_group"))
    power_sums = (
        F.sum(col(name) ** power).alias(f"{name}_{power}")
        for name in features
        for power in (1, 2)
    )
    segment_stats = (
        series.dropna(subset="stored_group")
        .groupBy("stored_group")
        .agg(F.count("*").alias("members"), *power_sums)
    )
    model = struct_array_literal(
        collect_bounded(segment_stats, MAX_SEGMENTS, "stored segments"),
        segment_stats.schema,
    )

    def compute_cost(segment: Column) -> Column:
        is_member = col("stored_group").eqNullSafe(segment["stored_group"]).cast("int")
        member_count = segment["members"] - is_member
        cost = -2 * log(member_count)
        for name in features:
            mean = (segment[f"{name}_1"] - is_member * col(name)) / member_count
            sum_of_squares = (
                segment[f"{name}_2"]
                - is_member * col(name) ** 2
                - member_count * mean**2
            )
            variance = (greatest(sum_of_squares, lit(0.0)) + PRIOR_VARIANCE) / (
                member_count + 1
            )
            cost += (col(name) - mean) ** 2 / variance + log(variance)
        return when(
            member_count > 0,
            struct(cost.alias("cost"), segment["stored_group"].alias("number")),
        )

    best_segment = array_min(transform(model, compute_cost))
    return series.select(
        *SERIES_KEYS, "stored_group", best_segment["number"].alias("predicted_group")
    )
