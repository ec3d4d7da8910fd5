"""Combine and compare the stored predictions of ensemble members.

The input has one row per run, series, ``target_month`` and ``model_name``, possibly duplicated, with a
raw ``yhat`` and the ``failure`` message if the fit failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.members import member_contribution
from demandloom.operators.accuracy import with_actuals
from demandloom.operators.blocks import append_columns, column_to_matrix
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.published import (
    FORECAST_KEYS,
    latest_run_month,
    without_copies,
)
from demandloom.operators.segmentation import UNLABELLED, join_segment_labels

MODEL_NAMES = ("additive", "sarima", "forest")


def member_values(members: DataFrame) -> DataFrame:
    """Deduplicate predictions, replace the failure message with a ``failed`` flag, and add the ``value`` each contributes."""
    predictions = members.select(
        "run_month",
        *FORECAST_KEYS,
        "model_name",
        "yhat",
        col("failure").isNotNull().alias("failed"),
    )
    return without_copies(predictions).withColumn(
        "value", member_contribution(col("yhat"), col("failed"))
    )


def average_members(members: DataFrame) -> DataFrame:
    """Compute the mean ``forecast`` and ``spread`` of the available members. Both are null if any value is null."""
    all_non_null = count("value") == count("*")
    return (
        member_values(members)
        .groupBy("run_month", *FORECAST_KEYS)
        .agg(
            count("*").cast("int").alias("member_count"),
            count_if("failed").cast("int").alias("failed_count"),
            count_if(~col("failed") & (col("yhat") < 0))
            .cast("int")
            .alias("floored_count"),
            when(all_non_null, avg("value")).alias("forecast"),
            when(all_non_null, F.max("value") - F.min("value")).alias("spread"),
        )
    )


def compute_failure_impact(members: DataFrame) -> DataFrame:
    """Summarize failed series, null or negative predictions, and forecast volume lost to failures, per run and model."""
    forecast_window = Window.partitionBy("run_month", *FORECAST_KEYS)
    failed = col("failed")
    loss = avg(when(~failed, col("value"))).over(forecast_window) / count("*").over(
        forecast_window
    )
    series_aggs = {
        "failed_series": F.max(failed.cast("int")),
        "unknown_rows": count_if(col("value").isNull()),
        "negative_rows": count_if(~failed & (col("yhat") < 0)),
        "lost_qty": zeroifnull(F.sum(when(failed, col("loss")))),
    }
    return (
        member_values(members)
        .withColumn("loss", loss)
        .groupBy("run_month", *SERIES_KEYS, "model_name")
        .agg(*(expr.alias(name) for name, expr in series_aggs.items()))
        .groupBy("run_month", "model_name")
        .agg(
            count("*").alias("series_count"),
            *(F.sum(name).alias(name) for name in series_aggs),
        )
    )


def select_best_members(members: DataFrame, matrix: SeriesMatrix) -> DataFrame:
    """Return the latest run's forecast from the model with the lowest historical MAE for each series.

    Only models with no failures or null values for the series in the latest run are eligible.
    """
    latest_run = latest_run_month(members)
    is_current = col("is_current")
    is_past = col("is_past")
    period_flags = {
        "is_current": col("run_month") == latest_run,
        "is_past": col("target_month") < latest_run,
    }
    prediction = struct(
        col("target_month").alias("month"), col("value").alias("forecast")
    )
    candidates = (
        with_actuals(member_values(members), matrix)
        .withColumns(period_flags)
        .groupBy(*SERIES_KEYS, "model_name")
        .agg(
            avg(when(is_past, F.abs(col("value") - col("qty")))).alias("past_mae"),
            bool_and(when(is_current, ~col("failed") & col("value").isNotNull())).alias(
                "is_candidate"
            ),
            collect_list(when(is_current, prediction)).alias("predictions"),
        )
        .filter("is_candidate")
    )
    rank = row_number().over(
        Window.partitionBy(SERIES_KEYS).orderBy(
            asc_nulls_last("past_mae"), "model_name"
        )
    )
    best_members = candidates.withColumn("place", rank).filter(col("place") == 1)
    return best_members.select("*", inline("predictions")).select(
        *SERIES_KEYS, "month", "model_name", "past_mae", "forecast"
    )


def fit_ensemble_weights(
    members: DataFrame,
    matrix: SeriesMatrix,
    labels: DataFrame,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Fit non-negative model weights that sum to 1 and minimize the squared error for each segment.

    The squared error is a quadratic form in the weights, so the fit only needs the Gram matrix of
    the models' errors (their summed pairwise products).
    """
    model_values = (
        F.max(when(col("model_name") == name, col("value"))) for name in model_names
    )
    predictions = members.withColumn(
        "value", member_contribution(col("yhat"), col("failure").isNotNull())
    )
    predictions = predictions.groupBy("run_month", *FORECAST_KEYS).agg(
        array(*model_values).alias("values")
    )
    errors = [col("values")[i] - col("qty") for i in range(len(model_names))]
    gram = array(
        *(F.sum(error_i * error_j) for error_i in errors for error_j in errors)
    )
    segments = (
        with_actuals(
            predictions,
            matrix.with_rows(join_segment_labels(matrix.rows, labels, UNLABELLED)),
            "inner",
        )
        .filter(sum(errors).isNotNull())
        .groupBy("cluster_group")
        .agg(count("*").alias("points"), gram.alias("products"))
    )
    fitted = append_columns(
        segments,
        _fit_segment_weights,
        "weight array<double>, equal_sse double, fitted_sse double",
    )
    model_weights = inline(
        arrays_zip(lit(list(model_names)).alias("model_name"), "weight")
    )
    return fitted.select(
        "cluster_group", model_weights, "points", "equal_sse", "fitted_sse"
    )


def _fit_segment_weights(segments: pa.RecordBatch) -> list[np.ndarray]:
    flattened_grams = column_to_matrix(segments["products"])
    n_models = int(np.sqrt(flattened_grams.shape[1]))
    fits = [
        _minimize_on_simplex(row.reshape(n_models, n_models)) for row in flattened_grams
    ]
    return [np.array(column) for column in zip(*fits)]


def _minimize_on_simplex(gram: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Return the optimal weights, the equal-weight SSE and the optimal SSE.

    Enumerates every subset of models, because the optimum solves the sum-to-one problem without the
    non-negativity constraint on the models it uses.
    """
    n_models = len(gram)
    candidates = [np.full(n_models, 1 / n_models), *np.eye(n_models)]
    scale = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    for support in (
        list(subset)
        for size in range(2, n_models + 1)
        for subset in combinations(range(n_models), size)
    ):
        # Rescale so that one model with very large errors does not make the system ill-conditioned.
        constraint = scale[support] / np.linalg.norm(scale[support])
        system = gram[np.ix_(support, support)] * np.outer(
            scale[support], scale[support]
        ) + np.outer(constraint, constraint)
        if np.isfinite(system).all():
            weights = np.zeros(n_models)
            weights[support] = np.maximum(
                np.linalg.lstsq(system, constraint, rcond=None)[0] * constraint, 0.0
            )
            candidates.append(weights / weights.sum())
    sse = [
        max(w[w > 0] @ gram[np.ix_(w > 0, w > 0)] @ w[w > 0], 0.0) for w in candidates
    ]
    return candidates[np.nanargmin(sse)], sse[0], np.nanmin(sse)
