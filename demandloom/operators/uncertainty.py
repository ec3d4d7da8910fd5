"""Estimate the ensemble's predictive distribution for each series from its holdout errors.

The ensemble is fitted three times: on the full history, and with the last one and two years held out.
A series' ``error_scale`` is the ensemble's RMSE on the latest holdout year. The distribution of the
following year's scaled errors is calibrated one year earlier, across all series with a similar
order frequency (normalised split conformal prediction).

Cumulative errors are calibrated in the same way rather than derived from monthly errors, because errors
are autocorrelated: a forecast that is too low in one month tends to be too low in the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import month_array_literal
from demandloom.functions.quantities import EPSILON
from demandloom.models import Model
from demandloom.operators.blocks import append_columns, column_to_matrix
from demandloom.operators.forecasting import predict_isolating_failures
from demandloom.operators.matrix import SeriesMatrix
from demandloom.runtime import materialize
from demandloom.settings import HORIZON

PERCENTILES = (5, 10, 25, 50, 75, 90, 95, 99)
SERVICE_LEVEL = 95
MIN_TRAINING_MONTHS = 24

# Activity class, indexed by the number of months with orders (0-12) in a series' last year.
ACTIVITY_CLASSES = [0, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 4]
# Per-class quantiles are shrunk towards the pooled quantiles, which are weighted as this many observations.
POOLED_WEIGHT = 10
_ALL_CLASSES = -1

_BACKTEST_SCHEMA = """forecast array<double>, failed_models int, activity int, error_scale double, has_history boolean,
    past_activity int, past_scale double, monthly_misses array<double>, cumulative_misses array<double>"""


def estimate_demand_distribution(
    matrix: SeriesMatrix,
    models: Mapping[str, Model],
    horizon: int = HORIZON,
    percentiles: Sequence[int] = PERCENTILES,
    service_level: int = SERVICE_LEVEL,
) -> DataFrame:
    """Return monthly and cumulative demand percentiles for each series and forecast month.

    Columns are named like ``p90`` and ``cumulative_p90``. ``safety_stock`` is the stock needed on top of
    ``cumulative_forecast`` to meet demand through that month in ``service_level`` percent of cases.
    For a series with no orders, ``has_history`` is false and the percentiles and safety stock are null.
    """
    matrix = matrix.unbroken()
    if len(matrix.months) < MIN_TRAINING_MONTHS + 2 * horizon:
        raise ValueError(
            f"The distribution needs {MIN_TRAINING_MONTHS + 2 * horizon} months of history"
        )
    backtest_fn = partial(
        _backtest_block,
        list(models.values()),
        np.array(matrix.months, dtype="datetime64[M]"),
        horizon,
    )
    backtest_df = materialize(matrix.spread().map_blocks(backtest_fn, _BACKTEST_SCHEMA))
    monthly_quantiles, cumulative_quantiles = _error_quantiles(
        backtest_df, [*percentiles, service_level], horizon
    )

    def compute_bounds(block: pa.RecordBatch) -> list[np.ndarray]:
        forecast = column_to_matrix(block["forecast"])
        activity = block["activity"].to_numpy()
        cum_forecast = forecast.cumsum(axis=1)
        scale = block["error_scale"].to_numpy()[:, None]
        monthly_bounds = np.maximum(
            forecast + scale * monthly_quantiles[:, activity], 0.0
        )
        # Cumulative demand never decreases, so its bound must be at least the monthly bound and any earlier bound.
        cum_bounds = np.maximum.accumulate(
            np.maximum(
                cum_forecast + scale * cumulative_quantiles[:, activity], monthly_bounds
            ),
            axis=2,
        )
        return [
            *monthly_bounds[:-1],
            cum_forecast,
            *cum_bounds[:-1],
            np.maximum(cum_bounds[-1] - cum_forecast, 0.0),
        ]

    percentile_cols = [f"p{level:02d}" for level in percentiles]
    added_cols = [
        *percentile_cols,
        *(f"cumulative_{name}" for name in ("forecast", *percentile_cols)),
        "safety_stock",
    ]
    forecast_df = backtest_df.select(
        *SERIES_KEYS,
        "forecast",
        "failed_models",
        "activity",
        "error_scale",
        "has_history",
    )
    bounds_df = append_columns(
        forecast_df,
        compute_bounds,
        ", ".join(f"{name} array<double>" for name in added_cols),
    )
    months = month_array_literal(matrix.next_months(horizon))
    leads = sequence(lit(1), lit(horizon))
    by_month = arrays_zip(
        months.alias("month"), leads.alias("lead_months"), "forecast", *added_cols
    )
    masked_cols = {
        name: when(col("has_history"), col(name))
        for name in added_cols
        if name != "cumulative_forecast"
    }
    return bounds_df.select(
        *SERIES_KEYS, inline(by_month), "error_scale", "failed_models", "has_history"
    ).withColumns(masked_cols)


def _backtest_block(
    models: Sequence[Model], months: np.ndarray, horizon: int, quantities: np.ndarray
) -> list[np.ndarray]:
    """Compute a block's backtest columns: the current forecast and the errors of the forecast one horizon earlier."""

    def predict_ensemble(train_end: int) -> tuple[np.ndarray, np.ndarray]:
        results = (
            predict_isolating_failures(
                model, months[:train_end], quantities[:, :train_end], horizon
            )
            for model in models
        )
        predictions, failures, _ = zip(*results)
        clipped = np.maximum(np.nan_to_num(predictions, posinf=0.0), 0.0)
        return clipped.mean(axis=0), np.not_equal(
            np.array(failures, dtype=object), None
        ).sum(axis=0)

    def compute_holdout_errors(train_end: int) -> np.ndarray:
        return (
            np.maximum(quantities[:, train_end : train_end + horizon], 0.0)
            - predict_ensemble(train_end)[0]
        )

    def compute_activity_and_scale(
        train_end: int, latest_errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order_months = (quantities[:, train_end - 12 : train_end] > 0).sum(axis=1)
        return np.take(ACTIVITY_CLASSES, order_months), np.sqrt(
            (latest_errors**2).mean(axis=1)
        )

    current_end, past_end, earliest_end = (
        len(months) - lag * horizon for lag in range(3)
    )
    errors = compute_holdout_errors(past_end)
    current_cols = [
        *predict_ensemble(current_end),
        *compute_activity_and_scale(current_end, errors),
        (quantities > 0).any(axis=1),
    ]
    return [
        *current_cols,
        *compute_activity_and_scale(past_end, compute_holdout_errors(earliest_end)),
        errors,
        errors.cumsum(axis=1),
    ]


def _error_quantiles(
    backtest_df: DataFrame, percentiles: Sequence[int], horizon: int
) -> np.ndarray:
    """Return scaled error quantiles, indexed by (monthly or cumulative, percentile, activity class, lead)."""
    error_cols = ("monthly_misses", "cumulative_misses")
    probabilities = [level / 100 for level in percentiles]
    quantile_exprs = (
        percentile_approx(
            col(name)[col("lead")] / col("past_scale"), probabilities, 1000
        )
        for name in error_cols
    )
    summary_df = (
        backtest_df.filter(col("past_scale") > EPSILON)
        .withColumn("pool", explode(array("past_activity", lit(_ALL_CLASSES))))
        .withColumn("lead", explode(sequence(lit(0), lit(horizon - 1))))
        .groupBy("pool", "lead")
        .agg(F.count("*"), *quantile_exprs)
    )
    quantiles = np.zeros(
        (len(error_cols), len(probabilities), max(ACTIVITY_CLASSES) + 1, horizon)
    )
    for pool, lead, count, *pool_quantiles in sorted(summary_df.collect()):
        if pool == _ALL_CLASSES:
            quantiles[..., lead] = np.array(pool_quantiles)[..., None]
        else:
            quantiles[..., pool, lead] += (
                count
                / (count + POOLED_WEIGHT)
                * (pool_quantiles - quantiles[..., pool, lead])
            )
    return quantiles
