"""Model diagnostics: additive decomposition and per-series ARIMA term selection."""

from __future__ import annotations

import logging
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count_if, inline, lit, nanvl

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import month_array_literal
from demandloom.functions.quantities import RELATIVE_EPSILON
from demandloom.models import Additive, LikelihoodSarima, Sarima
from demandloom.operators.matrix import SeriesMatrix
from demandloom.runtime import materialize
from demandloom.settings import HORIZON

log = logging.getLogger(__name__)

ADDITIVE_TERMS = ("trend", "yearly", "holiday")
ARIMA_TERMS = ("ar", "ma", "sar", "sma")

# Optimizer starting points for each subset of terms: all zeros, and values typical of over-differenced noise.
_INITIAL_COEFFICIENTS = np.array([[0.0, 0.0, 0.0, 0.0], [0.3, -0.9, 0.3, -0.9]])
# A relative change of this size in the squared error changes the AIC by less than 0.001.
SEARCH_TOLERANCE = 1e-5


def decompose_additive(
    matrix: SeriesMatrix, model: Additive, horizon: int = HORIZON
) -> DataFrame:
    """Return the fitted ``trend``, ``yearly`` and ``holiday`` components and their sum over the history and horizon."""
    all_months = [*matrix.months, *matrix.next_months(horizon)]
    history_months, future_months = np.split(
        np.array(all_months, dtype="datetime64[M]"), [len(matrix.months)]
    )

    def compute_components(quantities: np.ndarray) -> list[np.ndarray]:
        components = model.components(history_months, quantities, future_months)
        return [quantities, *(components[name] for name in ADDITIVE_TERMS)]

    array_cols = ["qty", *ADDITIVE_TERMS]
    fitted_df = matrix.spread().map_blocks(
        compute_components, ", ".join(f"{name} array<double>" for name in array_cols)
    )
    exploded_df = fitted_df.select(
        *SERIES_KEYS,
        inline(arrays_zip(month_array_literal(all_months).alias("month"), *array_cols)),
    )
    return exploded_df.withColumn("yhat", sum(map(col, ADDITIVE_TERMS)))


def choose_arima_terms(matrix: SeriesMatrix, period: int = 12) -> DataFrame:
    """Select each series' lowest-AIC subset of the four first-order terms, after regular and seasonal differencing.

    Excluded terms are null. ``aic`` is null when the differenced series is all zeros.
    """
    months = np.array(matrix.months, dtype="datetime64[M]")
    output_cols = [*ARIMA_TERMS, "sse", "aic", "baseline_sse"]
    selected_df = matrix.spread().map_blocks(
        lambda quantities: _search_arima_terms(months, quantities, period),
        ", ".join(f"{name} double" for name in output_cols),
    )
    return selected_df.select(
        *SERIES_KEYS, *(nanvl(name, lit(None)).alias(name) for name in output_cols)
    )


def fit_arima_by_likelihood(
    matrix: SeriesMatrix, model: LikelihoodSarima, horizon: int = HORIZON
) -> DataFrame:
    """Return each series' fit ``status``, parameters and forecast. Log how many fits failed or hit the step limit."""
    numeric_cols = [*ARIMA_TERMS, "variance", "log_likelihood"]

    def fit_block(quantities: np.ndarray) -> list[np.ndarray]:
        status, parameters, yhat = model.fit(quantities, horizon)
        return [status, *parameters.T, yhat]

    schema = f"status string, {', '.join(f'{name} double' for name in numeric_cols)}, yhat array<double>"
    fitted_df = materialize(matrix.unbroken().spread().map_blocks(fit_block, schema))
    num_failed, num_stopped = fitted_df.select(
        *(count_if(col("status") == status) for status in ("failed", "stopped"))
    ).first()
    log_level = logging.WARNING if num_failed or num_stopped else logging.INFO
    log.log(
        log_level,
        "%d ARIMA fits failed and %d stopped at the step limit",
        num_failed,
        num_stopped,
    )
    return fitted_df.select(
        *SERIES_KEYS,
        "status",
        *(nanvl(name, lit(None)).alias(name) for name in numeric_cols),
        "yhat",
    )


def _search_arima_terms(
    months: np.ndarray, quantities: np.ndarray, period: int
) -> list[np.ndarray]:
    differenced = Sarima((0, 1, 0), (0, 1, 0, period)).differences(months, quantities)[
        -1
    ]
    differenced *= np.abs(differenced).max(axis=0) > RELATIVE_EPSILON * np.abs(
        quantities
    ).max(axis=1)
    num_obs, num_series = differenced.shape
    # Repeat each series once per starting point so that a single vectorized fit covers them all.
    tiled = np.tile(differenced, len(_INITIAL_COEFFICIENTS))
    initial_coefs = _INITIAL_COEFFICIENTS.repeat(num_series, axis=0)
    coefficients, sse = [], []
    for ar, ma, sar, sma in product((0, 1), repeat=4):
        term_indices = np.flatnonzero([ar, ma, sar, sma])
        fitted_coefs = np.full_like(initial_coefs, np.nan)
        model = Sarima((ar, 1, ma), (sar, 1, sma, period))
        fitted_coefs[:, term_indices], model_sse, _ = model.fit(
            tiled, initial_coefs[:, term_indices], SEARCH_TOLERANCE
        )
        coefficients.append(fitted_coefs)
        sse.append(model_sse)

    coefficients = np.reshape(coefficients, (-1, num_series, 4))
    sse = np.reshape(sse, (-1, num_series))
    aic = num_obs * np.log(np.where(sse > 0, sse, np.nan) / num_obs) + 2 * np.isfinite(
        coefficients
    ).sum(axis=2)
    best_index = aic.argmin(axis=0), np.arange(num_series)
    return [*coefficients[best_index].T, sse[best_index], aic[best_index], sse[0]]
