"""Seasonal ARIMA fitted by conditional least squares (Box and Jenkins, "Time Series Analysis", 1970).

Within this module, time is the first axis and series the last, so that each recursion step is
vectorized across all series in the block.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb
from typing import NamedTuple

import numpy as np

from demandloom.models.base import Outcome, require_min_months
from demandloom.settings import SARIMA_COEFFICIENT_LIMIT

TOLERANCE = 1e-7


class _LagPolynomial(NamedTuple):
    """A lag polynomial's lags, its slice of the coefficient vector (``place``), and whether it is AR or MA."""

    lags: range
    place: slice
    autoregressive: bool


@dataclass(frozen=True)
class Sarima:
    """Multiplicative ARIMA ``(p, d, q)`` x ``(P, D, Q, period)`` without a constant. Missing months are treated as 0.

    ``limit`` bounds first-order coefficients. With ``None``, neither stationarity nor invertibility is enforced.
    """

    order: tuple[int, int, int] = (1, 1, 1)
    seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 12)
    limit: float | None = SARIMA_COEFFICIENT_LIMIT
    max_steps: int = 100

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        return self.outcome(months, quantities, future).yhat

    def outcome(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> Outcome:
        stages = self.differences(months, quantities)
        coefficients, _, hit_max_steps = self.fit(stages[-1])
        lead_times = (future - months[-1]).astype(int)
        horizon = lead_times[-1]

        residuals = np.pad(
            self._filter(stages[-1], coefficients), ((0, horizon), (0, 0))
        )
        yhat = self._filter(residuals, coefficients, invert=True)[-horizon:]
        for lag, history in zip(self._difference_lags()[::-1], stages[-2::-1]):
            yhat = _apply_inverse_lag_polynomial(
                np.vstack([history[-lag:], yhat]), range(lag, lag + 1), [-1.0]
            )[lag:]
        return Outcome(yhat[lead_times - 1].T, stopped=hit_max_steps)

    def differences(
        self, months: np.ndarray, quantities: np.ndarray
    ) -> list[np.ndarray]:
        """Return the history followed by the result of each differencing step."""
        month_idx = (months - months[0]).astype(int)
        stages = [np.zeros((month_idx[-1] + 1, len(quantities)))]
        stages[0][month_idx] = quantities.T
        require_min_months(len(stages[0]), sum(self._difference_lags()) + 1)
        for lag in self._difference_lags():
            stages.append(stages[-1][lag:] - stages[-1][:-lag])
        return stages

    def fit(
        self,
        differenced: np.ndarray,
        start_params: np.ndarray | None = None,
        tolerance: float = TOLERANCE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each series' coefficients (AR, MA, seasonal AR, seasonal MA), SSE, and whether ``max_steps`` was hit.

        Pre-sample values are treated as 0. The optimizer is Levenberg-Marquardt with box constraints, and
        stops once the predicted relative reduction in the sum of squared errors (SSE) is below ``tolerance``.
        """
        n_series = differenced.shape[1]
        orders = [len(factor.lags) for factor in self._factors()]
        limit = np.inf if self.limit is None else self.limit
        bounds = np.array(
            [comb(order, i) * limit**i for order in orders for i in range(1, order + 1)]
        )
        params = (
            np.zeros((n_series, len(bounds)))
            if start_params is None
            else start_params.copy()
        )
        gram = self._products(differenced, params)
        damping = np.full(n_series, 0.1)
        pending = np.flatnonzero(gram[:, 0, 0] > 0)
        for _ in range(self.max_steps):
            if not len(pending):
                break
            sse = gram[pending, 0, 0]
            gradient = gram[pending, 0, 1:]
            hessian = gram[pending, 1:, 1:]
            is_free = (np.abs(params[pending]) < bounds) | (
                gradient * params[pending] > 0
            )
            system = hessian * (is_free[:, :, None] & is_free[:, None, :])
            system += (damping[pending] * sse)[:, None, None] * np.eye(len(bounds))
            step = np.linalg.solve(system, -(gradient * is_free)[:, :, None])[:, :, 0]
            trial_params = np.clip(params[pending] + step, -bounds, bounds)
            trial_gram = self._products(differenced.take(pending, axis=1), trial_params)

            actual_reduction = sse - trial_gram[:, 0, 0]
            predicted_reduction = -(step * gradient).sum(axis=1)
            improved = actual_reduction > 0
            params[pending[improved]], gram[pending[improved]] = (
                trial_params[improved],
                trial_gram[improved],
            )
            damping[pending] = np.maximum(
                damping[pending]
                * np.where(actual_reduction > 0.5 * predicted_reduction, 0.4, 4.0),
                1e-6,
            )
            pending = pending[predicted_reduction > tolerance * sse]
        return params, gram[:, 0, 0], np.isin(np.arange(n_series), pending)

    def _difference_lags(self) -> list[int]:
        return [1] * self.order[1] + [self.seasonal_order[3]] * self.seasonal_order[1]

    def _factors(self) -> list[_LagPolynomial]:
        (ar, _, ma), (seasonal_ar, _, seasonal_ma, period) = (
            self.order,
            self.seasonal_order,
        )
        specs = [
            (ar, 1, True),
            (ma, 1, False),
            (seasonal_ar, period, True),
            (seasonal_ma, period, False),
        ]
        factors, offset = [], 0
        for order, stride, autoregressive in specs:
            if order:
                lags = range(stride, stride * order + 1, stride)
                factors.append(
                    _LagPolynomial(lags, slice(offset, offset + order), autoregressive)
                )
                offset += order
        return factors

    def _filter(
        self, values: np.ndarray, coefficients: np.ndarray, invert: bool = False
    ) -> np.ndarray:
        """Filter differenced values into residuals, or the reverse if ``invert`` is set."""
        for factor in self._factors():
            filter_fn = (
                _apply_lag_polynomial
                if factor.autoregressive != invert
                else _apply_inverse_lag_polynomial
            )
            values = filter_fn(
                values, factor.lags, _polynomial_weights(factor, coefficients)
            )
        return values

    def _products(
        self, differenced: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        """Return each series' Gram matrix of the residuals and their derivatives with respect to each coefficient."""
        residuals = self._filter(differenced, coefficients)
        rows = np.zeros((len(coefficients), coefficients.shape[1] + 1, len(residuals)))
        rows[:, 0] = residuals.T
        for factor in self._factors():
            derivative = -_apply_inverse_lag_polynomial(
                residuals, factor.lags, _polynomial_weights(factor, coefficients)
            )
            for row, lag in enumerate(factor.lags, start=factor.place.start + 1):
                rows[:, row, lag:] = derivative[:-lag].T
        return rows @ rows.transpose(0, 2, 1)


def _polynomial_weights(factor: _LagPolynomial, coefficients: np.ndarray) -> np.ndarray:
    """Return the factor's weights in the form ``1 + sum(weight * B**lag)``, where ``B`` is the backshift operator."""
    return coefficients[:, factor.place].T.copy() * (
        -1.0 if factor.autoregressive else 1.0
    )


def _apply_lag_polynomial(
    values: np.ndarray, lags: range, weights: np.ndarray
) -> np.ndarray:
    result = values.copy()
    for lag, weight in zip(lags, weights):
        result[lag:] += weight * values[:-lag]
    return result


def _apply_inverse_lag_polynomial(
    values: np.ndarray, lags: range, weights: np.ndarray
) -> np.ndarray:
    length, stride = len(values), lags[0]
    result = np.zeros((length + -length % stride, values.shape[1]))
    result[:length] = values
    blocks = list(result.reshape(-1, stride, values.shape[1]))
    for t in range(1, len(blocks)):
        for block_lag, weight in enumerate(weights[:t], start=1):
            blocks[t] -= weight * blocks[t - block_lag]
    return result[:length]
