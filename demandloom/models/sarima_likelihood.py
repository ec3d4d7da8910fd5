"""Seasonal ARIMA (1,1,1)(1,1,1) fitted by exact Gaussian maximum likelihood, with unconstrained coefficients.

The first 27 months are used only for differencing and the autoregressive (AR) lags. The AR residuals of the later
months form a moving-average (MA) process, whose joint density is maximised. Given the two MA coefficients, the others
follow by generalised least squares, so only those two are optimised: by grid search, then by Newton's method.

The MA covariance matrix is Toeplitz and banded, with zeros beyond lag 13. The search exploits this structure, so
its cost per series is linear rather than cubic in the number of months.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from demandloom.functions.quantities import EPSILON
from demandloom.models.base import Outcome

# An MA coefficient and its reciprocal give the same density, so the grid only needs to cover (-1, 1).
_START_GRID = np.array(
    list(product([0.0, -0.3, 0.3, -0.55, 0.6, -0.75, -0.88, 0.9, -0.98], repeat=2))
)
_FINITE_DIFF_STEP = 1e-4
_FINITE_DIFF_OFFSETS = _FINITE_DIFF_STEP * np.array(
    [[1, 0], [-1, 0], [0, 1], [0, -1], [1, 1]]
)
_TOLERANCE = 1e-6
_MIN_MODELLED_MONTHS = 6
_SERIES_PER_SEARCH = 2048
# Sized so that a batch's arrays fit in a CPU core's cache.
_SERIES_PER_BATCH = 512


@dataclass(frozen=True)
class LikelihoodSarima:
    period: int = 12
    max_steps: int = 50

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        return self.outcome(months, quantities, future).yhat

    def outcome(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> Outcome:
        positions = (months - months[0]).astype(int)
        leads = (future - months[-1]).astype(int)
        zero_filled = np.zeros((len(quantities), positions[-1] + 1))
        zero_filled[:, positions] = quantities
        status, _, yhat = self.fit(zero_filled, leads[-1])
        failure = np.where(
            status == "failed",
            "too short a history, or no maximum of the likelihood",
            None,
        )
        return Outcome(yhat[:, leads - 1], failure, status == "stopped")

    def fit(
        self, y: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fit each gap-free series and return its status, parameters and forecast.

        The parameters are (ar, ma, sar, sma, variance, log likelihood).
        The status is ``converged``, ``stopped`` (at the step limit), ``exact`` (differencing leaves nothing to model)
        or ``failed`` (a forecast of zeros). The last two have NaN parameters.
        """
        period = self.period
        status = np.full(len(y), "failed", object)
        parameters = np.full((len(y), 6), np.nan)
        diff_forecast = np.zeros((len(y), horizon))
        if y.shape[1] < 2 * period + 3 + _MIN_MODELLED_MONTHS:
            return status, parameters, diff_forecast

        with np.errstate(all="ignore"):
            differenced = np.diff(y[:, period:] - y[:, :-period])
            is_exact = np.abs(differenced[:, period + 2 :]).max(axis=1) <= EPSILON
            status[is_exact] = "exact"
            fit_indices = np.flatnonzero(
                ~is_exact & np.isfinite(differenced).all(axis=1)
            )
            for start in range(0, len(fit_indices), _SERIES_PER_SEARCH):
                batch = fit_indices[start : start + _SERIES_PER_SEARCH]
                status[batch], parameters[batch], diff_forecast[batch] = (
                    self._fit_changes(differenced[batch], horizon)
                )
            history = list(y.T)
            for diff in diff_forecast.T:
                history.append(
                    diff + history[-1] + history[-period] - history[-period - 1]
                )
        failed = status == "failed"
        parameters[failed] = np.nan
        return (
            status,
            parameters,
            np.where(failed[:, None], 0.0, np.transpose(history[-horizon:])),
        )

    def _fit_changes(
        self, differenced: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        period = self.period
        scale = np.abs(differenced).max(axis=1)
        lagged = np.stack(
            [
                differenced[:, period + 2 - lag : differenced.shape[1] - lag]
                for lag in (0, 1, period, period + 1)
            ],
            axis=2,
        )
        lagged, n_obs = lagged / scale[:, None, None], lagged.shape[1]
        ma_coefs, stopped = self._search(lagged)
        log_likelihood, ar, sar, sse = self._profile(lagged, ma_coefs)

        residuals = (
            lagged
            @ np.stack([np.ones(len(differenced)), -ar, -sar, ar * sar], axis=1)[
                :, :, None
            ]
            * scale[:, None, None]
        )
        ma_forecast = np.concatenate(
            [
                self._expected(residuals[batch], ma_coefs[batch], horizon)
                for batch in _batch_slices(len(residuals))
            ]
        )
        history = list(differenced.T)
        for ma_term in ma_forecast[:, :, 0].T:
            history.append(
                ma_term
                + ar * history[-1]
                + sar * history[-period]
                - ar * sar * history[-period - 1]
            )
        diff_forecast = np.transpose(history[-horizon:])

        fit_stats = [sse / n_obs * scale**2, log_likelihood - n_obs * np.log(scale)]
        parameters = np.column_stack(
            [ar, ma_coefs[:, 0], sar, ma_coefs[:, 1], *fit_stats]
        )
        has_maximum = np.isfinite(np.hstack([parameters, diff_forecast])).all(
            axis=1
        ) & (sse > 1e-14)
        return (
            np.where(has_maximum, np.where(stopped, "stopped", "converged"), "failed"),
            parameters,
            diff_forecast,
        )

    def _expected(
        self, residuals: np.ndarray, ma_coefs: np.ndarray, horizon: int
    ) -> np.ndarray:
        """Return the conditional means of the next ``horizon`` values of the MA process."""
        n_obs = residuals.shape[1]
        covariance = self._covariance(ma_coefs, n_obs + horizon)
        return covariance[:, n_obs:, :n_obs] @ np.linalg.solve(
            covariance[:, :n_obs, :n_obs], residuals
        )

    def _search(self, lagged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the best MA coefficients for each series, and whether the search hit the step limit.

        Each Newton step is clipped to the series' trust-region radius.
        """
        grid_logliks = self._grid_likelihoods(lagged)
        best_coefs = _START_GRID[grid_logliks.argmax(axis=0)]
        best_loglik = grid_logliks.max(axis=0)
        radius = np.full(len(lagged), 0.2)
        active = np.flatnonzero(np.isfinite(best_loglik))
        for _ in range(self.max_steps):
            if not len(active):
                break
            perturbed_logliks = self._profile(
                lagged[np.tile(active, len(_FINITE_DIFF_OFFSETS))],
                np.vstack(best_coefs[active] + _FINITE_DIFF_OFFSETS[:, None]),
            )[0]
            deltas = (
                perturbed_logliks.reshape(len(_FINITE_DIFF_OFFSETS), -1)
                - best_loglik[active]
            )
            ma_plus, ma_minus, sma_plus, sma_minus, both_plus = np.nan_to_num(
                deltas, posinf=0.0, neginf=0.0
            )
            gradient = np.stack([ma_plus - ma_minus, sma_plus - sma_minus], axis=1) / (
                2 * _FINITE_DIFF_STEP
            )
            mixed_diff = both_plus - ma_plus - sma_plus
            eigvals, eigvecs = np.linalg.eigh(
                np.stack(
                    [ma_plus + ma_minus, mixed_diff, mixed_diff, sma_plus + sma_minus],
                    axis=1,
                ).reshape(-1, 2, 2)
            )
            eigenbasis_step = np.einsum("si,sij->sj", gradient, eigvecs) / np.maximum(
                np.abs(eigvals) / _FINITE_DIFF_STEP**2, 1e-3
            )
            step = np.einsum("sij,sj->si", eigvecs, eigenbasis_step)
            step *= np.minimum(1, radius[active] / np.linalg.norm(step, axis=1))[
                :, None
            ]

            trial_loglik = self._profile(lagged[active], best_coefs[active] + step)[0]
            improved = trial_loglik > best_loglik[active]
            best_coefs[active[improved]] += step[improved]
            best_loglik[active[improved]] = trial_loglik[improved]
            radius[active] = np.where(improved, 0.2, np.linalg.norm(step, axis=1) / 4)
            active = active[(gradient * step).sum(axis=1) > _TOLERANCE]
        return best_coefs, np.isin(np.arange(len(lagged)), active)

    def _grid_likelihoods(self, lagged: np.ndarray) -> np.ndarray:
        """Return the profile log likelihood by grid point and series. All series share a point's covariance matrix."""
        log_likelihoods = []
        for factor in np.linalg.cholesky(
            self._covariance(_START_GRID, lagged.shape[1])
        ):
            whitened = np.linalg.inv(factor) @ lagged
            gram = np.ascontiguousarray(
                (whitened.transpose(0, 2, 1).copy() @ whitened).T
            )
            log_likelihoods.append(
                _profile_log_likelihood(
                    gram, 2 * np.log(factor.diagonal()).sum(), len(factor)
                )[0]
            )
        return np.array(log_likelihoods)

    def _profile(self, lagged: np.ndarray, ma_coefs: np.ndarray) -> np.ndarray:
        """Return the profile log likelihood, ar, sar and sum of squared errors for the given MA coefficients."""
        autocovariances = self._autocovariances(ma_coefs, self.period + 2)
        batch_results = (
            _whitened_gram_matrix(lagged[batch], autocovariances[batch])
            for batch in _batch_slices(len(lagged))
        )
        return np.hstack(
            [
                _profile_log_likelihood(*result, lagged.shape[1])
                for result in batch_results
            ]
        )

    def _autocovariances(self, ma_coefs: np.ndarray, n_lags: int) -> np.ndarray:
        """Return the autocovariances of the MA process from lag 0, assuming unit innovation variance."""
        (ma, sma), period = ma_coefs.T, self.period
        autocovariances = np.zeros((len(ma_coefs), max(n_lags, period + 2)))
        for lag, weight in ((0, 1 + sma**2), (period, sma)):
            autocovariances[:, lag] += (1 + ma**2) * weight
            autocovariances[:, lag + 1] += ma * weight
        autocovariances[:, period - 1] += ma * sma
        return autocovariances

    def _covariance(self, ma_coefs: np.ndarray, n_obs: int) -> np.ndarray:
        """Return the covariance matrix of ``n_obs`` consecutive values of the MA process."""
        return self._autocovariances(ma_coefs, n_obs).take(
            np.abs(np.arange(n_obs)[:, None] - np.arange(n_obs)), axis=1
        )


def _batch_slices(n_series: int) -> list[slice]:
    return [
        slice(start, start + _SERIES_PER_BATCH)
        for start in range(0, n_series, _SERIES_PER_BATCH)
    ]


def _whitened_gram_matrix(
    lagged: np.ndarray, autocovariances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix of the whitened columns and the covariance's log determinant, with series on the last axis.

    The Schur algorithm derives each column of the banded Cholesky factor from the previous one by a hyperbolic rotation.
    """
    (n_series, n_obs, n_columns), bandwidth = lagged.shape, autocovariances.shape[1]
    residuals = np.zeros((n_obs + bandwidth, n_columns, n_series))
    residuals[:n_obs] = lagged.transpose(1, 2, 0)
    factor = np.ascontiguousarray(autocovariances.T / np.sqrt(autocovariances[:, 0]))
    generator = np.zeros((n_obs + bandwidth, n_series))
    generator[:bandwidth] = factor
    gram = np.zeros((n_columns, n_columns, n_series))
    log_determinant = np.zeros(n_series)
    for t in range(n_obs):
        whitened = residuals[t] / factor[0]
        residuals[t + 1 : t + bandwidth] -= factor[1:, None] * whitened
        gram += whitened[:, None] * whitened
        log_determinant += 2 * np.log(factor[0])

        shifted_generator = generator[t + 1 : t + 1 + bandwidth]
        reflection = shifted_generator[0] / factor[0]
        rotation_scale = np.sqrt((1 - reflection) * (1 + reflection))
        factor -= reflection * shifted_generator
        factor *= 1 / rotation_scale
        shifted_generator *= rotation_scale
        shifted_generator -= reflection * factor
    return gram, log_determinant


def _profile_log_likelihood(
    gram: np.ndarray, log_determinant: np.ndarray, n_obs: int
) -> np.ndarray:
    """Return the profile log likelihood, ar, sar and sum of squared errors from a whitened Gram matrix."""
    gram = gram.reshape(2, 2, 2, 2, -1)

    def solve_coefficient(
        gram_blocks: np.ndarray, fixed_coef: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        reduced_gram = (
            gram_blocks[0, :, 0]
            - fixed_coef * (gram_blocks[0, :, 1] + gram_blocks[1, :, 0])
            + fixed_coef**2 * gram_blocks[1, :, 1]
        )
        coef = reduced_gram[0, 1] / (reduced_gram[1, 1] + 1e-18)
        return coef, reduced_gram[0, 0] - coef * reduced_gram[0, 1]

    sar = np.zeros(gram.shape[-1])
    for _ in range(8):
        ar, _ = solve_coefficient(gram, sar)
        sar, sse = solve_coefficient(gram.transpose(1, 0, 3, 2, 4), ar)
    return np.array(
        [
            -(n_obs * (np.log(2 * np.pi * sse / n_obs) + 1) + log_determinant) / 2,
            ar,
            sar,
            sse,
        ]
    )
