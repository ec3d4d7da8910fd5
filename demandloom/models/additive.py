"""Additive model of trend, yearly seasonality and holidays (Taylor and Letham, "Forecasting at Scale", 2018)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

import numpy as np

from demandloom.models.base import Outcome, require_min_months, rowwise_matmul

# Model structure and prior scales, assuming quantities are scaled to at most 1 and time to [0, 1].
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 10
DAYS_PER_YEAR = 365.25
MIN_DAYS_FOR_SEASONALITY = 730
TREND_PRIOR_SCALE = 5.0
EFFECT_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5

# Lower bound on the noise variance, needed because the posterior has no mode for a perfect fit.
MIN_VARIANCE = 1e-8


@dataclass(frozen=True)
class Additive:
    """Maximum a posteriori (MAP) fit of a piecewise-linear trend, yearly Fourier terms and one effect per holiday.

    ``holidays`` maps a name to its dates; only those on the 1st of a month can have an effect.
    ``changepoint_scale`` is the Laplace prior scale of slope changes: larger values make the trend more flexible.
    """

    holidays: Mapping[str, Sequence[date]] = field(default_factory=dict)
    changepoint_scale: float = 0.05
    max_steps: int = 400

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        return self.outcome(months, quantities, future).yhat

    def outcome(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> Outcome:
        components, hit_max_steps = self._fit(months, quantities, future)
        return Outcome(
            sum(components.values())[:, len(months) :], stopped=hit_max_steps
        )

    def components(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the ``trend``, ``yearly`` and ``holiday`` components over history and horizon, in original units."""
        return self._fit(months, quantities, future)[0]

    def _fit(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        n_obs = len(months)
        require_min_months(n_obs, 2)
        terms, hinges = self._design(
            np.concatenate([months, future]).astype("datetime64[D]"), n_obs
        )

        is_constant = np.ptp(quantities, axis=1, keepdims=True) == 0
        level = np.where(is_constant, quantities[:, :1], 0.0)
        scale = np.where(
            is_constant, 1.0, np.abs(quantities).max(axis=1, keepdims=True)
        )
        features = np.hstack(list(terms.values()))
        weights, deltas, hit_max_steps = self._posterior_mode(
            (quantities - level) / scale, features[:n_obs], hinges[:n_obs]
        )

        ends = np.cumsum([columns.shape[1] for columns in terms.values()])
        components = {
            name: rowwise_matmul(w, terms[name].T) * scale
            for name, w in zip(terms, np.split(weights, ends, axis=1))
        }
        components["trend"] += rowwise_matmul(deltas, hinges.T) * scale + level
        return components, hit_max_steps

    def _design(
        self, dates: np.ndarray, n_obs: int
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Build the design matrices: features with Normal priors, times their prior scales, and trend hinge features."""
        days = dates.astype(float)
        history_days = days[n_obs - 1] - days[0]
        time = (days - days[0]) / history_days

        last_changepoint = int(n_obs * CHANGEPOINT_RANGE) - 1
        changepoints = np.rint(
            np.linspace(
                0, last_changepoint, min(MAX_CHANGEPOINTS, last_changepoint) + 1
            )
        ).astype(int)[1:]
        harmonics = FOURIER_ORDER if history_days >= MIN_DAYS_FOR_SEASONALITY else 0
        angles = 2 * np.pi * np.outer(days, np.arange(1, harmonics + 1)) / DAYS_PER_YEAR
        indicators = [
            np.isin(dates, np.array(self.holidays[name], dtype=dates.dtype))
            for name in sorted(self.holidays)
        ]
        terms = {
            "trend": TREND_PRIOR_SCALE * np.column_stack([np.ones_like(time), time]),
            "yearly": EFFECT_PRIOR_SCALE * np.hstack([np.sin(angles), np.cos(angles)]),
            "holiday": EFFECT_PRIOR_SCALE
            * np.reshape(indicators, (len(indicators), len(dates))).T,
        }
        return terms, np.maximum(time[:, None] - time[changepoints], 0.0)

    def _posterior_mode(
        self, y: np.ndarray, features: np.ndarray, hinges: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the feature weights, the slope changes at the changepoints, and whether ``max_steps`` was hit.

        For a fixed noise variance the feature weights are a ridge regression, which one SVD solves for all
        series. The remaining problem is a lasso in the slope changes. Each iteration takes one active-set
        step on that lasso and re-estimates the variance, until both converge.
        """
        n_series, n_obs = y.shape
        u, singular_values, vt = np.linalg.svd(features, full_matrices=False)
        y_proj = rowwise_matmul(y, u)
        hinges_proj = u.T @ hinges
        y_resid = y - rowwise_matmul(y_proj, u.T)
        hinges_resid = hinges - u @ hinges_proj
        gram_resid = hinges_resid.T @ hinges_resid
        xty_resid = rowwise_matmul(y_resid, hinges_resid)

        variance = np.ones((n_series, 1))
        deltas, signs = np.zeros((2, n_series, hinges.shape[1]))
        pending = np.arange(n_series)
        for _ in range(self.max_steps):
            old_var = variance[pending]
            shrinkage = old_var / (singular_values**2 + old_var)
            gram = gram_resid + (hinges_proj.T * shrinkage[:, None, :]) @ hinges_proj
            xty = xty_resid[pending] + rowwise_matmul(
                shrinkage * y_proj[pending], hinges_proj
            )
            new_deltas, new_signs = _lasso_active_set_step(
                gram,
                xty,
                old_var / self.changepoint_scale,
                deltas[pending],
                signs[pending],
            )

            sse = (
                (y_resid[pending] - rowwise_matmul(new_deltas, hinges_resid.T)) ** 2
            ).sum(axis=1, keepdims=True)
            sse += (
                (
                    shrinkage
                    * (y_proj[pending] - rowwise_matmul(new_deltas, hinges_proj.T))
                )
                ** 2
            ).sum(axis=1, keepdims=True)
            new_var = np.maximum(
                2 * sse / (n_obs + np.sqrt(n_obs**2 + 4 * sse / NOISE_PRIOR_SCALE**2)),
                MIN_VARIANCE,
            )

            not_converged = (new_signs != signs[pending]).any(axis=1) | (
                np.abs(new_var - old_var) > 1e-6 * old_var
            )[:, 0]
            deltas[pending], signs[pending], variance[pending] = (
                new_deltas,
                new_signs,
                new_var,
            )
            pending = pending[not_converged]
            if not len(pending):
                break
        weights = rowwise_matmul(
            (y_proj - rowwise_matmul(deltas, hinges_proj.T))
            * singular_values
            / (singular_values**2 + variance),
            vt,
        )
        return weights, deltas, np.isin(np.arange(n_series), pending)


def _lasso_active_set_step(
    gram: np.ndarray,
    xty: np.ndarray,
    penalty: np.ndarray,
    coefficients: np.ndarray,
    signs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the lasso optimum for the current signs and return the updated coefficients and signs.

    A coefficient that reaches 0 leaves the active set. Otherwise, the inactive one with the largest absolute
    correlation with the residual is added, if that correlation exceeds the penalty.
    """
    active = signs != 0
    system = np.where(
        active[:, :, None] & active[:, None, :], gram, np.eye(gram.shape[1])
    )
    target = np.linalg.solve(system, ((xty - penalty * signs) * active)[:, :, None])[
        :, :, 0
    ]

    step_to_zero = np.divide(
        coefficients,
        coefficients - target,
        out=np.full_like(coefficients, np.inf),
        where=target * signs < 0,
    )
    step_size = step_to_zero.min(axis=1, keepdims=True, initial=1.0)
    dropped = step_to_zero <= step_size
    coefficients = np.where(
        dropped, 0.0, coefficients + step_size * (target - coefficients)
    )

    correlation = (xty - rowwise_matmul(coefficients, gram)) * ~active
    max_correlation = np.abs(correlation).max(axis=1, keepdims=True, initial=0.0)
    added = (
        (np.abs(correlation) == max_correlation)
        & (max_correlation > penalty * (1 + 1e-6))
        & (step_size == 1)
    )
    return coefficients, np.where(added, np.sign(correlation), signs * ~dropped)
