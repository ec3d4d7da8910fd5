"""Numerical tests of the forecasting models against closed-form results and reference implementations."""

from datetime import date
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.models import (
    Additive,
    Forest,
    LikelihoodSarima,
    LinearTrend,
    PerSeries,
    Sarima,
    SeasonalDifference,
    SeasonalNaive,
)
from tests import slow_models
from tests.support import (
    SEASONAL_PATTERN,
    SHEET_MONTHS,
    read_holidays,
    load_sheet_totals_by_month,
)

FUTURE_MONTHS = SHEET_MONTHS[-1] + np.arange(1, 13)
TIME_INDEX = np.arange(93)
TREND_SEASONAL_SERIES = 100 + 2 * TIME_INDEX + SEASONAL_PATTERN[TIME_INDEX % 12]
NEW_YEAR_HOLIDAYS = {"new_year": [date(year, 1, 1) for year in range(2019, 2028)]}
PARAMETRIZE_MODELS = pytest.mark.parametrize(
    "model",
    [Additive(NEW_YEAR_HOLIDAYS), Sarima(), Forest()],
    ids=lambda m: type(m).__name__,
)


@pytest.fixture(scope="module")
def series(small):
    return load_sheet_totals_by_month(small).to_numpy()


def forecast(model, history, months=SHEET_MONTHS):
    months = months[-len(history) :]
    return model.forecast(
        months, np.array([history], dtype=float), months[-1] + np.arange(1, 13)
    )[0]


def relative_error(actual, expected):
    return np.abs(actual - expected).sum(axis=-1) / np.maximum(
        np.abs(expected).sum(axis=-1), 1e-9
    )


@PARAMETRIZE_MODELS
@pytest.mark.parametrize("level", [0.0, 7.1, -3.0])
def test_constant_series_is_forecast_exactly(model, level):
    assert forecast(model, [level] * 81).tolist() == [level] * 12


@PARAMETRIZE_MODELS
def test_forecast_is_identical_in_any_batch(model, series):
    series = series * 1.1
    batch_forecasts = model.forecast(SHEET_MONTHS, series, FUTURE_MONTHS)
    assert np.array_equal(
        model.forecast(SHEET_MONTHS, series[::-3], FUTURE_MONTHS), batch_forecasts[::-3]
    )
    assert np.array_equal(
        [forecast(model, row) for row in series[:8]], batch_forecasts[:8]
    )


@PARAMETRIZE_MODELS
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    cells=st.dictionaries(
        st.integers(600, 680), st.integers(-40, 4000).map(lambda x: x / 4), min_size=14
    )
)
def test_forecast_is_finite_with_at_least_14_months(model, cells):
    months = np.array(sorted(cells), dtype="datetime64[M]")
    assert np.isfinite(
        forecast(model, [cells[month] for month in sorted(cells)], months)
    ).all()


@pytest.mark.parametrize(
    ("model", "needed"),
    [(Additive(), 2), (Sarima(), 14), (Sarima((1, 1, 0), (0, 0, 0, 0)), 2)],
)
def test_raises_on_insufficient_history(model, needed):
    forecast(model, TREND_SEASONAL_SERIES[:needed])
    with pytest.raises(ValueError, match=f"needs {needed} months"):
        forecast(model, TREND_SEASONAL_SERIES[: needed - 1])


class TestAdditive:
    @pytest.mark.parametrize("scale", [0.005, 0.05, 0.5])
    def test_matches_reweighted_ridge_reference(self, series, small, scale):
        holidays = read_holidays(small)
        expected = np.array(
            [
                slow_models.reference_additive(
                    SHEET_MONTHS, row, FUTURE_MONTHS, holidays, scale
                )
                for row in series[::8]
            ]
        )
        actual = Additive(holidays, scale).forecast(
            SHEET_MONTHS, series[::8], FUTURE_MONTHS
        )
        assert relative_error(actual, expected).max() < 0.005

    @pytest.mark.parametrize(
        "kept",
        [
            np.arange(2),
            np.arange(5),
            np.arange(20),
            np.flatnonzero(TIME_INDEX[:81] % 4 != 3),
        ],
    )
    def test_handles_short_histories_and_missing_months(self, kept):
        history = (
            TREND_SEASONAL_SERIES[:81] + np.random.default_rng(1).normal(0, 15, 81)
        )[kept]
        months = SHEET_MONTHS[kept]
        expected = slow_models.reference_additive(
            months, history, months[-1] + np.arange(1, 13), NEW_YEAR_HOLIDAYS
        )
        assert (
            relative_error(
                forecast(Additive(NEW_YEAR_HOLIDAYS), history, months), expected
            )
            < 0.005
        )

    def test_extrapolates_linear_trend_with_yearly_seasonality(self):
        assert (
            np.abs(
                forecast(Additive(NEW_YEAR_HOLIDAYS), TREND_SEASONAL_SERIES[:81])
                - TREND_SEASONAL_SERIES[81:]
            ).max()
            < 0.002 * TREND_SEASONAL_SERIES.max()
        )

    def test_adapts_to_trend_changepoint(self):
        history = TIME_INDEX[:81] + 3 * np.maximum(TIME_INDEX[:81] - 40, 0)
        assert np.diff(forecast(Additive(), history)).mean() == pytest.approx(
            4, rel=0.02
        )

    def test_learns_moving_holiday_effect(self):
        fair_dates = [
            date(2020, 3, 1),
            date(2022, 7, 1),
            date(2024, 5, 1),
            date(2026, 2, 1),
        ]
        history = 50 + 30 * np.isin(
            SHEET_MONTHS, np.array(fair_dates, dtype="datetime64[M]")
        )
        assert forecast(Additive({"fair": fair_dates}), history) == pytest.approx(
            [50] * 4 + [80] + [50] * 7, abs=0.1
        )


class TestSarima:
    @pytest.mark.parametrize("values", [TREND_SEASONAL_SERIES, 162.0 - 2 * TIME_INDEX])
    def test_extrapolates_trend_and_seasonality_exactly(self, values):
        assert forecast(Sarima(), values[:81]).tolist() == values[81:].tolist()

    def test_matches_grid_search_reference(self, series):
        expected = np.array(
            [
                slow_models.reference_sarima(SHEET_MONTHS, row, FUTURE_MONTHS)
                for row in series[::2]
            ]
        )
        errors = relative_error(
            Sarima().forecast(SHEET_MONTHS, series[::2], FUTURE_MONTHS), expected
        )
        assert np.quantile(errors, 0.9) < 0.01

    def test_recovers_known_coefficients(self):
        shocks = np.random.default_rng(3).normal(size=3000)
        w = np.zeros(3000)
        for t in range(13, 3000):
            ma_term = (
                shocks[t]
                + 0.3 * shocks[t - 1]
                - 0.7 * shocks[t - 12]
                - 0.21 * shocks[t - 13]
            )
            w[t] = 0.5 * w[t - 1] + 0.3 * w[t - 12] - 0.15 * w[t - 13] + ma_term
        assert Sarima().fit(w[:, None])[0][0] == pytest.approx(
            [0.5, 0.3, 0.3, -0.7], abs=0.06
        )

    def test_unbounded_fit_matches_unconstrained_search(self):
        w = np.random.default_rng(5).normal(size=60)
        for t in range(1, 60):
            w[t] += 1.08 * w[t - 1]
        unbounded, bounded = (
            Sarima((1, 1, 0), (0, 1, 0, 12), limit).fit(w[:, None])[0][0, 0]
            for limit in (None, 0.98)
        )
        assert unbounded == pytest.approx(
            slow_models.fit_arima_by_grid_search(w, (1, 0, 0, 0), np.inf)[0][0],
            abs=1e-3,
        )
        assert (
            unbounded == pytest.approx(w[1:] @ w[:-1] / (w[:-1] @ w[:-1]))
            and unbounded > 1.05
            and bounded == 0.98
        )

    def test_supports_custom_orders(self):
        shocks = np.random.default_rng(4).normal(size=2000)
        y = np.zeros(2000)
        for t in range(2, 2000):
            y[t] = 1.3 * y[t - 1] - 0.5 * y[t - 2] + shocks[t]
        model = Sarima((2, 0, 0), (0, 0, 0, 0))
        ar1, ar2 = model.fit(y[:, None])[0][0]
        assert (ar1, ar2) == pytest.approx((1.3, -0.5), abs=0.05)
        predicted = forecast(model, y, np.arange(2000).astype("datetime64[M]"))
        assert predicted[:2] == pytest.approx(
            [ar1 * y[-1] + ar2 * y[-2], ar1 * predicted[0] + ar2 * y[-1]]
        )

    def test_treats_missing_month_as_zero(self, series):
        history = series[0] * (TIME_INDEX[:81] != 70)
        forecast_with_gap = forecast(
            Sarima(), np.delete(history, 70), np.delete(SHEET_MONTHS, 70)
        )
        assert np.array_equal(forecast_with_gap, forecast(Sarima(), history))


class TestLikelihoodSarima:
    @pytest.fixture(scope="class")
    @classmethod
    def fits(cls, series):
        status, parameters, yhat = LikelihoodSarima().fit(series, 12)
        is_exact = [
            np.abs(slow_models.difference_series(row)[-54:]).max() <= 1e-9
            for row in series
        ]
        assert (
            np.array_equal(status == "exact", is_exact)
            and np.isin(status, ["failed", "stopped"]).mean() < 0.05
        )
        return list(
            zip(*(array[status == "converged"] for array in (series, parameters, yhat)))
        )

    def test_likelihood_and_forecast_match_reference_at_local_maximum(self, fits):
        for history, (*coefficients, variance, log_likelihood), yhat in fits:
            log_density, expected = slow_models.arima_log_density(
                history, *coefficients, variance
            )
            assert log_likelihood == pytest.approx(
                log_density
            ) and yhat == pytest.approx(expected, abs=1e-6)
            perturbations = 0.01 * np.vstack([np.eye(4), -np.eye(4)])
            assert (
                max(
                    slow_models.arima_log_density(history, *perturbed)[0]
                    for perturbed in coefficients + perturbations
                )
                < log_density + 0.005
            )

    def test_reaches_maximum_of_unconstrained_search(self, fits):
        initial_guesses = np.random.default_rng(0).uniform(-1.3, 1.3, (3, 4))
        likelihood_gaps = [
            slow_models.maximize_arima_log_density(history, initial_guesses)
            - parameters[-1]
            for history, parameters, _ in fits[::5]
        ]
        assert np.quantile(likelihood_gaps, 0.95) < 0.1

    def test_fit_avoids_per_series_cholesky_factorization(self):
        histories = np.random.default_rng(0).poisson(20, (40, 81)).astype(float)
        factorized_sizes = []
        for count in (1, 40):
            with mock.patch.object(
                np.linalg, "cholesky", wraps=np.linalg.cholesky
            ) as cholesky:
                LikelihoodSarima().fit(histories[:count], 12)
            factorized_sizes.append(
                sum(call.args[0].size for call in cholesky.call_args_list)
            )
        assert factorized_sizes[0] == factorized_sizes[1]

    def test_fit_is_independent_of_other_series_in_batch(self):
        histories = np.random.default_rng(1).poisson(20, (600, 81)).astype(float)
        batch_fit = LikelihoodSarima().fit(histories, 12)
        single_fit = LikelihoodSarima().fit(histories[-1:], 12)
        assert all(
            np.array_equal(batch[-1:], single)
            for batch, single in zip(batch_fit, single_fit)
        )

    def test_implements_model_interface(self):
        assert (
            forecast(LikelihoodSarima(), TREND_SEASONAL_SERIES[:81]).tolist()
            == TREND_SEASONAL_SERIES[81:].tolist()
        )
        assert (
            LikelihoodSarima()
            .outcome(
                SHEET_MONTHS[-20:], TREND_SEASONAL_SERIES[None, :20], FUTURE_MONTHS
            )
            .failure.all()
        )


class TestForest:
    @pytest.mark.parametrize("depth", [1, 3, 8, 20])
    @pytest.mark.parametrize(
        "kept",
        [
            TIME_INDEX[:81],
            TIME_INDEX[:72],
            TIME_INDEX[5:8],
            np.array([0, 13, 14, 40, 47, 79]),
        ],
    )
    def test_matches_reference_forest(self, depth, kept):
        model = Forest(trees=12, max_depth=depth, seed=depth)
        months = SHEET_MONTHS[kept]
        history = (
            TREND_SEASONAL_SERIES[:81] + np.random.default_rng(depth).normal(0, 40, 81)
        )[kept]
        expected = slow_models.reference_forest(
            months, history, months[-1] + np.arange(1, 13), model
        )
        assert forecast(model, history, months) == pytest.approx(expected)

    def test_approximates_reference_forest_on_integers_with_ties(self, series):
        model = Forest(trees=10)
        expected = np.array(
            [
                slow_models.reference_forest(SHEET_MONTHS, row, FUTURE_MONTHS, model)
                for row in series[::4]
            ]
        )
        assert (
            relative_error(
                model.forecast(SHEET_MONTHS, series[::4], FUTURE_MONTHS).ravel(),
                expected.ravel(),
            )
            < 0.001
        )

    def test_forecast_is_within_historical_range_and_stable_across_seeds(self, series):
        predicted, reseeded = (
            Forest(seed=seed).forecast(SHEET_MONTHS, series, FUTURE_MONTHS)
            for seed in (42, 1)
        )
        assert (series.min(axis=1) <= predicted.T).all() and (
            predicted.T <= series.max(axis=1)
        ).all()
        assert 0 < relative_error(predicted.ravel(), reseeded.ravel()) < 0.05

    def test_single_observation_gives_constant_forecast(self):
        assert forecast(Forest(), [9.5]).tolist() == [9.5] * 12


@pytest.mark.parametrize(
    ("estimator", "values"),
    [
        (SeasonalNaive, SEASONAL_PATTERN[TIME_INDEX % 12]),
        (LinearTrend, 5.0 + 3 * TIME_INDEX),
        (SeasonalDifference, TREND_SEASONAL_SERIES),
    ],
)
def test_baseline_models_extrapolate_matching_patterns(estimator, values):
    predicted = PerSeries(estimator).forecast(
        SHEET_MONTHS[:63], values[None, :63], np.arange(30) + SHEET_MONTHS[63]
    )
    assert predicted[0] == pytest.approx(values[63:])
