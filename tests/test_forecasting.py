"""Tests for fitting models across series on Spark."""

import itertools
from datetime import date

import numpy as np
import pytest

from demandloom.models import Additive, Forest, LikelihoodSarima, PerSeries, Sarima
from demandloom.operators.forecasting import (
    compute_ensemble_forecast,
    fit_models,
    explode_member_predictions,
    get_model_failures,
    predict_isolating_failures,
)
from demandloom.operators.model_insight import (
    choose_arima_terms,
    fit_arima_by_likelihood,
)
from demandloom.operators.panel import to_histories
from demandloom.operators.pooling import forecast_pooled
from demandloom.operators.uncertainty import PERCENTILES, estimate_demand_distribution
from demandloom.queries import forecasts
from demandloom.queries.inputs import load_ensemble, load_matrix
from demandloom.settings import TRAINING_CUTOFF
from tests import slow_models
from tests.support import (
    SHEET_MONTHS,
    assert_same_rows,
    to_pandas_by_series,
    make_df,
    read_holidays,
    make_series_matrix,
    load_sheet_totals_by_month,
)

FUTURE_MONTHS = SHEET_MONTHS[-1] + np.arange(1, 13)


def constant_model(value):
    """Return a stub model that always predicts ``value``, or raises if ``value`` is ``None``."""

    class ConstantModel:
        def forecast(self, months, quantities, future):
            return np.full((len(quantities), len(future)), value + 0)

    return ConstantModel()


@pytest.mark.parametrize(
    ("values", "expected", "failed"),
    [
        ([3, 6, 9], 6.0, 0),
        ([-3, 6, 9], 5.0, 0),
        ([None, 6, 9], 5.0, 1),
        ([None] * 3, 0.0, 3),
        ([np.nan, 6], None, 0),
    ],
)
def test_ensemble_clips_negatives_before_averaging_and_treats_failures_as_zero(
    spark, values, expected, failed
):
    models = {f"model {i}": constant_model(value) for i, value in enumerate(values)}
    forecast_df = compute_ensemble_forecast(
        fit_models(make_series_matrix(spark, [[1, 2]]).histories(), models, horizon=1)
    )
    assert_same_rows(
        forecast_df.select("month", "forecast", "failed_models"),
        [(date(2019, 3, 1), expected, failed)],
    )


def test_failures_are_isolated_per_series_and_fits_share_no_state(spark):
    class StatefulModel:
        fits = 0

        def fit(self, months, quantities):
            self.fits += 1
            self.last = quantities[-1]
            quantities[:] = 0
            if self.last < 0:
                raise ArithmeticError("net returns")

        def predict(self, future):
            return [self.last * self.fits] * len(future)

    histories = make_series_matrix(
        spark, [[1, qty] for qty in range(-1, 30)]
    ).histories()
    fitted_df = fit_models(
        histories,
        {"a": PerSeries(StatefulModel), "b": PerSeries(StatefulModel)},
        horizon=1,
    )
    assert_same_rows(
        get_model_failures(fitted_df),
        [("p000", "c", name, "ArithmeticError: net returns") for name in "ab"],
    )
    assert (
        to_pandas_by_series(explode_member_predictions(fitted_df))["yhat"].tolist()
        == np.repeat([0, *range(30)], 2).tolist()
    )


def test_single_failure_does_not_refit_every_series_individually():
    calls = []

    class FailOnZeroModel:
        def fit(self, months, quantities):
            calls.append(quantities)
            assert quantities.all()

        def predict(self, future):
            return [1.0]

        def forecast(self, months, quantities, future):
            self.fit(months, quantities)
            return np.ones(len(quantities))

    batch = np.arange(-700, 324)[:, None]
    for model, expected_fit_count in (
        (FailOnZeroModel(), 21),
        (PerSeries(FailOnZeroModel), 1024),
    ):
        calls.clear()
        result = predict_isolating_failures(model, SHEET_MONTHS[:1], batch, horizon=1)
        assert len(calls) == expected_fit_count and np.flatnonzero(
            result.failure
        ).tolist() == [700]
        assert np.array_equal(result.yhat, batch != 0)


def test_each_series_is_fitted_to_its_own_months(spark, small):
    history_by_product = {
        "single": {date(1995, 1, 1): 9.0},
        "apart": {date(2020, 1, 1): 6.0, date(2068, 12, 1): 6.0},
    }
    rows = [
        (product, "c", month, qty)
        for product in history_by_product
        for month, qty in history_by_product[product].items()
    ]
    panel = make_df(
        spark,
        "product_name string, customer_name string, month date, qty double",
        rows[::-1],
    )
    forecast_df = compute_ensemble_forecast(
        fit_models(to_histories(panel), load_ensemble(spark, small), horizon=1)
    )
    expected = [
        ("single", date(1995, 2, 1), 3.0, 2),
        ("apart", date(2069, 1, 1), 6.0, 0),
    ]
    assert_same_rows(
        forecast_df.select("product_name", "month", "forecast", "failed_models"),
        expected,
    )


@pytest.mark.parametrize("name", ["additive", "sarima", "forest"])
def test_single_model_queries_match_model_run_outside_spark(spark, odd, name):
    model = {
        "additive": Additive(read_holidays(odd)),
        "sarima": Sarima(),
        "forest": Forest(),
    }[name]
    result = to_pandas_by_series(
        getattr(forecasts, f"forecast_{name}")(spark, odd), "month"
    )
    monthly_totals = load_sheet_totals_by_month(odd)
    assert result["month"].tolist() == FUTURE_MONTHS.tolist() * len(monthly_totals)
    assert "failure" not in result or result["failure"].isna().all()
    expected = model.forecast(SHEET_MONTHS, monthly_totals.to_numpy(), FUTURE_MONTHS)
    np.testing.assert_allclose(result["yhat"], expected.ravel(), rtol=1e-5, atol=1e-4)


def test_additive_components_sum_to_yhat_and_fit_history(spark, odd):
    monthly_totals = load_sheet_totals_by_month(odd).to_numpy()
    result = to_pandas_by_series(forecasts.additive_components(spark, odd), "month")
    qty, trend, yearly, holiday, yhat = (
        result[column].to_numpy().reshape(-1, 93) for column in result.columns[1:]
    )
    assert np.array_equal(qty[:, :81], monthly_totals) and np.isnan(qty[:, 81:]).all()
    np.testing.assert_allclose(yhat, trend + yearly + holiday)
    forecast = to_pandas_by_series(forecasts.forecast_additive(spark, odd), "month")
    np.testing.assert_allclose(yhat[:, 81:].ravel(), forecast["yhat"])
    assert (
        ((yhat[:, :81] - monthly_totals) ** 2).mean(axis=1)
        <= monthly_totals.var(axis=1) + 1e-12
    ).all()

    month_starts = np.concatenate([SHEET_MONTHS, FUTURE_MONTHS]).astype("datetime64[D]")
    assert not holiday[
        :,
        ~np.isin(
            month_starts,
            np.array(sum(read_holidays(odd).values(), []), month_starts.dtype),
        ),
    ].any()
    assert (
        np.ptp(
            np.diff(trend[:, 66:]) / np.diff(month_starts[66:]).astype(int), axis=1
        ).max()
        < 1e-9
    )


def test_additive_forecast_ignores_holidays_when_country_is_none(spark, small):
    result = to_pandas_by_series(
        forecasts.forecast_additive(spark, small, country=None), "month"
    )
    expected = Additive().forecast(
        SHEET_MONTHS, load_sheet_totals_by_month(small).to_numpy(), FUTURE_MONTHS
    )
    np.testing.assert_allclose(result["yhat"], expected.ravel())


def test_order_search_is_consistent_and_near_grid_search_optimum(spark, odd):
    result = to_pandas_by_series(forecasts.sarima_order_search(spark, odd))
    aic_deltas = []
    for i, (history, row) in enumerate(
        zip(
            load_sheet_totals_by_month(odd).to_numpy(), result.itertuples(), strict=True
        )
    ):
        differenced, coefficients = slow_models.difference_series(history), np.array(
            [row.ar, row.ma, row.sar, row.sma]
        )
        assert row.baseline_sse == pytest.approx(differenced @ differenced)
        assert row.sse == pytest.approx(
            (
                slow_models.arima_residuals(differenced, *np.nan_to_num(coefficients))
                ** 2
            ).sum()
        )
        if not differenced.any():
            assert np.isnan([*coefficients, row.aic]).all()
            continue
        assert row.aic == pytest.approx(
            68 * np.log(row.sse / 68) + 2 * np.isfinite(coefficients).sum()
        )
        assert not (np.abs(coefficients) > 0.98).any()
        if i % 4 == 0:
            term_masks = itertools.product((0, 1), repeat=4)
            aic_deltas.append(
                row.aic
                - min(
                    68
                    * np.log(
                        slow_models.fit_arima_by_grid_search(differenced, mask)[1] / 68
                    )
                    + 2 * sum(mask)
                    for mask in term_masks
                )
            )
    assert np.quantile(aic_deltas, 0.95) < 0.1


def test_order_search_selects_no_terms_for_deterministic_fractional_series(spark):
    history = [0.1 * t + 0.7 * (t % 12) for t in range(81)]
    assert_same_rows(
        choose_arima_terms(make_series_matrix(spark, [history])),
        [("p000", "c", *[None] * 4, 0.0, None, 0.0)],
    )


def test_likelihood_fits_report_status_and_log_counts(spark, caplog):
    noisy_series = np.random.default_rng(0).poisson(20, 81)
    matrix = make_series_matrix(
        spark, [np.arange(81) / 10, noisy_series, noisy_series * 1e300]
    )
    result = to_pandas_by_series(
        fit_arima_by_likelihood(matrix, LikelihoodSarima(max_steps=1), horizon=2)
    )
    assert result["status"].tolist() == ["exact", "stopped", "failed"]
    assert result.loc[:, "ar":"log_likelihood"].notna().sum(axis=1).tolist() == [
        0,
        6,
        0,
    ]
    np.testing.assert_allclose(
        result["yhat"].iloc[[0, 2]].tolist(), [[8.1, 8.2], [0, 0]]
    )
    assert "1 ARIMA fits failed and 1 stopped" in caplog.text


class TestPooledForecast:
    def test_outperforms_seasonal_naive_baseline(self, spark, medium):
        result = to_pandas_by_series(forecasts.pooled_forecast(spark, medium), "month")
        monthly_totals = load_sheet_totals_by_month(medium).to_numpy()
        forecast, actual, baseline = (
            result[column].to_numpy().reshape(-1, 12) for column in result.columns[1:]
        )
        assert (
            np.array_equal(actual[:, :9], monthly_totals[:, 72:])
            and np.isnan(actual[:, 9:]).all()
        )
        assert (
            np.array_equal(baseline, np.maximum(monthly_totals[:, 60:72], 0))
            and (forecast >= 0).all()
        )
        assert np.nansum(np.abs(forecast - actual)) < 0.95 * np.nansum(
            np.abs(baseline - actual)
        )

    def test_ignores_months_on_or_after_cutoff(self, spark, odd):
        monthly_totals = load_sheet_totals_by_month(odd).to_numpy()
        perturbed_totals = np.hstack(
            [monthly_totals[:, :72], monthly_totals[::-1, 72:] * 9]
        )
        original_df, perturbed_df = (
            forecast_pooled(make_series_matrix(spark, series), TRAINING_CUTOFF)
            for series in (monthly_totals, perturbed_totals)
        )
        assert_same_rows(original_df.drop("actual"), perturbed_df.drop("actual"))

    @pytest.mark.parametrize(
        ("history", "expected"),
        [([7] * 81, 7), ([0] * 81, 0), ([5] * 60 + [0] * 21, 0)],
    )
    def test_flat_history_gives_constant_forecast(self, spark, history, expected):
        result = to_pandas_by_series(
            forecast_pooled(make_series_matrix(spark, [history] * 2), TRAINING_CUTOFF)
        )
        assert result["forecast"].tolist() == pytest.approx([expected] * 24, abs=0.01)


class TestDemandDistribution:
    def test_is_calibrated_on_holdout_year(self, spark, medium):
        train_matrix = load_matrix(spark, medium).split(date(2024, 10, 1))
        result = to_pandas_by_series(
            estimate_demand_distribution(train_matrix, load_ensemble(spark, medium)),
            "month",
        )
        actual = np.maximum(load_sheet_totals_by_month(medium).to_numpy()[:, -12:], 0)
        has_history = (load_sheet_totals_by_month(medium).to_numpy()[:, :-12] > 0).any(
            axis=1
        )
        assert np.array_equal(result["has_history"], has_history.repeat(12))
        result = result[result["has_history"]]
        actual = actual[has_history]
        for prefix, demand in (
            ("", actual.ravel()),
            ("cumulative_", actual.cumsum(axis=1).ravel()),
        ):
            for percentile in (10, 50, 90, 95):
                bound = result[f"{prefix}p{percentile}"].to_numpy()
                assert (
                    (demand < bound - 1e-6).mean() - 0.05
                    < percentile / 100
                    < (demand <= bound + 1e-6).mean() + 0.05
                )

    def test_percentiles_are_monotonic_and_determine_safety_stock(self, spark, odd):
        result = to_pandas_by_series(
            forecasts.ensemble_demand_distribution(spark, odd), "month"
        )
        ensemble_df = compute_ensemble_forecast(
            fit_models(load_matrix(spark, odd).histories(), load_ensemble(spark, odd))
        )
        np.testing.assert_allclose(
            result["forecast"],
            to_pandas_by_series(ensemble_df, "month")["forecast"],
            atol=1e-8,
        )
        has_history = (load_sheet_totals_by_month(odd).to_numpy() > 0).any(axis=1)
        result = result[has_history.repeat(12)]
        monthly = result[
            [f"p{percentile:02d}" for percentile in PERCENTILES]
        ].to_numpy()
        cumulative = result[
            [f"cumulative_p{percentile:02d}" for percentile in PERCENTILES]
        ].to_numpy()
        assert (np.diff(monthly) >= 0).all() and (np.diff(cumulative) >= 0).all()
        assert (0 <= monthly).all() and (monthly <= cumulative).all()
        assert (
            np.diff(cumulative.reshape(has_history.sum(), 12, -1), axis=1) >= 0
        ).all()
        expected_safety_stock = np.maximum(
            result["cumulative_p95"] - result["cumulative_forecast"], 0
        )
        np.testing.assert_allclose(
            result["safety_stock"], expected_safety_stock, atol=1e-8
        )

    def test_estimates_are_null_for_series_without_orders(self, spark):
        result = estimate_demand_distribution(
            make_series_matrix(spark, [[0] * 60, [4] * 60]),
            {"model": constant_model(4)},
        )
        estimates_df = result.where("lead_months = 1").select(
            "has_history", "p05", "cumulative_p99", "safety_stock"
        )
        assert_same_rows(
            estimates_df.where("NOT has_history"), [(False, None, None, None)]
        )
        assert estimates_df.dropna().count() == 1

    def test_counts_failed_models(self, spark):
        result = estimate_demand_distribution(
            make_series_matrix(spark, [[4] * 60]),
            {"sound": constant_model(4), "broken": constant_model(None)},
        )
        assert_same_rows(
            result.select("forecast", "p50", "failed_models").distinct(),
            [(2.0, 4.0, 1)],
        )

    def test_constant_series_has_zero_safety_stock(self, spark, small):
        result = to_pandas_by_series(
            estimate_demand_distribution(
                make_series_matrix(spark, [[4] * 60]), load_ensemble(spark, small)
            ),
            "month",
        )
        assert (
            result["cumulative_p99"].tolist() == list(range(4, 49, 4))
            and not result["safety_stock"].any()
        )
