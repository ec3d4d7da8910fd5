"""Queries that score models and published forecasts against actual demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.functions.months import month_range
from demandloom.models import Additive, Forest
from demandloom.operators.accuracy import (
    accuracy_by_lead,
    compute_empirical_intervals,
    implausible_series,
    compute_tracking_signals,
    value_added,
)
from demandloom.operators.backtesting import (
    compare_hyperparameters,
    backtest_cutoffs,
    score_baselines,
    score_holdout,
)
from demandloom.queries.inputs import (
    ARCHIVE_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    load_ensemble,
    load_holidays,
    load_matrix,
)
from demandloom.settings import TRAINING_CUTOFF, ForecastSettings
from demandloom.sources.tables import read_table

FOREST_DEPTHS = (2, 4, 8)
CHANGEPOINT_SCALES = (0.005, 0.05, 0.5)


def holdout_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare the ensemble with its members and a seasonal naive baseline on each series' holdout months."""
    return score_holdout(
        load_matrix(spark, data_dir), load_ensemble(spark, data_dir), cutoff
    )


def tune_model_settings(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare forest depths and changepoint scales on the holdout months of all series."""
    holidays = load_holidays(spark, data_dir)
    candidates = {
        "forest": {depth: Forest(max_depth=depth) for depth in FOREST_DEPTHS},
        "additive": {scale: Additive(holidays, scale) for scale in CHANGEPOINT_SCALES},
    }
    return compare_hyperparameters(load_matrix(spark, data_dir), candidates, cutoff)


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 1, 1),
    last: date = date(2025, 7, 1),
) -> DataFrame:
    """Backtest the main job, including series selection, at six-month cutoffs from ``first`` to ``last``."""
    matrix = load_matrix(spark, data_dir).materialized()
    models = load_ensemble(spark, data_dir)
    return backtest_cutoffs(
        matrix, models, month_range(first, last, step=6), ForecastSettings()
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score baseline forecasts from every past origin, as a benchmark for the fitted models."""
    return score_baselines(load_matrix(spark, data_dir))


BASELINE_BACKTEST_SQL = f"""
WITH {PANEL},
origins AS (
    SELECT {SERIES_KEYS_SQL}, month AS origin, list(qty) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month ROWS 12 PRECEDING) AS y
    FROM panel QUALIFY origin >= DATE '2020-12-01'),
leads AS (SELECT *, unnest(range(1, 13))::INT AS lead_months FROM origins),
errors AS (
    SELECT lead_months, qty, unnest(['last_value', 'mean_12', 'seasonal_naive', 'seasonal_difference']) AS model_name,
        greatest(unnest([y[13], list_avg(y[2:13]), y[lead_months + 1], y[lead_months + 1] + y[13] - y[1]]), 0)
            - qty AS miss
    FROM (SELECT *, (origin + to_months(lead_months))::DATE AS month FROM leads) JOIN panel USING ({SERIES_KEYS_SQL}, month))
SELECT model_name, lead_months, count(*) AS points, avg(abs(miss)) AS mae, avg(miss) AS bias,
    sum(abs(miss)) / nullif(sum(abs(qty)), 0) AS wape
FROM errors GROUP BY ALL"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each published run against actual demand, by lead time."""
    return accuracy_by_lead(
        read_table(spark, data_dir, "forecast_archive"), load_matrix(spark, data_dir)
    )


_SCORED = f"""{PANEL}, {ARCHIVE_CTE},
scored AS (
    SELECT *, forecast - qty AS miss
    FROM (SELECT *, target_month AS month FROM archive) LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month))"""

FORECAST_ACCURACY_SQL = f"""
WITH {_SCORED}
SELECT run_month, lead_months, count(miss) AS scored_count, count(*) - count(miss) AS unscored_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias,
    sum(abs(miss)) / nullif(sum(abs(qty)) FILTER (miss IS NOT NULL), 0) AS wape
FROM scored GROUP BY ALL"""


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published run with a seasonal naive baseline, per product."""
    return value_added(
        read_table(spark, data_dir, "forecast_archive"), load_matrix(spark, data_dir)
    )


FORECAST_VALUE_ADDED_SQL = f"""
WITH {_SCORED},
last_year AS (SELECT {SERIES_KEYS_SQL}, (month + INTERVAL 1 YEAR)::DATE AS month, greatest(qty, 0) AS naive FROM panel)
SELECT run_month, product_name, count(*) AS points, avg(abs(miss)) AS mae, avg(abs(naive - qty)) AS naive_mae,
    1 - mae / nullif(naive_mae, 0) AS value_added
FROM scored JOIN last_year USING ({SERIES_KEYS_SQL}, month) WHERE miss IS NOT NULL GROUP BY run_month, product_name"""


def forecast_tracking_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tracking signals per published run and series to flag persistent over- or under-forecasting."""
    return compute_tracking_signals(
        read_table(spark, data_dir, "forecast_archive"), load_matrix(spark, data_dir)
    )


FORECAST_TRACKING_SIGNAL_SQL = f"""
WITH {_SCORED},
signals AS (
    SELECT run_month, {SERIES_KEYS_SQL}, count(*)::INT AS scored_months, sum(miss) AS total_error, avg(abs(miss)) AS mae,
        total_error / nullif(mae, 0) AS tracking_signal
    FROM scored WHERE miss IS NOT NULL GROUP BY run_month, {SERIES_KEYS_SQL})
SELECT *, CASE WHEN round(tracking_signal, 6) > 4 THEN 'over' WHEN round(tracking_signal, 6) < -4 THEN 'under'
    ELSE 'none' END AS direction
FROM signals"""


def implausible_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published forecasts that far exceed the historical peak, drop to zero, have nulls or lack history."""
    return implausible_series(
        read_table(spark, data_dir, "forecast_archive"), load_matrix(spark, data_dir)
    )


IMPLAUSIBLE_FORECASTS_SQL = f"""
WITH {PANEL},
runs AS (
    SELECT run_month, {SERIES_KEYS_SQL}, max(forecast) AS peak_forecast, count(forecast) < count(*) AS has_gap
    FROM forecast_archive GROUP BY ALL),
peaks AS (
    SELECT runs.*, max(qty) FILTER (month < run_month) AS peak_history,
        max(qty) FILTER (month = run_month - INTERVAL 1 MONTH) AS last_qty
    FROM runs LEFT JOIN panel USING ({SERIES_KEYS_SQL}) GROUP BY ALL)
SELECT run_month, {SERIES_KEYS_SQL},
    CASE WHEN peak_history IS NULL THEN 'no_history' WHEN has_gap THEN 'missing'
        WHEN peak_history > 0 AND peak_forecast > 3 * peak_history THEN 'exploded'
        WHEN peak_forecast = 0 AND last_qty > 0 THEN 'collapsed' END AS reason,
    peak_forecast, peak_history
FROM peaks WHERE reason IS NOT NULL"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 80% prediction intervals for the latest published forecast from the errors of earlier runs."""
    return compute_empirical_intervals(
        read_table(spark, data_dir, "forecast_archive"), load_matrix(spark, data_dir)
    )


FORECAST_INTERVALS_SQL = f"""
WITH {_SCORED},
quantiles AS (
    SELECT lead_months, count(*) AS errors, quantile_cont(-miss / (forecast + 1), [0.1, 0.9]) AS q
    FROM scored WHERE miss IS NOT NULL AND month < (SELECT max(run_month) FROM archive) GROUP BY ALL)
SELECT {SERIES_KEYS_SQL}, target_month AS month, lead_months, forecast, coalesce(errors, 0) AS error_count,
    if(errors > 0, greatest(forecast + q[1] * (forecast + 1), 0), NULL) AS lower_qty,
    if(errors > 0, greatest(forecast + q[2] * (forecast + 1), 0), NULL) AS upper_qty
FROM latest LEFT JOIN quantiles USING (lead_months) WHERE forecast IS NOT NULL"""
