"""Queries that fit models and generate forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.columns import SERIES_KEYS
from demandloom.functions.quantities import denoise, floor_at_zero
from demandloom.models import (
    Additive,
    Forest,
    LikelihoodSarima,
    LinearTrend,
    Model,
    PerSeries,
    Sarima,
    SeasonalDifference,
    SeasonalNaive,
)
from demandloom.operators.forecasting import fit_models, explode_member_predictions
from demandloom.operators.intermittent import forecast_occasional_orders
from demandloom.operators.model_insight import (
    choose_arima_terms,
    decompose_additive,
    fit_arima_by_likelihood,
)
from demandloom.operators.panel import sum_by_month, to_gap_filled_histories
from demandloom.operators.pooling import forecast_pooled, forecast_short_series
from demandloom.operators.uncertainty import estimate_demand_distribution
from demandloom.plans.forecast_run import (
    fit_and_report,
    forecast_from_files,
    forecast_from_lines,
    forecast_from_sheet,
)
from demandloom.plans.full_run import FullRun, estimate_chunk_count
from demandloom.queries.inputs import (
    LINES_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    load_ensemble,
    load_holidays,
    load_lines,
    load_matrix,
)
from demandloom.queries.panels import UNBROKEN
from demandloom.runtime import new_work_folder
from demandloom.settings import (
    HOLIDAY_COUNTRY,
    MIN_HISTORY,
    TRAINING_CUTOFF,
    ForecastSettings,
)
from demandloom.sources.tables import read_table

_RESULT = ["forecast", "cluster_group", "failed_models"]

SIMPLE_MODELS = {
    "seasonal_naive": PerSeries(SeasonalNaive),
    "linear_trend": PerSeries(LinearTrend),
    "seasonal_difference": PerSeries(SeasonalDifference),
}


def demand_forecast(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Run the main job: load wide CSV histories, then cluster, forecast and save the top series."""
    files, holidays = (
        read_table(spark, data_dir, name) for name in ("history_files", "holiday_dates")
    )
    forecast = forecast_from_files(
        spark, files, new_work_folder(spark, "demand_forecast"), settings, holidays
    )
    return forecast.select("month", *SERIES_KEYS, *_RESULT)


def demand_forecast_with_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Run the main job on the order sheet as of a cutoff, excluding short series and joining actuals."""
    sheet, holidays = (
        read_table(spark, data_dir, name) for name in ("order_sheet", "holiday_dates")
    )
    settings = ForecastSettings(cutoff=cutoff, min_history=min_history)
    forecast = forecast_from_sheet(
        sheet, new_work_folder(spark, "demand_forecast_with_cutoff"), settings, holidays
    )
    return forecast.select("month", *SERIES_KEYS, "active_months", *_RESULT, "actual")


def demand_forecast_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job directly on order lines."""
    output_dir = new_work_folder(spark, "demand_forecast_from_lines")
    holidays = read_table(spark, data_dir, "holiday_dates")
    forecast = forecast_from_lines(
        load_lines(spark, data_dir), output_dir, holidays=holidays
    )
    return forecast.select("month", *SERIES_KEYS, "history_qty", *_RESULT)


def demand_forecast_all_series(
    spark: SparkSession, data_dir: str, chunks: int | None = None
) -> DataFrame:
    """Cluster and forecast all series in two runs, with the second resuming from the first run's checkpoint."""
    matrix = load_matrix(spark, data_dir)
    models = load_ensemble(spark, data_dir)
    output_dir = new_work_folder(spark, "demand_forecast_all_series")
    chunks = chunks or estimate_chunk_count(
        spark, read_table(spark, data_dir, "order_sheet").count()
    )
    FullRun(matrix, models, output_dir, chunks=chunks).fit(max_chunks=chunks // 2)
    return FullRun(matrix, models, output_dir, chunks=chunks).finish()


def forecast_additive(
    spark: SparkSession, data_dir: str, country: str | None = HOLIDAY_COUNTRY
) -> DataFrame:
    """Forecast the next year with a per-series additive model of trend, yearly seasonality and holidays."""
    return _predict(
        spark, data_dir, Additive(load_holidays(spark, data_dir, country))
    ).drop("failure")


def forecast_sarima(
    spark: SparkSession, data_dir: str, model: Sarima = Sarima()
) -> DataFrame:
    """Forecast the next year with a per-series seasonal ARIMA model, including error messages for failed fits."""
    return _predict(spark, data_dir, model)


def forecast_forest(
    spark: SparkSession, data_dir: str, model: Forest = Forest()
) -> DataFrame:
    """Forecast the next year with a per-series random forest trained on calendar features."""
    return _predict(spark, data_dir, model).drop("failure")


def _predict(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    fitted = fit_models(
        load_matrix(spark, data_dir).histories(), {type(model).__name__: model}
    )
    return explode_member_predictions(fitted).select(
        *SERIES_KEYS, "month", "yhat", "failure"
    )


def forecast_custom_models(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model] | None = None
) -> DataFrame:
    """Fit the given models to every series in the order feed, flooring predictions at 0 and isolating failures."""
    histories = to_gap_filled_histories(sum_by_month(load_lines(spark, data_dir)))
    fitted = fit_and_report(
        histories,
        models or SIMPLE_MODELS,
        new_work_folder(spark, "forecast_custom_models"),
    )
    yhat = denoise(floor_at_zero(col("yhat")))
    failed = col("failure").isNotNull()
    return explode_member_predictions(fitted).select(
        *SERIES_KEYS, "model_name", "month", yhat.alias("yhat"), failed.alias("failed")
    )


FORECAST_CUSTOM_MODELS_SQL = f"""
WITH {LINES_CTE}, {UNBROKEN},
numbered AS (SELECT *, row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month) AS t FROM unbroken),
series AS (
    SELECT {SERIES_KEYS_SQL}, list(qty ORDER BY month) AS y, count(*) AS n, max(month) AS last_month,
        regr_slope(qty, t) AS slope, regr_intercept(qty, t) AS intercept, unnest(range(1, 13))::INT AS lead
    FROM numbered GROUP BY {SERIES_KEYS_SQL}),
predictions AS (
    SELECT *, 'seasonal_naive' AS model_name, n < 12 AS failed, y[n + lead - 12] AS raw FROM series
    UNION ALL SELECT *, 'linear_trend', n < 2, intercept + slope * (n + lead) FROM series
    UNION ALL SELECT *, 'seasonal_difference', n < 14, y[n + lead - 12] + y[n] - y[n - 12] FROM series)
SELECT {SERIES_KEYS_SQL}, model_name, (last_month + to_months(lead))::DATE AS month,
    if(failed, 0, greatest(raw, 0)) AS yhat, failed
FROM predictions"""


def additive_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each additive fit into trend, yearly seasonality and holiday effects over history and horizon."""
    return decompose_additive(
        load_matrix(spark, data_dir), Additive(load_holidays(spark, data_dir))
    )


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seasonal ARIMA terms for each series by information criterion."""
    return choose_arima_terms(load_matrix(spark, data_dir))


def sarima_unconstrained_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal ARIMA to each series by unconstrained maximum likelihood and report the fit status."""
    return fit_arima_by_likelihood(load_matrix(spark, data_dir), LikelihoodSarima())


def pooled_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast the year after the cutoff with one model trained on all series, adding actuals and prior-year demand."""
    return forecast_pooled(load_matrix(spark, data_dir).materialized(), cutoff)


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast series with insufficient history using their product's seasonal pattern."""
    return forecast_short_series(load_matrix(spark, data_dir).materialized())


COLD_START_FORECAST_SQL = f"""
WITH {PANEL},
series AS (
    SELECT {SERIES_KEYS_SQL}, count(nullif(qty, 0)) AS active, max(month) AS last_month,
        sum(qty) / (datediff('month', min(month) FILTER (qty <> 0), max(month)) + 1) AS base_qty
    FROM panel GROUP BY ALL),
means AS (
    SELECT product_name, month(month) AS number, avg(qty) AS mean
    FROM panel JOIN series USING ({SERIES_KEYS_SQL}) WHERE active >= 12 GROUP BY ALL),
seasons AS (SELECT *, avg(mean) OVER (PARTITION BY product_name) AS average FROM means),
short AS (
    SELECT *, (last_month + to_months(unnest(range(1, 13))::INT))::DATE AS month
    FROM series WHERE active BETWEEN 1 AND 11)
SELECT short.product_name, customer_name, month, base_qty, if(average > 0, mean / average, 1) AS season_index,
    greatest(base_qty * season_index, 0) AS forecast
FROM short LEFT JOIN seasons ON short.product_name = seasons.product_name AND month(month) = number"""


def forecast_intermittent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast intermittent demand as the smoothed order probability times the smoothed order size."""
    return forecast_occasional_orders(load_matrix(spark, data_dir))


FORECAST_INTERMITTENT_SQL = f"""
WITH {PANEL},
started AS (SELECT * FROM panel QUALIFY bool_or(qty > 0) OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY month)),
smoothed AS (
    SELECT {SERIES_KEYS_SQL}, (max(month) + to_months(unnest(range(1, 13))::INT))::DATE AS month,
        list_reduce(list((qty > 0)::DOUBLE ORDER BY month), lambda old, new: 0.9 * old + 0.1 * new) AS order_chance,
        list_reduce(list(qty ORDER BY month) FILTER (qty > 0), lambda old, new: 0.9 * old + 0.1 * new) AS order_size
    FROM started GROUP BY {SERIES_KEYS_SQL} HAVING count(*) / count(*) FILTER (qty > 0) >= 1.32)
SELECT *, order_chance * order_size AS forecast FROM smoothed"""


def ensemble_demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative demand percentiles and safety stock for each series from the ensemble."""
    return estimate_demand_distribution(
        load_matrix(spark, data_dir), load_ensemble(spark, data_dir)
    )
