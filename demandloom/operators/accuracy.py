"""Accuracy metrics for published forecasts against actual orders. Error is defined as forecast minus actual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from demandloom.columns import SERIES_KEYS, PRODUCT
from demandloom.functions.evaluation import evaluate_once
from demandloom.functions.months import month_array_literal, months_between_inclusive
from demandloom.functions.quantities import denoise, floor_at_zero
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.ordering import exact_quantile, value_counts
from demandloom.operators.published import (
    FORECAST_KEYS,
    get_latest_run,
    latest_run_month,
    without_copies,
)


def with_actuals(
    predictions: DataFrame, matrix: SeriesMatrix, how: str = "left"
) -> DataFrame:
    """Add the actual ``qty`` for each row's series and ``target_month``, or null if the matrix has none."""
    joined = predictions.join(matrix.for_join(), SERIES_KEYS, how)
    return joined.withColumn("qty", matrix.qty_in(col("target_month"))).drop(
        "quantities"
    )


def accuracy_by_lead(archive: DataFrame, matrix: SeriesMatrix) -> DataFrame:
    """Compute error metrics per run and lead time."""
    error = col("error")
    return (
        with_actuals(_forecasts_with_lead_months(archive), matrix)
        .withColumn("error", col("forecast") - col("qty"))
        .groupBy("run_month", "lead_months")
        .agg(
            count(error).alias("scored_count"),
            count_if(error.isNull()).alias("unscored_count"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(error).alias("bias"),
            try_divide(
                F.sum(F.abs(error)), F.sum(when(error.isNotNull(), F.abs("qty")))
            ).alias("wape"),
        )
    )


def value_added(archive: DataFrame, matrix: SeriesMatrix) -> DataFrame:
    """Compute forecast value added per run and product: the relative MAE reduction over a seasonal naive baseline.

    Only months with a forecast, an actual and a quantity one year earlier are scored.
    """
    naive_forecast = floor_at_zero(matrix.qty_in(add_months("target_month", -12)))
    actual = matrix.qty_in(col("target_month"))
    return (
        _forecasts_with_lead_months(archive)
        .join(matrix.for_join(), SERIES_KEYS)
        .withColumns(
            {
                "miss": F.abs(col("forecast") - actual),
                "naive_miss": F.abs(naive_forecast - actual),
            }
        )
        .filter(col("miss").isNotNull() & col("naive_miss").isNotNull())
        .groupBy("run_month", PRODUCT)
        .agg(
            count("*").alias("points"),
            avg("miss").alias("mae"),
            avg("naive_miss").alias("naive_mae"),
        )
        .withColumn("value_added", 1 - try_divide("mae", "naive_mae"))
    )


def compute_tracking_signals(
    archive: DataFrame, matrix: SeriesMatrix, limit: float = 4.0
) -> DataFrame:
    """Compute the tracking signal (total error / MAE) per run and series, flagging magnitudes above ``limit``."""
    signal = F.round("tracking_signal", 6)
    return (
        with_actuals(_forecasts_with_lead_months(archive), matrix, "inner")
        .withColumn("error", col("forecast") - col("qty"))
        .filter(col("error").isNotNull())
        .groupBy("run_month", *SERIES_KEYS)
        .agg(
            count("*").cast("int").alias("scored_months"),
            F.sum("error").alias("total_error"),
            avg(F.abs("error")).alias("mae"),
        )
        .withColumn("tracking_signal", try_divide("total_error", "mae"))
        .withColumn(
            "direction",
            when(signal > limit, "over")
            .when(signal < -limit, "under")
            .otherwise("none"),
        )
    )


def implausible_series(
    archive: DataFrame, matrix: SeriesMatrix, growth_limit: float = 3.0
) -> DataFrame:
    """Return the series with an implausible forecast in each run, along with the reason.

    A series is flagged if it has no history, has a null forecast, peaks above ``growth_limit`` times its
    historical peak, or is forecast at 0 throughout despite demand in the month before the run.
    """
    run_month = col("run_month")
    peak_forecast = col("peak_forecast")
    peak_history = col("peak_history")
    peaks = archive.groupBy(run_month, *SERIES_KEYS).agg(
        F.max("forecast").alias("peak_forecast"),
        bool_or(col("forecast").isNull()).alias("has_gap"),
    )
    history_length = size(
        F.filter(month_array_literal(matrix.months), lambda month: month < run_month)
    )
    reason = (
        when(peak_history.isNull(), "no_history")
        .when(col("has_gap"), "missing")
        .when(
            (peak_history > 0) & (peak_forecast > growth_limit * peak_history),
            "exploded",
        )
        .when(
            (peak_forecast == 0) & (matrix.qty_in(add_months(run_month, -1)) > 0),
            "collapsed",
        )
    )
    return (
        peaks.join(matrix.for_join(), SERIES_KEYS, "left")
        .withColumn(
            "peak_history",
            evaluate_once(array_max(F.slice("quantities", 1, history_length))),
        )
        .select(
            run_month, *SERIES_KEYS, reason.alias("reason"), peak_forecast, peak_history
        )
        .filter(col("reason").isNotNull())
    )


def compute_empirical_intervals(
    archive: DataFrame, matrix: SeriesMatrix, lower: float = 0.1, upper: float = 0.9
) -> DataFrame:
    """Compute prediction intervals for the latest run from exact quantiles of the errors known at that time.

    Errors here are (actual - forecast) / (forecast + 1), pooled over all series for each lead time.
    """
    forecast = col("forecast")
    past_forecasts = _forecasts_with_lead_months(
        archive.filter(col("target_month") < latest_run_month(archive))
    )
    relative_error = try_divide(col("qty") - forecast, forecast + 1)
    errors = with_actuals(past_forecasts, matrix, "inner").withColumn(
        "miss", relative_error
    )
    quantiles = (
        value_counts(errors.filter(col("miss").isNotNull()), ["lead_months"], "miss")
        .groupBy("lead_months")
        .agg(
            F.sum("count").alias("error_count"),
            exact_quantile("miss", lower).alias("lower"),
            exact_quantile("miss", upper).alias("upper"),
        )
    )
    bounds = {
        side: denoise(floor_at_zero(forecast + col(side) * (forecast + 1)))
        for side in ("lower", "upper")
    }
    latest_forecasts = _forecasts_with_lead_months(
        get_latest_run(archive).filter(forecast.isNotNull())
    )
    # Safe to broadcast: there is only one row of quantiles per lead month.
    return latest_forecasts.join(broadcast(quantiles), "lead_months", "left").select(
        *SERIES_KEYS,
        col("target_month").alias("month"),
        "lead_months",
        forecast,
        zeroifnull("error_count").alias("error_count"),
        *(bound.alias(f"{side}_qty") for side, bound in bounds.items()),
    )


def _forecasts_with_lead_months(archive: DataFrame) -> DataFrame:
    deduplicated = without_copies(
        archive.select("run_month", *FORECAST_KEYS, "forecast")
    )
    return deduplicated.withColumn(
        "lead_months", months_between_inclusive("run_month", "target_month")
    )
