"""Backtesting: forecast from historical cutoffs and score the results on the holdout months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.members import finite_or_zero
from demandloom.functions.months import month_array_literal
from demandloom.functions.quantities import array_sum, floor_at_zero
from demandloom.models import Model
from demandloom.operators.forecasting import (
    compute_ensemble_forecast,
    fit_models,
    explode_member_predictions,
)
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.selection import filter_top_series
from demandloom.settings import HORIZON, ForecastSettings


def score_holdout(
    matrix: SeriesMatrix, models: Mapping[str, Model], cutoff: date
) -> DataFrame:
    """Compute per-series errors from ``cutoff`` onward for each model, their ``ensemble`` and ``seasonal_naive``."""
    training, horizon = _split_holdout(matrix, cutoff)
    fitted = fit_models(
        training.histories().withColumn("last_year", F.slice("quantities", -12, 12)),
        models,
        horizon,
    )
    lead_index = col("lead_months") - 1
    error = col("predicted") - col("actual")
    predictions = {
        name: finite_or_zero(col("member_values")[i]) for i, name in enumerate(models)
    }
    predictions["ensemble"] = sum(predictions.values()) / len(models)
    predictions["seasonal_naive"] = _sanitize_prediction(
        get("last_year", lead_index % 12)
    )
    by_model = map_from_arrays(lit(list(predictions)), array(*predictions.values()))
    return (
        compute_ensemble_forecast(fitted)
        .select(
            *SERIES_KEYS,
            col("held_out")[lead_index].alias("actual"),
            explode(by_model).alias("model_name", "predicted"),
        )
        .groupBy(*SERIES_KEYS, "model_name")
        .agg(
            F.sum("actual").alias("actual_total"),
            F.sum("predicted").alias("forecast_total"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compare_hyperparameters(
    matrix: SeriesMatrix, candidates: Mapping[str, Mapping[float, Model]], cutoff: date
) -> DataFrame:
    """Compute the holdout ``wape`` over all series for each model and setting, flagging each model's best setting.

    All candidates are fitted in a single pass over the series.
    """
    training, horizon = _split_holdout(matrix, cutoff)
    trials = [
        (f"{name}={setting}", name, setting)
        for name in candidates
        for setting in candidates[name]
    ]
    fitted = fit_models(
        training.histories(),
        {key: candidates[name][setting] for key, name, setting in trials},
        horizon,
    )
    actual = element_at("held_out", col("lead_months"))
    scores = (
        explode_member_predictions(fitted)
        .groupBy(col("model_name").alias("candidate"))
        .agg(
            count("*").alias("points"),
            F.sum(F.abs(actual)).alias("actual_magnitude"),
            try_divide(
                F.sum(F.abs(_sanitize_prediction(col("yhat")) - actual)),
                F.sum(F.abs(actual)),
            ).alias("wape"),
        )
    )
    candidate_rows = [
        {"candidate": key, "model_name": name, "setting": str(setting)}
        for key, name, setting in trials
    ]
    rank_window = Window.partitionBy("model_name").orderBy(
        asc_nulls_last("wape"), col("setting").cast("double")
    )
    return (
        scores.join(
            scores.sparkSession.createDataFrame(pa.Table.from_pylist(candidate_rows)),
            "candidate",
            "right",
        )
        .fillna(0, ["points", "actual_magnitude"])
        .select("model_name", "setting", "points", "actual_magnitude", "wape")
        .withColumn("is_best", row_number().over(rank_window) == 1)
    )


def backtest_cutoffs(
    matrix: SeriesMatrix,
    models: Mapping[str, Model],
    cutoffs: Sequence[date],
    settings: ForecastSettings,
) -> DataFrame:
    """Run top-series selection and the ensemble as of each cutoff, returning forecasts alongside the ``actual``.

    All cutoffs are ranked in one pass and fitted in another. The matrix should be materialized.
    """
    history_lengths = lit(
        [sum(month < cutoff for month in matrix.months) for cutoff in cutoffs]
    ).alias("known")
    exploded_cutoffs = inline(
        arrays_zip(month_array_literal(cutoffs).alias("cutoff"), history_lengths)
    )
    series_by_cutoff = matrix.rows.select("*", exploded_cutoffs).filter(
        col("known") > 0
    )
    training_columns = {
        "all_quantities": col("quantities"),
        "months": F.slice(month_array_literal(matrix.months), 1, "known"),
        "quantities": F.slice("quantities", 1, "known"),
    }
    volume = array_sum(training_columns["quantities"])
    top_series = filter_top_series(
        series_by_cutoff,
        volume,
        settings.top_products,
        settings.top_customers,
        within=["cutoff"],
    )
    return (
        compute_ensemble_forecast(
            fit_models(
                top_series.withColumns(training_columns), models, settings.horizon
            )
        )
        .withColumnRenamed("all_quantities", "quantities")
        .select(
            "cutoff",
            *SERIES_KEYS,
            "month",
            "lead_months",
            "forecast",
            matrix.qty_in(col("month")).alias("actual"),
        )
        .withColumn("abs_error", F.abs(col("forecast") - col("actual")))
    )


def score_baselines(
    matrix: SeriesMatrix, min_history: int = 24, horizon: int = HORIZON
) -> DataFrame:
    """Score four baseline forecasts by lead time, over all rolling origins with at least ``min_history`` months of history."""
    if min_history < 13 or horizon > 12:
        raise ValueError(
            "The seasonal baselines need 13 months of history and reach 12 months ahead"
        )
    matrix = matrix.unbroken().spread()
    origin = col("position")
    lead = col("lead_months")

    def qty_at(offset: Column | int) -> Column:
        return col("quantities")[origin + offset]

    baselines = {
        "last_value": col("qty"),
        "mean_12": col("mean_12"),
        "seasonal_naive": qty_at(lead - 12),
        "seasonal_difference": qty_at(lead - 12) + col("qty") - qty_at(-12),
    }
    errors = {
        name: greatest(value, lit(0.0)) - qty_at(lead)
        for name, value in baselines.items()
    }
    scores = (
        struct(
            lit(name).alias("model_name"),
            count("*").alias("points"),
            (F.sum(F.abs(error)) / count("*")).alias("mae"),
            (F.sum(error) / count("*")).alias("bias"),
            try_divide(F.sum(F.abs(error)), F.sum(F.abs(qty_at(lead)))).alias("wape"),
        )
        for name, error in errors.items()
    )
    return (
        matrix.by_month()
        .filter(origin >= min_history - 1)
        .withColumn("mean_12", sum(qty_at(-lag) for lag in range(12)) / 12)
        .withColumn("lead_months", explode(sequence(lit(1), lit(horizon))))
        .filter(origin + lead < len(matrix.months))
        .groupBy(lead)
        .agg(array(*scores).alias("scores"))
        .select(lead, inline("scores"))
        .select("model_name", lead, "points", "mae", "bias", "wape")
    )


def _split_holdout(matrix: SeriesMatrix, cutoff: date) -> tuple[SeriesMatrix, int]:
    matrix = matrix.unbroken()
    training = matrix.split(cutoff)
    if not 0 < len(training.months) < len(matrix.months):
        raise ValueError(
            f"The cutoff {cutoff} must leave months both to train on and to score"
        )
    return training, len(matrix.months) - len(training.months)


def _sanitize_prediction(yhat: Column) -> Column:
    return floor_at_zero(finite_or_zero(yhat))
