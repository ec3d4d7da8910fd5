"""Fitting a set of models to every series, and averaging their predictions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    element_at,
    inline,
    lit,
    size,
    struct,
    transform,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.members import member_contribution
from demandloom.functions.quantities import array_mean
from demandloom.models import Additive, Forest, Model, Outcome, Sarima
from demandloom.models.base import format_failure_message
from demandloom.operators.blocks import append_columns
from demandloom.operators.features import explode_horizon
from demandloom.runtime import spread
from demandloom.settings import HORIZON, ForecastSettings

_OUTCOME_TYPES = {"yhat": "array<double>", "failure": "string", "stopped": "boolean"}


def build_ensemble_members(
    settings: ForecastSettings, holidays: Mapping[str, Sequence[date]]
) -> dict[str, Model]:
    """The three models of the ensemble, by name."""
    return {
        "additive": Additive(holidays, settings.changepoint_scale),
        "sarima": Sarima(
            settings.sarima_order, settings.sarima_seasonal_order, settings.sarima_limit
        ),
        "forest": Forest(settings.trees, settings.max_depth, settings.seed),
    }


def fit_models(
    histories: DataFrame, models: Mapping[str, Model], horizon: int = HORIZON
) -> DataFrame:
    """Fit every model to every series, in one pass spread over the cluster.

    ``months`` and ``quantities`` give way to ``last_month`` and ``members``, an array with each
    model's ``model_name``, its ``yhat`` for the months after ``last_month``, its ``failure`` and whether
    it ``stopped`` at its step limit. A model that raises fails for that series alone, with zeros and the message.
    """
    if not models:
        raise ValueError("At least one model is needed")
    # Series on the same months are fitted together, so they are brought side by side.
    inputs = spread(histories, *SERIES_KEYS).sortWithinPartitions(F.hash("months"))
    outputs = {
        f"_{field}_{number}": kind
        for number in range(len(models))
        for field, kind in _OUTCOME_TYPES.items()
    }
    fitted = append_columns(
        inputs.withColumn("last_month", element_at("months", -1)),
        partial(_fit_block, models=list(models.values()), horizon=horizon),
        ", ".join(f"{column} {kind}" for column, kind in outputs.items()),
        drop=["months", "quantities"],
    )
    members = (
        struct(
            lit(name).alias("model_name"),
            *(col(f"_{field}_{n}").alias(field) for field in _OUTCOME_TYPES),
        )
        for n, name in enumerate(models)
    )
    return fitted.withColumn("members", array(*members)).drop(*outputs)


def explode_member_predictions(fitted: DataFrame) -> DataFrame:
    """One row per series, model and future ``month``, with the raw ``yhat`` and any ``failure``."""
    members = fitted.select("*", inline("members")).drop("members")
    return explode_horizon(members, size("yhat")).withColumn(
        "yhat", element_at("yhat", col("lead_months"))
    )


def compute_ensemble_forecast(fitted: DataFrame) -> DataFrame:
    """One row per series and future ``month``, with the mean ``forecast`` of the ``member_values``.

    Members are floored at 0 before averaging, and a failed one stays in the divisor. Because that
    lowers the forecast unseen, ``failed_models`` counts them.
    """
    failed = size(array_compact("members.failure"))
    values = transform(
        "members",
        lambda member: member_contribution(
            element_at(member["yhat"], col("lead_months")),
            member["failure"].isNotNull(),
        ),
    )
    return (
        explode_horizon(
            fitted.withColumn("failed_models", failed), size(col("members")[0]["yhat"])
        )
        .withColumn("member_values", values)
        .withColumn("forecast", array_mean("member_values"))
        .drop("members")
    )


def get_model_failures(fitted: DataFrame) -> DataFrame:
    """One row per series and model that failed, with the message."""
    members = fitted.select(*SERIES_KEYS, inline("members"))
    return members.filter(col("failure").isNotNull()).select(
        *SERIES_KEYS, "model_name", "failure"
    )


def predict_isolating_failures(
    model: Model, months: np.ndarray, quantities: np.ndarray, horizon: int
) -> Outcome:
    """Within a task: a block's outcome by series. A block that raises is halved until the failures stand alone."""
    count = len(quantities)
    arguments = months.copy(), quantities.copy(), months[-1] + np.arange(1, horizon + 1)
    try:
        found = (
            model.outcome(*arguments)
            if hasattr(model, "outcome")
            else Outcome(model.forecast(*arguments))
        )
        yhat = np.asarray(found.yhat, dtype=float).reshape(count, horizon)
        return Outcome(
            yhat, np.full(count, found.failure, object), np.full(count, found.stopped)
        )
    except Exception as error:
        message = format_failure_message(error)
    if count == 1:
        return Outcome(
            np.zeros((1, horizon)), np.array([message], object), np.array([False])
        )
    halves = (
        predict_isolating_failures(model, months, half, horizon)
        for half in np.array_split(quantities, 2)
    )
    return Outcome(*map(np.concatenate, zip(*halves)))


def _fit_block(
    block: pa.RecordBatch, models: Sequence[Model], horizon: int
) -> Iterator[np.ndarray]:
    calendars = list(_group_by_calendar(block))
    count = block.num_rows
    for model in models:
        yhat = np.zeros((count, horizon))
        failures = np.full(count, None)
        stopped = np.zeros(count, bool)
        for rows, months, quantities in calendars:
            yhat[rows], failures[rows], stopped[rows] = predict_isolating_failures(
                model, months, quantities, horizon
            )
        yield from (yhat, failures, stopped)


def _group_by_calendar(
    block: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, months and quantities of each set of series that have the same months."""
    months = (
        block["months"].flatten().to_numpy(zero_copy_only=False).astype("datetime64[M]")
    )
    quantities = block["quantities"].flatten().to_numpy(zero_copy_only=False)
    bounds = block["months"].offsets.to_numpy()
    bounds = bounds - bounds[0]
    rows_with = defaultdict(list)
    for row in range(block.num_rows):
        rows_with[months[bounds[row] : bounds[row + 1]].tobytes()].append(row)
    for calendar, rows in rows_with.items():
        shared = np.frombuffer(calendar, months.dtype)
        yield np.array(rows), shared, quantities[
            bounds[rows, None] + np.arange(len(shared))
        ]
