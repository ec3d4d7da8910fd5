"""Forecasts for intermittent demand, which trend and seasonal models fit poorly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    explode,
    get,
    greatest,
    lit,
    size,
    transform,
    try_divide,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.evaluation import evaluate_once
from demandloom.functions.months import month_array_literal
from demandloom.operators.diagnostics import REGULAR_INTERVAL
from demandloom.operators.matrix import SeriesMatrix
from demandloom.settings import HORIZON


def forecast_occasional_orders(
    matrix: SeriesMatrix, smoothing: float = 0.1, horizon: int = HORIZON
) -> DataFrame:
    """Forecast intermittent demand with the TSB method (Teunter, Syntetos and Babai, 2011).

    The forecast is the smoothed monthly order probability (``order_chance``) times the smoothed ``order_size``.
    Only series with an average demand interval of at least 1.32 months since their first order are included.
    The probability is updated every month, so the forecast decays once a customer stops buying.
    """

    def smooth_exponentially(values: Column) -> Column:
        return aggregate(
            values,
            get(values, 0),
            lambda level, value: level + smoothing * (value - level),
        )

    order_indicators = transform("quantities", lambda qty: (qty > 0).cast("double"))
    first_order_position = greatest(array_position("orders", 1.0), lit(1)).cast("int")
    return (
        matrix.rows.withColumn("orders", order_indicators)
        .withColumn("sizes", evaluate_once(F.filter("quantities", lambda qty: qty > 0)))
        .withColumn(
            "orders",
            evaluate_once(F.slice("orders", first_order_position, len(matrix.months))),
        )
        .filter(try_divide(size("orders"), size("sizes")) >= REGULAR_INTERVAL)
        .select(
            *SERIES_KEYS,
            smooth_exponentially(col("orders")).alias("order_chance"),
            smooth_exponentially(col("sizes")).alias("order_size"),
        )
        .select(
            *SERIES_KEYS,
            explode(month_array_literal(matrix.next_months(horizon))).alias("month"),
            "order_chance",
            "order_size",
        )
        .withColumn("forecast", col("order_chance") * col("order_size"))
    )
