"""Forecasts that borrow from other series, for histories too short or noisy to stand alone."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    transform,
)

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.functions.evaluation import evaluate_once
from demandloom.functions.months import month_array_literal
from demandloom.functions.quantities import (
    active_months,
    array_mean,
    array_sum,
    floor_at_zero,
)
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.skew import SkewedKey
from demandloom.settings import HORIZON, MIN_HISTORY

# Months at a season index below this say too little about the level to be scaled up by it.
MIN_SEASON_INDEX = 0.1

# Inputs of the pooled model: the same month last year, three recent means, and two of them times
# the product's season.
FEATURES = (
    "baseline",
    "last_quarter",
    "last_year",
    "year_before",
    "seasonal_quarter",
    "seasonal_year",
)


def compute_product_seasonality(matrix: SeriesMatrix) -> DataFrame:
    """Each product's ``season``: its mean quantity in January to December, over the average of the twelve.

    Products for which that average is not positive are left out.
    """
    positions = [
        [at for at, month in enumerate(matrix.months) if month.month == number]
        for number in range(1, 13)
    ]
    if not all(positions):
        raise ValueError("Seasonality needs a history that has every calendar month")
    means = (
        "avg({}) / {}".format(
            " + ".join(f"quantities[{at}]" for at in years), len(years)
        )
        for years in positions
    )
    return (
        matrix.rows.groupBy(PRODUCT)
        .agg(array(*map(expr, means)).alias("means"))
        .withColumn("average", evaluate_once(array_mean("means")))
        .filter(col("average") > 0)
        .select(
            PRODUCT,
            transform("means", lambda mean: mean / col("average")).alias("season"),
        )
    )


def forecast_short_series(
    matrix: SeriesMatrix, min_history: int = MIN_HISTORY, horizon: int = HORIZON
) -> DataFrame:
    """Series with some but too few active months: their mean since launch, times their product's season.

    The season comes from the product's established series. The matrix should be materialized.
    """
    active = active_months("quantities")
    seasons = compute_product_seasonality(
        matrix.with_rows(matrix.rows.filter(active >= min_history))
    )
    launch = array_position(transform("quantities", lambda qty: qty != 0), True)
    base = array_sum("quantities") / (len(matrix.months) - launch + 1)
    short = matrix.rows.filter(active.between(1, min_history - 1)).select(
        *SERIES_KEYS, base.alias("base_qty")
    )
    return (
        SkewedKey(short, PRODUCT, CUSTOMER)
        .join(short, seasons, "left")
        .withColumn("month", explode(month_array_literal(matrix.next_months(horizon))))
        .select(
            *SERIES_KEYS,
            "month",
            "base_qty",
            _season_index(F.month("month")).alias("season_index"),
        )
        .withColumn("forecast", floor_at_zero(col("base_qty") * col("season_index")))
    )


def forecast_pooled(matrix: SeriesMatrix, cutoff: date) -> DataFrame:
    """The year from ``cutoff`` on by one linear regression over all series, with ``actual`` and ``baseline``.

    The model learns to predict the last year before the cutoff from the history before that year.
    Rows weigh less the larger their series, whose noise would otherwise decide the fit.
    The matrix should be materialized.
    """
    history = matrix.unbroken().split(cutoff)
    if len(history.months) < 36:
        raise ValueError(
            f"The pooled model needs three years before the cutoff {cutoff}"
        )
    product = SkewedKey(matrix.rows, PRODUCT, CUSTOMER)
    examples = _build_next_year_features(history.split(history.months[-12]), product)

    # The normal equations are sums over all examples, so one aggregation is the whole training.
    products = (
        f"sum({one} * {other} / (1 + level))"
        for one in FEATURES
        for other in (*FEATURES, "actual")
    )
    sums = np.nan_to_num(
        np.array(examples.selectExpr(*products).first(), dtype=float)
    ).reshape(len(FEATURES), -1)
    weights = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-10)[0]

    forecast = floor_at_zero(
        sum(col(name) * weight for name, weight in zip(FEATURES, weights.tolist()))
    )
    return _build_next_year_features(history, product).select(
        *SERIES_KEYS, "month", forecast.alias("forecast"), "actual", "baseline"
    )


def _season_index(calendar_month: Column | int) -> Column:
    return coalesce(element_at("season", calendar_month), lit(1.0))


def _build_next_year_features(history: SeriesMatrix, product: SkewedKey) -> DataFrame:
    """For each of the 12 months after a split matrix, the features known at the split and the ``actual``."""

    def mean_of(back: int, months: int) -> Column:
        return greatest(
            array_sum(F.slice("quantities", -back, months)) / months, lit(0.0)
        )

    series = history.rows.select(
        *SERIES_KEYS,
        "held_out",
        F.slice("quantities", -12, 12).alias("last_months"),
        mean_of(3, 3).alias("last_quarter"),
        mean_of(12, 12).alias("last_year"),
        mean_of(24, 12).alias("year_before"),
    )
    season = _season_index(F.month("month"))
    quarter_season = (
        sum(_season_index(month.month) for month in history.months[-3:]) / 3
    )
    by_month = {
        "baseline": floor_at_zero(get("last_months", col("position"))),
        "seasonal_year": col("last_year") * season,
        "seasonal_quarter": col("last_quarter")
        * season
        / greatest(quarter_season, lit(MIN_SEASON_INDEX)),
        "level": col("last_year") + col("year_before"),
        "actual": get("held_out", col("position")),
    }
    months = posexplode(month_array_literal(history.next_months(12))).alias(
        "position", "month"
    )
    return (
        product.join(series, compute_product_seasonality(history), "left")
        .select("*", months)
        .withColumns(by_month)
    )
