"""Safety stock and reorder points derived from published forecasts."""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    pandas_udf,
    sqrt,
    when,
    zeroifnull,
)

from demandloom.columns import PRODUCT
from demandloom.functions.months import months_between_inclusive
from demandloom.operators.accuracy import with_actuals
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.published import FORECAST_KEYS, without_copies


def compute_reorder_points(
    archive: DataFrame, matrix: SeriesMatrix, terms: DataFrame
) -> DataFrame:
    """Compute the reorder point of each product in the latest run: forecast lead-time demand plus safety stock.

    Safety stock is based on the product's historical forecast errors, summed across customers first because
    over- and under-forecasts offset each other. It is null for a product with no error history or no row in ``terms``.
    """
    current_run = lit(archive.agg(F.max("run_month")).first()[0]).cast("date")
    is_current = col("run_month") == current_run
    is_past = col("target_month") < current_run
    forecasts = archive.where(col("forecast").isNotNull() & (is_current | is_past))
    series_error = when(is_past, col("qty") - col("forecast"))
    product_forecasts = (
        with_actuals(
            without_copies(forecasts.select("run_month", *FORECAST_KEYS, "forecast")),
            matrix,
        )
        .groupBy(PRODUCT, "run_month", "target_month")
        .agg(F.sum("forecast").alias("forecast"), F.sum(series_error).alias("error"))
    )

    lead_time = col("lead_time_months")
    error = col("error")
    in_lead_time = is_current & months_between_inclusive(
        "run_month", "target_month"
    ).between(1, lead_time)
    lead_demand = zeroifnull(F.sum(when(in_lead_time, col("forecast"))))
    return (
        product_forecasts.join(
            terms.select(PRODUCT, lead_time, "service_level"), PRODUCT, "left"
        )
        .groupBy(PRODUCT, lead_time, "service_level")
        .agg(
            when(lead_time.isNotNull(), lead_demand).alias("lead_demand"),
            count(error).alias("error_count"),
            sqrt(avg(error * error)).alias("rmse"),
            bool_or(is_current).alias("is_planned"),
        )
        .where("is_planned")
        .drop("is_planned")
        .withColumn(
            "safety_stock",
            col("rmse") * sqrt(lead_time) * _normal_quantile("service_level"),
        )
        .withColumn("reorder_point", col("lead_demand") + col("safety_stock"))
    )


def _normal_quantile(probability_col: str) -> Column:
    # Spark has no inverse normal CDF. There are few distinct service levels, so compute each once per batch.
    @pandas_udf("double")
    def quantile(probabilities: pd.Series) -> pd.Series:
        return probabilities.map(
            {
                level: NormalDist().inv_cdf(level)
                for level in probabilities.dropna().unique()
            }
        )

    return quantile(probability_col)
