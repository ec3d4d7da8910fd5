"""Generate forecast horizon months and their calendar and holiday features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import calendar_features, month_array_literal
from demandloom.operators.matrix import SeriesMatrix
from demandloom.settings import HORIZON


def explode_horizon(series: DataFrame, horizon: int | Column = HORIZON) -> DataFrame:
    """Explode each row into the ``horizon`` months after its ``last_month``, adding ``lead_months`` and ``month``."""
    exploded = series.withColumn("lead_months", explode(sequence(lit(1), lit(horizon))))
    return exploded.withColumn("month", add_months("last_month", col("lead_months")))


def build_future_months(lines: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the ``horizon`` months after each series' last month, with their calendar features."""
    last_months = lines.groupBy(SERIES_KEYS).agg(F.max("month").alias("last_month"))
    return explode_horizon(last_months, horizon).withColumns(calendar_features("month"))


def build_feature_table(
    matrix: SeriesMatrix, holidays: Mapping[str, Sequence[date]], horizon: int = HORIZON
) -> DataFrame:
    """Build one row per series and historical or future month, with calendar and holiday features.

    Only holidays that fall on the first day of the month are included.
    """
    months = [*matrix.months, *matrix.next_months(horizon)]
    holidays_by_month = [
        sorted(name for name, days in holidays.items() if month in days)
        for month in months
    ]
    position = col("position")
    return matrix.rows.select(
        "*", posexplode(month_array_literal(months)).alias("position", "month")
    ).select(
        *SERIES_KEYS,
        "month",
        get("quantities", position).alias("qty"),
        (position >= len(matrix.months)).alias("is_future"),
        *(feature.alias(name) for name, feature in calendar_features("month").items()),
        lit([len(names) for names in holidays_by_month])[position].alias(
            "holiday_count"
        ),
        lit(["|".join(names) for names in holidays_by_month])[position].alias(
            "holiday_names"
        ),
    )
