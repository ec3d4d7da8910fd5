"""Rules for combining ensemble members' predictions into a single forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when

from demandloom.functions.quantities import floor_at_zero


def member_contribution(yhat: Column, failed: Column) -> Column:
    """Return 0 if the model failed, null if its prediction is null or NaN, otherwise the prediction floored at 0."""
    return when(failed, 0.0).when(~isnan(yhat), floor_at_zero(yhat))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinity with 0 so that one invalid prediction cannot corrupt a sum of errors."""
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)
