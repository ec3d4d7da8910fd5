"""Arithmetic on scalar and array quantity columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    isnan,
    lit,
    nanvl,
    size,
    try_divide,
    when,
)

# Absolute tolerance: smaller magnitudes are treated as floating-point noise.
EPSILON = 1e-9
# Relative tolerance: bounds the rounding error left by differencing an exact pattern of fractional quantities.
RELATIVE_EPSILON = 1e-13


def is_null_or_nan(value: Column) -> Column:
    return value.isNull() | isnan(value)


def zero_if_missing(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return nanvl(coalesce(value, lit(0.0)), lit(0.0))


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def denoise(value: Column) -> Column:
    """Replace values whose magnitude is below ``EPSILON`` with 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if it is empty."""
    return try_divide(array_sum(values), array_size(values))


def active_months(quantities: Column | str) -> Column:
    """Count the non-zero quantities, including negative ones (months with net returns)."""
    return size(F.filter(quantities, lambda qty: qty != 0))
