"""Build and reshape the monthly panel."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.evaluation import evaluate_once
from demandloom.functions.months import (
    MAX_MONTHS,
    month_array_literal,
    months_between_inclusive,
)
from demandloom.runtime import collect_bounded

CELL_KEYS = [*SERIES_KEYS, "month"]


def sum_by_month(lines: DataFrame, *others: Column) -> DataFrame:
    """Sum ``qty`` by series and ``month``, with any additional aggregates in ``others``."""
    return lines.groupBy(CELL_KEYS).agg(F.sum("qty").alias("qty"), *others)


def to_histories(panel_df: DataFrame) -> DataFrame:
    """Collect a panel into one row per series. Months are unique within a series, which bounds the array size."""
    observations = sort_array(collect_list(struct("month", "qty")))
    return panel_df.groupBy(SERIES_KEYS).agg(
        observations["month"].alias("months"), observations["qty"].alias("quantities")
    )


def observed_months(df: DataFrame, month_col: str = "month") -> list[date]:
    """Return the distinct months in a column, in ascending order."""
    return sorted(
        month
        for (month,) in collect_bounded(
            df.select(month_col).distinct(), MAX_MONTHS, "months"
        )
    )


def densify(panel_df: DataFrame, months: Sequence[date]) -> DataFrame:
    """Reindex every series to ``months``. Added rows have ``qty`` 0 and are flagged ``is_filled``."""
    return _fill_missing_months(
        to_histories(panel_df), month_array_literal(months), "is_filled"
    )


def fill_gaps(panel_df: DataFrame) -> DataFrame:
    """Fill missing months between each series' first and last month. Added rows are flagged ``is_gap``."""
    return _fill_missing_months(to_histories(panel_df), _series_month_range(), "is_gap")


def to_gap_filled_histories(panel_df: DataFrame) -> DataFrame:
    """Like :func:`to_histories`, but zero-fill missing months between each series' first and last month."""
    first_month = element_at("months", 1)
    filled_df = align_quantities(
        to_histories(panel_df),
        lambda month: months_between_inclusive(first_month, month) - 1,
        size(_series_month_range()),
    )
    return filled_df.withColumn("months", _series_month_range())


def align_quantities(
    histories_df: DataFrame,
    month_to_position: Callable[[Column], Column],
    length: Column,
) -> DataFrame:
    """Zero-pad ``quantities`` to ``length``, placing each value at its month's zero-based position."""

    def pad_with_leading_zeros(position: Column, index: Column) -> Column:
        gap_size = position - coalesce(get("positions", index - 1), lit(-1)) - 1
        return concat(array_repeat(lit(0.0), gap_size), array(col("quantities")[index]))

    trailing_zeros = array_repeat(lit(0.0), length - element_at("positions", -1) - 1)
    return (
        histories_df.withColumn(
            "positions", evaluate_once(transform("months", month_to_position))
        )
        .withColumn(
            "quantities",
            concat(
                flatten(transform("positions", pad_with_leading_zeros)), trailing_zeros
            ),
        )
        .drop("positions")
    )


def _series_month_range() -> Column:
    return sequence(
        element_at("months", 1), element_at("months", -1), expr("INTERVAL 1 MONTH")
    )


def _fill_missing_months(
    histories_df: DataFrame, target_months: Column, flag_col: str
) -> DataFrame:
    qty = get("quantities", array_position("months", col("month")).cast("int") - 1)
    exploded_df = histories_df.withColumn("month", explode(target_months))
    return exploded_df.select(
        *CELL_KEYS, zeroifnull(qty).alias("qty"), qty.isNull().alias(flag_col)
    )
