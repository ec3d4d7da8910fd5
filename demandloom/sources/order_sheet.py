"""The typed wide order sheet: two series key columns and one numeric column per month, such as ``m2023_01``."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, expr, lit

from demandloom.columns import SERIES_KEYS, has_series_keys
from demandloom.functions.quantities import zero_if_missing
from demandloom.operators.matrix import SeriesMatrix
from demandloom.sources.tables import require_columns

_MONTH_COLUMN_PATTERN = re.compile(r"m(\d{4})_(0[1-9]|1[0-2])")


def month_columns(sheet_df: DataFrame) -> dict[date, str]:
    """Map each month to its column name, in calendar order.

    Raises ``ValueError`` if a series key column is missing or there are no month columns.
    """
    require_columns(sheet_df, SERIES_KEYS, "order sheet")
    matches = filter(
        None, map(_MONTH_COLUMN_PATTERN.fullmatch, sorted(sheet_df.columns))
    )
    columns = {date(int(match[1]), int(match[2]), 1): match[0] for match in matches}
    if not columns:
        raise ValueError("The order sheet has no month column, such as m2023_01")
    return columns


def raw_sheet_matrix(sheet_df: DataFrame) -> SeriesMatrix:
    """Convert the sheet to a matrix without aggregating, keeping null keys and missing ``quantities``."""
    return SeriesMatrix(
        sheet_df.select(
            *SERIES_KEYS, _map_month_columns(sheet_df, "{}").alias("quantities")
        ),
        list(month_columns(sheet_df)),
    )


def unpivot_sheet(sheet_df: DataFrame) -> DataFrame:
    """Unpivot to one row per input row and ``month``, dropping null keys and filling missing ``qty`` with 0."""
    return (
        raw_sheet_matrix(sheet_df)
        .panel()
        .filter(has_series_keys())
        .withColumn("qty", zero_if_missing("qty"))
    )


def sheet_matrix(sheet_df: DataFrame) -> SeriesMatrix:
    """Sum the sheet to one row per series, dropping null keys and treating missing quantities as 0.

    Aggregating in wide format shuffles the keys once rather than once per month.
    """
    monthly_sums = _map_month_columns(
        sheet_df, "sum(nanvl(coalesce({}, 0D), 0D))"
    ).alias("quantities")
    return SeriesMatrix(
        sheet_df.filter(has_series_keys()).groupBy(SERIES_KEYS).agg(monthly_sums),
        list(month_columns(sheet_df)),
    )


def row_totals(
    sheet_df: DataFrame, cutoff_date: date = date.max, keep_nameless: bool = False
) -> DataFrame:
    """Compute each row's ``total_qty`` over the months before ``cutoff_date``, without unpivoting."""
    total = aggregate(
        "quantities", lit(0.0), lambda acc, qty: acc + zero_if_missing(qty)
    )
    filtered_df = (
        raw_sheet_matrix(sheet_df)
        .split(cutoff_date)
        .rows.filter(has_series_keys() | keep_nameless)
    )
    return filtered_df.select(*SERIES_KEYS, total.alias("total_qty"))


def sheet_totals(sheet_df: DataFrame, keep_nameless: bool = False) -> DataFrame:
    """Compute ``total_qty`` over all months and the input ``row_count`` for each series."""
    by_series = row_totals(sheet_df, keep_nameless=keep_nameless).groupBy(SERIES_KEYS)
    return by_series.agg(
        F.sum("total_qty").alias("total_qty"), count("*").alias("row_count")
    )


def _map_month_columns(sheet_df: DataFrame, template: str) -> Column:
    """Build an array column by applying the SQL expression ``template`` to each month column."""
    month_exprs = (
        template.format(f"double({name})") for name in month_columns(sheet_df).values()
    )
    return expr(f"array({', '.join(month_exprs)})")
