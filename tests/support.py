"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import shift_month
from demandloom.operators.matrix import SeriesMatrix
from demandloom.sources.tables import SCHEMAS

SHEET_MONTHS = np.arange("2019-01", "2025-10", dtype="datetime64[M]")
SEASONAL_PATTERN = np.array([0, 5, 10, 20, 10, 0, -5, -10, -20, -10, 0, 0], dtype=float)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_uploads_df(spark: SparkSession, contents: Sequence[bytes]) -> DataFrame:
    rows = [
        (file_id, f"{file_id}.csv", datetime(2025, 10, 1), content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, "history_files", rows)


def make_series_matrix(
    spark: SparkSession, series: Sequence | Mapping, first: date = date(2019, 1, 1)
) -> SeriesMatrix:
    """Build a matrix from quantities keyed by (product, customer). A list gets products p000, p001, ... and customer c."""
    if not isinstance(series, Mapping):
        series = {(f"p{i:03d}", "c"): values for i, values in enumerate(series)}
    rows = [
        (*series_key, list(map(float, values))) for series_key, values in series.items()
    ]
    months = [shift_month(first, offset) for offset in range(len(rows[0][2]))]
    schema = "product_name string, customer_name string, quantities array<double>"
    return SeriesMatrix(make_df(spark, schema, rows), months)


def load_sheet_totals_by_month(data_dir: str) -> pd.DataFrame:
    """Sum the order sheet's month columns per series with pandas, indexed and sorted by the series keys."""
    sheet = pd.read_parquet(f"{data_dir}/order_sheet.parquet")
    return sheet.groupby(SERIES_KEYS)[
        [column for column in sheet if column.startswith("m20")]
    ].sum()


def read_holidays(data_dir: str) -> dict[str, list[date]]:
    holidays_pdf = pd.read_parquet(f"{data_dir}/holiday_dates.parquet").query(
        "country == 'MX'"
    )
    return {
        name: list(dates)
        for name, dates in holidays_pdf.groupby("holiday_name")["holiday_date"]
    }


def to_pandas_by_series(df: DataFrame, *extra_sort_columns: str) -> pd.DataFrame:
    """Convert to pandas, indexed and sorted by the series keys to match :func:`load_sheet_totals_by_month`."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values([*SERIES_KEYS, *extra_sort_columns])
        .set_index(SERIES_KEYS)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so that rounding error does not affect the order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        return [repr(x) for x in row if not isinstance(x, float)], [
            x for x in row if isinstance(x, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, tolerance, tolerance) if isinstance(x, float) else x
                for x in expected_row
            )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
