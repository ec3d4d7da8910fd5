"""Time series aligned on a shared month index and stored as one array per series."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, posexplode

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import (
    month_array_literal,
    month_index,
    month_range,
    shift_month,
)
from demandloom.operators.blocks import append_columns, column_to_matrix
from demandloom.operators.panel import (
    observed_months,
    align_quantities,
    sum_by_month,
    to_histories,
)
from demandloom.runtime import materialize, spread


@dataclass(frozen=True)
class SeriesMatrix:
    """A DataFrame (``rows``) with one row per series, whose ``quantities`` align with the ascending ``months``.

    Per-series operations need no shuffle in this layout, and joins shuffle one row per series instead of
    one per month. Any other columns of ``rows`` are passed through.
    """

    rows: DataFrame
    months: Sequence[date]

    @classmethod
    def from_histories(
        cls, histories_df: DataFrame, months: Sequence[date] | None = None
    ) -> SeriesMatrix:
        """Align series to ``months`` (default: all observed months), filling missing months with 0."""
        if months is None:
            months = observed_months(
                histories_df.select(explode("months").alias("month"))
            )
        aligned_df = align_quantities(
            histories_df, lambda month: month_index(month, months), lit(len(months))
        )
        return cls(aligned_df.drop("months"), months)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> SeriesMatrix:
        """Build a matrix over all observed months by summing line items per series and month."""
        return cls.from_histories(
            to_histories(sum_by_month(lines)), observed_months(lines)
        )

    def with_rows(self, df: DataFrame) -> SeriesMatrix:
        return SeriesMatrix(df, self.months)

    def materialized(self) -> SeriesMatrix:
        """Materialize the matrix so that a job making several passes computes it only once."""
        return self.with_rows(materialize(self.rows))

    def spread(self) -> SeriesMatrix:
        """Repartition the series evenly across all cores before expensive per-series computation."""
        return self.with_rows(spread(self.rows, *SERIES_KEYS))

    def for_join(self) -> DataFrame:
        """Return the rows with a sort-merge join hint to prevent broadcasting.

        Spark's size estimate assumes one element per array, so it could otherwise broadcast a gigabyte-sized matrix.
        """
        return self.rows.hint("merge")

    def split(self, cutoff: date) -> SeriesMatrix:
        """Keep the months before ``cutoff`` and move the remaining quantities to the ``held_out`` column."""
        split_index = bisect_left(self.months, cutoff)
        split_cols = {
            "quantities": F.slice("quantities", 1, split_index),
            "held_out": F.slice(
                "quantities", split_index + 1, len(self.months) - split_index
            ),
        }
        return SeriesMatrix(
            self.rows.withColumns(split_cols), self.months[:split_index]
        )

    def unbroken(self) -> SeriesMatrix:
        """Return the matrix over a contiguous month range, filling gaps with 0."""
        months = month_range(self.months[0], self.months[-1])
        return (
            self
            if len(months) == len(self.months)
            else SeriesMatrix.from_histories(self.histories(), months)
        )

    def next_months(self, horizon: int) -> list[date]:
        return [shift_month(self.months[-1], lead) for lead in range(1, horizon + 1)]

    def qty_in(self, month: Column) -> Column:
        """Return the series' quantity for ``month``, or null if the month is not in the matrix."""
        return get("quantities", month_index(month, self.months))

    def month_at(self, position: Column) -> Column:
        """Return the month at a zero-based position."""
        return get(month_array_literal(self.months), position)

    def histories(self) -> DataFrame:
        """Return the rows with a ``months`` column, the input format for model fitting."""
        return self.rows.withColumn("months", month_array_literal(self.months))

    def by_month(self) -> DataFrame:
        """Explode to one row per series and month with ``position``, ``month`` and ``qty``, keeping the full array."""
        exploded_df = self.rows.select(
            "*", posexplode("quantities").alias("position", "qty")
        )
        return exploded_df.withColumn("month", self.month_at(col("position")))

    def panel(self, *extra_cols: str) -> DataFrame:
        """Return one row per series and month, with ``qty`` and ``extra_cols``."""
        return self.by_month().select(*SERIES_KEYS, "month", "qty", *extra_cols)

    def map_blocks(
        self, func: Callable[[np.ndarray], Sequence[np.ndarray]], output_schema: str
    ) -> DataFrame:
        """Replace ``quantities`` with the columns that ``func`` computes from each series-by-month block."""
        return append_columns(
            self.rows,
            lambda batch: func(column_to_matrix(batch["quantities"])),
            output_schema,
            ["quantities"],
        )
