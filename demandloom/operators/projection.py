"""Per-month standardization across series, and PCA of the standardized series.

Both are fitted from aggregates over all series. Only these aggregates, whose size depends solely on
the number of months, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop, when

from demandloom.columns import SERIES_KEYS
from demandloom.functions.constants import double_array_literal
from demandloom.functions.quantities import EPSILON, denoise
from demandloom.models.base import rowwise_matmul
from demandloom.operators.blocks import column_to_matrix
from demandloom.operators.matrix import SeriesMatrix

# The covariance matrix grows quadratically with the number of months, so cap the input at 100 years.
MAX_PROJECTED_MONTHS = 1200


@dataclass(frozen=True)
class MonthScaler:
    """Each month's mean and population standard deviation over ``series_count`` series."""

    series_count: int
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, matrix: SeriesMatrix) -> MonthScaler:
        """Compute the statistics in a single pass over all series, collecting one row per month."""
        stddev = when(F.min("qty") < F.max("qty"), stddev_pop("qty")).otherwise(0.0)
        monthly_rows = (
            matrix.by_month()
            .groupBy("position")
            .agg(count("*"), avg("qty"), stddev)
            .collect()
        )
        stats = np.zeros((len(matrix.months), 3))
        for position, *values in monthly_rows:
            stats[position] = values
        return cls(int(stats[:, 0].max(initial=0)), stats[:, 1], stats[:, 2])

    @property
    def factors(self) -> np.ndarray:
        """The reciprocal of each month's standard deviation, or 0 for a month with zero variance."""
        return np.divide(
            1.0,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations > 0,
        )

    def apply(self, quantities: np.ndarray) -> np.ndarray:
        """Return the z-scores of a series-by-month block."""
        return (quantities - self.means) * self.factors

    def z_scores(self, matrix: SeriesMatrix) -> DataFrame:
        """Return the panel with each quantity's ``z_score`` within its month."""
        mean, factor = (
            double_array_literal(values)[col("position")]
            for values in (self.means, self.factors)
        )
        return matrix.by_month().select(
            *SERIES_KEYS,
            "month",
            "qty",
            denoise((col("qty") - mean) * factor).alias("z_score"),
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA. ``loadings`` has a row per month and a unit-norm column per component (zeros if it has no variance)."""

    scaling: MonthScaler
    loadings: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(cls, matrix: SeriesMatrix, num_components: int = 2) -> PrincipalComponents:
        """Fit the leading components, each signed so that its largest absolute loading (the earliest on ties) is positive."""
        if len(matrix.months) > MAX_PROJECTED_MONTHS:
            raise ValueError(
                f"Cannot project more than {MAX_PROJECTED_MONTHS} months; check the dates"
            )
        scaler = MonthScaler.fit(matrix)
        variances, eigenvectors = np.linalg.eigh(_covariance(matrix, scaler))
        loadings = np.zeros((len(matrix.months), num_components))
        variance_ratios = np.zeros(num_components)
        for i, variance, vector in zip(
            range(num_components), variances[::-1], eigenvectors.T[::-1]
        ):
            if variance > EPSILON:
                max_index = np.argmax(np.abs(vector) > np.abs(vector).max() - EPSILON)
                loadings[:, i], variance_ratios[i] = (
                    vector * np.sign(vector[max_index]),
                    variance / variances.sum(),
                )
        return cls(scaler, loadings, variance_ratios)

    def project(self, matrix: SeriesMatrix) -> DataFrame:
        """Return each series' component scores as the array ``point`` and its reconstruction error as ``residual``."""

        def project_block(quantities: np.ndarray) -> list[np.ndarray]:
            scaled = self.scaling.apply(quantities)
            scores = rowwise_matmul(scaled, self.loadings)
            residual = np.linalg.norm(
                scaled - rowwise_matmul(scores, self.loadings.T), axis=1
            )
            return [
                np.where(np.abs(values) < EPSILON, 0.0, values)
                for values in (scores, residual)
            ]

        return matrix.map_blocks(project_block, "point array<double>, residual double")

    def describe(self, matrix: SeriesMatrix) -> DataFrame:
        """Return the scaler statistics and loading for each month and each component with non-zero variance."""
        component, position = np.nonzero(
            np.outer(self.explained_shares, np.ones(len(matrix.months)))
        )
        measures = {
            "month_mean": self.scaling.means[position],
            "month_stddev": self.scaling.deviations[position],
            "loading": self.loadings[position, component],
            "explained_share": self.explained_shares[component],
        }
        keys = {
            "component": np.int32(component + 1),
            "month": np.array(matrix.months, "datetime64[D]")[position],
        }
        summary_df = matrix.rows.sparkSession.createDataFrame(pa.table(keys | measures))
        return summary_df.withColumns({name: denoise(col(name)) for name in measures})


def _covariance(matrix: SeriesMatrix, scaler: MonthScaler) -> np.ndarray:
    num_months = len(matrix.months)
    if not scaler.deviations.any():
        return np.zeros((num_months, num_months))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_months, num_months))
        for batch in filter(len, batches):
            scaled = scaler.apply(column_to_matrix(batch["quantities"]))
            gram += scaled.T @ scaled
        yield pa.record_batch(
            {"cell": np.arange(gram.size, dtype=np.int64), "total": gram.ravel()}
        )

    partial_sums_df = matrix.rows.select("quantities").mapInArrow(
        compute_partial_gram, "cell bigint, total double"
    )
    gram_table = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        gram_table["total"].to_numpy().reshape(num_months, num_months)
        / scaler.series_count
    )
