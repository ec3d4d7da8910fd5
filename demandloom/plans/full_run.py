"""A long-running, resumable job that forecasts every series."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from demandloom.columns import SERIES_KEYS
from demandloom.models import Model
from demandloom.operators.forecasting import compute_ensemble_forecast, fit_models
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.segmentation import assign_segments, join_segment_labels
from demandloom.plans.fingerprint import fingerprint
from demandloom.plans.forecast_run import report_failures
from demandloom.runtime import run_concurrently
from demandloom.settings import ForecastSettings
from demandloom.sources.batch_tables import BatchTable
from demandloom.sources.folders import has_success_marker, save_table

log = logging.getLogger(__name__)

FORECAST = "forecast"

# Sized so that an interruption loses at most a few minutes of fitting.
SERIES_PER_CHUNK_AND_CORE = 100_000


def estimate_chunk_count(spark: SparkSession, series_count: int) -> int:
    """Return a suitable number of chunks for a new run, given an approximate series count."""
    return max(
        2,
        -(
            -series_count
            // (SERIES_PER_CHUNK_AND_CORE * spark.sparkContext.defaultParallelism)
        ),
    )


class FullRun:
    """A resumable run stored in the ``output`` folder. Series are fitted and saved in ``chunks`` of equal size.

    The first attempt stages the input, partitioned by chunk. A restart therefore sees the same series even if
    the source has changed, reads only the pending chunks and refits nothing. Use a new folder for each new run.
    """

    def __init__(
        self,
        matrix: SeriesMatrix,
        models: Mapping[str, Model],
        output: str,
        settings: ForecastSettings = ForecastSettings(),
        chunks: int = 16,
    ) -> None:
        self.matrix = matrix
        self.models = models
        self.output = output
        self.settings = settings
        self.chunks = chunks
        self.spark = matrix.rows.sparkSession
        self._inputs = BatchTable(
            self.spark, f"{output}/inputs", partition_by=["chunk"]
        )
        self._fitted = BatchTable(self.spark, f"{output}/fitted")

    def pending_chunks(self) -> list[int]:
        """Return the indices of the chunks that have not been saved yet."""
        saved_batches = set(self._fitted.names())
        return [
            chunk
            for chunk in range(self.chunks)
            if f"chunk{chunk}" not in saved_batches
        ]

    def fit(self, max_chunks: int | None = None) -> None:
        """Fit and save pending chunks. Set ``max_chunks`` to stop early, e.g. to stay within a nightly batch window."""
        inputs = self._staged_inputs()
        for chunk in self.pending_chunks()[:max_chunks]:
            histories = inputs.histories().filter(col("chunk") == chunk).drop("chunk")
            self._fitted.append(
                fit_models(histories, self.models, self.settings.horizon),
                f"chunk{chunk}",
            )
            log.info("Saved chunk %d of %d", chunk + 1, self.chunks)

    def finish(self) -> DataFrame:
        """Fit pending chunks, cluster all series and return the stored ``forecast`` with one column per model."""
        path = f"{self.output}/{FORECAST}"
        inputs = self._staged_inputs()
        settings = self.settings
        if has_success_marker(self.spark, path):
            return self.spark.read.parquet(path)

        def cluster_series() -> DataFrame:
            return assign_segments(
                inputs, settings.components, settings.clusters, settings.seed
            )

        def fit_pending_chunks() -> DataFrame:
            self.fit()
            report_failures(self._fitted.read(), self.output)
            return self._fitted.read()

        segments_df, fitted_df = run_concurrently(
            self.spark, cluster_series, fit_pending_chunks
        )
        member_cols = (
            col("member_values")[index].alias(name)
            for index, name in enumerate(self.models)
        )
        forecast_df = compute_ensemble_forecast(
            join_segment_labels(fitted_df, segments_df)
        )
        return save_table(
            forecast_df.select(
                "month",
                *SERIES_KEYS,
                *member_cols,
                "forecast",
                "cluster_group",
                "failed_models",
            ),
            path,
        )

    def _staged_inputs(self) -> SeriesMatrix:
        config_hash = fingerprint(
            [self.matrix.months, list(self.models.items()), self.settings, self.chunks]
        )
        if self._inputs.exists() and not self._inputs.has(config_hash):
            raise ValueError(
                f"{self.output} holds a run with other months, models or settings"
            )
        # Salt the hash so that a chunk's series are not skewed into a few partitions by later shuffles.
        chunk = pmod(xxhash64(lit("chunk"), *SERIES_KEYS), self.chunks).cast("int")
        self._inputs.append(self.matrix.rows.withColumn("chunk", chunk), config_hash)
        return self.matrix.with_rows(self._inputs.read())
