"""Apply history restatements to the stored panel and forecast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from demandloom.columns import SERIES_KEYS
from demandloom.models import Model
from demandloom.operators.forecasting import compute_ensemble_forecast
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.panel import CELL_KEYS
from demandloom.operators.revisions import (
    latest_per_cell,
    upsert_revisions,
    get_rejected_revisions,
    get_valid_revisions,
)
from demandloom.plans.forecast_run import fit_and_report
from demandloom.settings import HORIZON
from demandloom.sources.batch_tables import KeyedTable


class RevisedPanel:
    """A stored panel that applies revisions idempotently, regardless of their order or batching."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._cells = KeyedTable(
            spark,
            f"{output}/revised_panel",
            CELL_KEYS,
            self._combine,
            together=SERIES_KEYS,
        )
        self.set_aside = KeyedTable(
            spark, f"{output}/unusable_revisions", ["revision_id"]
        )

    def start_from(self, panel: DataFrame) -> None:
        """Initialise the table with the base panel, unless it already exists."""
        if not self._cells.exists():
            null_revision_cols = {
                "revision_id": lit(None).cast("bigint"),
                "revised_at": lit(None).cast("timestamp_ntz"),
            }
            self._cells.replace(
                panel.withColumns(null_revision_cols).withColumn(
                    "is_original", lit(True)
                )
            )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert valid revisions into the panel, and rejected ones into ``set_aside`` with the reason."""
        self.set_aside.upsert(get_rejected_revisions(revisions))
        self._cells.upsert(
            get_valid_revisions(revisions).withColumn("is_original", lit(False))
        )

    def read(self) -> DataFrame:
        """Return each cell with its latest ``revision_id`` and its ``outcome``: kept, updated or inserted."""
        change_type = when(col("is_original"), "updated").otherwise("inserted")
        outcome = when(col("revision_id").isNull(), "kept").otherwise(change_type)
        return self._cells.read().select(
            *CELL_KEYS, "qty", outcome.alias("outcome"), "revision_id"
        )

    @staticmethod
    def _combine(cells: DataFrame) -> DataFrame:
        return latest_per_cell(cells, bool_or("is_original").alias("is_original"))


class SeriesForecasts:
    """A forecast table in which individual series can be refitted and replaced."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: Mapping[str, Model],
        horizon: int = HORIZON,
    ) -> None:
        self.output = output
        self.models = models
        self.horizon = horizon
        self._rows = KeyedTable(spark, f"{output}/series_forecasts", SERIES_KEYS)

    def fit_all(self, matrix: SeriesMatrix) -> None:
        """Overwrite the table with forecasts fitted on the unrevised histories."""
        self._rows.replace(
            self._forecast(matrix.histories().withColumn("changed_cells", lit(0)))
        )

    def refresh(self, matrix: SeriesMatrix, revisions: DataFrame) -> None:
        """Refit and upsert only the series changed by ``revisions``, which must include all revisions to date.

        A series is also refitted if its stored forecast is based on changes that have since been reverted.
        """
        histories = upsert_revisions(
            matrix, latest_per_cell(get_valid_revisions(revisions))
        )
        is_stale = col("changed_cells") > 0
        if self._rows.exists():
            previously_changed_df = (
                self.read()
                .filter(is_stale)
                .select(*SERIES_KEYS, lit(True).alias("was_changed"))
                .distinct()
            )
            histories = histories.join(previously_changed_df, SERIES_KEYS, "left")
            is_stale |= col("was_changed")
        self._rows.upsert(self._forecast(histories.filter(is_stale)))

    def read(self) -> DataFrame:
        return self._rows.read()

    def _forecast(self, histories: DataFrame) -> DataFrame:
        fitted_df = fit_and_report(histories, self.models, self.output, self.horizon)
        return compute_ensemble_forecast(fitted_df).select(
            *CELL_KEYS, "changed_cells", "forecast", "failed_models"
        )
