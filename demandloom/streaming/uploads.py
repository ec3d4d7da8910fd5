"""Streaming jobs that ingest history files and cell revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.columns import SERIES_KEYS
from demandloom.operators.panel import CELL_KEYS, sum_by_month
from demandloom.operators.revisions import (
    latest_per_cell,
    get_rejected_revisions,
    get_valid_revisions,
)
from demandloom.runtime import scratch_folder
from demandloom.sources.batch_tables import BatchTable, KeyedTable
from demandloom.sources.history_csv import HistoryLayout, HistoryUploads
from demandloom.streaming.job import StreamJob


class HistoryPanel(StreamJob):
    """Maintain the monthly panel from all valid history files. Rejected files are recorded in ``quarantine``."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: HistoryLayout = HistoryLayout()
    ) -> None:
        super().__init__(spark, folder)
        self.layout = layout
        self.panel = KeyedTable(
            spark, f"{folder}/panel", CELL_KEYS, self._combine, together=SERIES_KEYS
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with scratch_folder(self.spark, "history-batch") as temp_folder:
            uploads = HistoryUploads(batch_df, self.layout, temp_folder)
            self.quarantine.append(uploads.rejected(), batch_name)
            self.panel.upsert(uploads.panel(), batch_name, is_combined=True)

    def read(self) -> DataFrame:
        return self.panel.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        file_count = F.sum("file_count").alias("file_count")
        last_received = F.max("last_received").alias("last_received")
        return sum_by_month(df, file_count, last_received)


class LatestRevisions(StreamJob):
    """Maintain the latest revision of each cell. Revisions without a valid cell key are written to ``set_aside``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.winners = KeyedTable(
            spark, f"{folder}/latest_revisions", CELL_KEYS, latest_per_cell
        )
        self.set_aside = KeyedTable(
            spark, f"{folder}/unusable_revisions", ["revision_id"]
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.set_aside.upsert(get_rejected_revisions(batch_df), batch_name)
        self.winners.upsert(get_valid_revisions(batch_df), batch_name)

    def read(self) -> DataFrame:
        return self.winners.read()
