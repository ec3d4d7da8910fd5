"""Queries over uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandloom.plans.loading import (
    audit_histories,
    load_and_reconcile,
    load_charts,
    load_panel,
    load_saved_forecasts,
)
from demandloom.runtime import new_work_folder
from demandloom.settings import CHARTS
from demandloom.sources.history_csv import HistoryUploads
from demandloom.sources.tables import read_table


def prepare_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid history files into the monthly panel and quarantine invalid ones."""
    return load_panel(
        spark,
        read_table(spark, data_dir, "history_files"),
        new_work_folder(spark, "prepare_demand"),
    )


def named_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history files into the panel and return a per-file reconciliation of loaded and excluded quantities."""
    files = read_table(spark, data_dir, "history_files")
    return load_and_reconcile(
        spark, files, new_work_folder(spark, "named_history_load")
    ).drop("file_name")


def history_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history file's encoding, usable month columns and rejection reason, if any."""
    return audit_histories(spark, read_table(spark, data_dir, "history_files")).drop(
        "file_name"
    )


def unpivot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot valid history files to one row per cell, for tracing panel values to their file, record and column."""
    return HistoryUploads(read_table(spark, data_dir, "history_files")).cells()


def read_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved forecast files into a single typed table."""
    files = read_table(spark, data_dir, "forecast_files")
    return load_saved_forecasts(
        spark, files, new_work_folder(spark, "read_forecast_files")
    )


def chart_data(spark: SparkSession, data_dir: str, charts: int = CHARTS) -> DataFrame:
    """Return the chart points, title and file name for the first ``charts`` series of each saved forecast file."""
    return load_charts(spark, read_table(spark, data_dir, "forecast_files"), charts)
