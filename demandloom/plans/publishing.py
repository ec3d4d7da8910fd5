"""Publish forecasts by exporting runs and maintaining a table of the latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.columns import SERIES_KEYS
from demandloom.operators.ensembles import average_members
from demandloom.operators.panel import observed_months
from demandloom.operators.published import (
    FORECAST_KEYS,
    keep_newest_run,
    get_latest_run,
)
from demandloom.operators.segmentation import join_segment_labels
from demandloom.plans.forecast_run import export_forecast
from demandloom.plans.loading import report_on_export
from demandloom.runtime import materialize
from demandloom.settings import CHARTS
from demandloom.sources.batch_tables import KeyedTable
from demandloom.sources.forecast_csv import read_forecast_csv


def publish_latest_run(members: DataFrame, labels: DataFrame, output: str) -> DataFrame:
    """Average the latest run's member predictions, join cluster labels, export the result and read it back."""
    averaged_df = average_members(get_latest_run(members)).select(
        col("target_month").alias("month"), *SERIES_KEYS, "forecast"
    )
    path = export_forecast(
        materialize(join_segment_labels(averaged_df, labels)), output
    )
    return read_forecast_csv(members.sparkSession, path)


def save_and_report(
    archive: DataFrame, output: str, charts: int = CHARTS, single_file: bool = False
) -> DataFrame:
    """Export the latest published run and return its records, with chart metadata for the first ``charts`` series."""
    latest_run_df = (
        get_latest_run(archive).distinct().withColumnRenamed("target_month", "month")
    )
    return report_on_export(
        archive.sparkSession,
        export_forecast(materialize(latest_run_df), output, single_file),
        charts,
    )


def current_forecast_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table holding the latest published forecast for each series and month."""
    return KeyedTable(
        spark, f"{output}/current_forecast", FORECAST_KEYS, keep_newest_run
    )


def merge_runs(archive: DataFrame, output: str) -> DataFrame:
    """Upsert each run into ``current_forecast``. The merge is idempotent and order-independent, so reruns are safe."""
    table = current_forecast_table(archive.sparkSession, output)
    updates_df = archive.withColumn("first_run", col("run_month"))
    run_dfs = [
        updates_df.filter(col("run_month") == run_month)
        for run_month in observed_months(archive, "run_month")
    ]
    for run_df in run_dfs or [updates_df]:
        table.upsert(run_df)
    return table.read()
