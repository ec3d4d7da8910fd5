"""Queries that incrementally update stored tables from revisions and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.columns import SERIES_KEYS
from demandloom.operators.published import get_latest_run
from demandloom.plans.restatement import RevisedPanel, SeriesForecasts
from demandloom.queries.inputs import (
    ARCHIVE_CTE,
    LINES_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    TOP_PANEL_CTE,
    LATEST_REVISIONS_CTE,
    load_ensemble,
    load_matrix,
)
from demandloom.runtime import new_work_folder
from demandloom.sources.tables import read_table, stream_table
from demandloom.streaming.orders import (
    ForecastConsumption,
    MonthClose,
    MonthlyDemand,
    TopSeries,
)
from demandloom.streaming.uploads import HistoryPanel, LatestRevisions


def apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised cells and newly reported months into the order sheet's stored panel."""
    panel = RevisedPanel(spark, new_work_folder(spark, "apply_revisions"))
    panel.start_from(load_matrix(spark, data_dir).spread().panel())
    panel.apply(read_table(spark, data_dir, "cell_revisions"))
    return panel.read()


APPLY_REVISIONS_SQL = f"""
WITH {PANEL}, {LATEST_REVISIONS_CTE}
SELECT {SERIES_KEYS_SQL}, month, coalesce(winners.qty, panel.qty) AS qty,
    CASE WHEN revision_id IS NULL THEN 'kept' WHEN panel.qty IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    revision_id
FROM panel FULL JOIN winners USING ({SERIES_KEYS_SQL}, month)"""


def refresh_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit only the series changed by revisions and return their stored forecasts."""
    forecasts = SeriesForecasts(
        spark,
        new_work_folder(spark, "refresh_changed_series"),
        load_ensemble(spark, data_dir),
    )
    forecasts.refresh(
        load_matrix(spark, data_dir), read_table(spark, data_dir, "cell_revisions")
    )
    return forecasts.read().filter(col("changed_cells") > 0)


def stream_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly panel from a stream of wide CSV exports."""
    job = HistoryPanel(spark, new_work_folder(spark, "stream_history_files"))
    return job.catch_up(stream_table(spark, data_dir, "history_files"))


def stream_cell_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest revision of each cell from a stream that may arrive out of order."""
    job = LatestRevisions(spark, new_work_folder(spark, "stream_cell_revisions"))
    return job.catch_up(stream_table(spark, data_dir, "cell_revisions"))


STREAM_CELL_REVISIONS_SQL = f"WITH {LATEST_REVISIONS_CTE} SELECT * FROM winners"


def stream_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly demand from the order feed, handling duplicate and late-arriving lines."""
    job = MonthlyDemand(spark, new_work_folder(spark, "stream_monthly_demand"))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


STREAM_MONTHLY_DEMAND_SQL = f"""
WITH {LINES_CTE}
SELECT {SERIES_KEYS_SQL}, month, sum(qty) AS qty, count(*) AS line_count, max(booked_at) AS last_booked FROM lines GROUP BY ALL"""


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which months are closed and ready for training, and the quantity each customer booked after the close."""
    job = MonthClose(spark, new_work_folder(spark, "stream_month_close"))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


STREAM_MONTH_CLOSE_SQL = f"""
WITH {LINES_CTE}, timed AS (SELECT *, month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes_at FROM lines)
SELECT customer_name, month, coalesce(sum(qty) FILTER (booked_at < closes_at), 0) AS on_time_qty,
    coalesce(sum(qty) FILTER (booked_at >= closes_at), 0) AS late_qty,
    count(*) FILTER (booked_at >= closes_at) AS late_lines,
    (SELECT max(booked_at) FROM lines) >= max(closes_at) AS is_closed
FROM timed GROUP BY customer_name, month"""


def stream_top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the series of the top 10 products and top 5 customers as orders arrive, flagging trainable ones."""
    job = TopSeries(spark, new_work_folder(spark, "stream_top_series"))
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


STREAM_TOP_SERIES_SQL = f"""
WITH {LINES_CTE}, {TOP_PANEL_CTE}
SELECT {SERIES_KEYS_SQL}, product_rank, customer_rank, sum(qty) AS total_qty, count(nullif(qty, 0))::INT AS active_months,
    count(nullif(qty, 0)) >= 12 AS is_trainable
FROM top_panel GROUP BY ALL"""


def stream_forecast_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming orders with the latest published forecast, flagging the series that exceed it."""
    latest_run = get_latest_run(read_table(spark, data_dir, "forecast_archive"))
    forecasts = latest_run.select(
        *SERIES_KEYS, col("target_month").alias("month"), "forecast"
    ).distinct()
    job = ForecastConsumption(
        spark, new_work_folder(spark, "stream_forecast_consumption"), forecasts
    )
    return job.catch_up(stream_table(spark, data_dir, "order_lines"))


STREAM_FORECAST_CONSUMPTION_SQL = f"""
WITH {LINES_CTE}, {ARCHIVE_CTE}
SELECT {SERIES_KEYS_SQL}, month, forecast, coalesce(qty, 0) AS ordered_qty,
    if(forecast IS NULL, NULL, greatest(forecast - ordered_qty, 0)) AS remaining_qty,
    ordered_qty > forecast AS is_exceeded
FROM (SELECT *, target_month AS month FROM latest) LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month)"""
