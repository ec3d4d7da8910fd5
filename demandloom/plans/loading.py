"""Load uploaded CSV files into tables, and export demand in the same CSV layout."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.ordering import with_running_totals
from demandloom.operators.panel import CELL_KEYS, sum_by_month
from demandloom.operators.published import get_chart_points, with_chart_metadata
from demandloom.runtime import materialize
from demandloom.settings import CHARTS
from demandloom.sources.csv_folder import read_files
from demandloom.sources.folders import save_table
from demandloom.sources.forecast_csv import parse_forecast_files
from demandloom.sources.history_csv import HistoryLayout, HistoryUploads, audit_files
from demandloom.sources.history_export import export_rejection_reason, write_history_csv

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
PANEL = "panel"
SAVED_FORECASTS = "saved_forecasts"
HISTORY_CSV = "history_csv"
REJECTED_CELLS = "set_aside"

# Paths to CSV files or folders, or a DataFrame with each file's bytes in ``content``.
Files = str | Sequence[str] | DataFrame


def audit_histories(
    spark: SparkSession, files: Files, layout: HistoryLayout = HistoryLayout()
) -> DataFrame:
    """Return one row per history file describing whether and how it would be loaded. Nothing is written."""
    return audit_files(_as_files_df(spark, files, "order history"), layout)


def ingest_histories(
    spark: SparkSession,
    files: Files,
    output: str,
    layout: HistoryLayout = HistoryLayout(),
) -> HistoryUploads:
    """Parse history files, recording rejected files in ``quarantine`` with the reason."""
    uploads = HistoryUploads(_as_files_df(spark, files, "order history"), layout)
    save_table(uploads.rejected(), f"{output}/{QUARANTINE}")
    if uploads.rejected_count:
        log.warning(
            "Rejected %d history files; see %s/%s",
            uploads.rejected_count,
            output,
            QUARANTINE,
        )
    if uploads.cut_count:
        log.warning(
            "Ignored the months after the first %d in %d history files",
            layout.max_months,
            uploads.cut_count,
        )
    return uploads


def load_panel(
    spark: SparkSession,
    files: Files,
    output: str,
    layout: HistoryLayout = HistoryLayout(),
) -> DataFrame:
    """Load wide history files into the monthly ``panel`` table."""
    return store_panel(
        ingest_histories(spark, files, output, layout)
        .panel()
        .select(*CELL_KEYS, "qty"),
        output,
    )


def load_and_reconcile(
    spark: SparkSession,
    files: Files,
    output: str,
    layout: HistoryLayout = HistoryLayout(),
) -> DataFrame:
    """Like :func:`load_panel`, but return a per-file reconciliation of loaded and excluded quantities."""
    uploads = ingest_histories(spark, files, output, layout)
    store_panel(uploads.panel().select(*CELL_KEYS, "qty"), output)
    return uploads.account()


def export_history(lines: DataFrame, output: str) -> DataFrame:
    """Export order lines to the wide ``history_csv``. Save and return the rejected cells with their ``reason``."""
    validated_df = lines.withColumn("reason", export_rejection_reason())
    invalid_df = sum_by_month(
        validated_df.filter(col("reason").isNotNull()), F.max("reason").alias("reason")
    )
    rejected_df = save_table(invalid_df, f"{output}/{REJECTED_CELLS}")
    for reason, cell_count, qty in (
        rejected_df.groupBy("reason").agg(count("*"), F.sum("qty")).collect()
    ):
        log.warning(
            "Set aside %d cells with %g units (%s); see %s/%s",
            cell_count,
            qty,
            reason,
            output,
            REJECTED_CELLS,
        )
    write_history_csv(
        SeriesMatrix.from_lines(validated_df.filter(col("reason").isNull())),
        f"{output}/{HISTORY_CSV}",
    )
    return rejected_df


def store_panel(panel: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``panel`` table, log its row count and return it."""
    stored_df = save_table(panel, f"{output}/{PANEL}")
    log.info("Stored %d panel rows in %s/%s", stored_df.count(), output, PANEL)
    return stored_df


def load_saved_forecasts(spark: SparkSession, files: Files, output: str) -> DataFrame:
    """Combine saved forecast files into the typed table ``saved_forecasts``."""
    records_df = parse_forecast_files(
        _as_files_df(spark, files, "saved forecast")
    ).drop("file_name")
    stored_df = save_table(records_df, f"{output}/{SAVED_FORECASTS}")
    log.info(
        "Loaded %d forecast records into %s/%s",
        stored_df.count(),
        output,
        SAVED_FORECASTS,
    )
    return stored_df


def load_charts(spark: SparkSession, files: Files, charts: int = CHARTS) -> DataFrame:
    """Return the chart points, title and file name for the first ``charts`` series of each saved forecast file."""
    return get_chart_points(
        materialize(parse_forecast_files(_as_files_df(spark, files, "saved forecast"))),
        charts,
    )


def report_on_export(
    spark: SparkSession, export: Files, charts: int = CHARTS
) -> DataFrame:
    """Read an export's part files as a single forecast, with chart metadata for its first ``charts`` series.

    Records are numbered consecutively from 0 across all part files, in part number order.
    """
    records_df = materialize(
        parse_forecast_files(_as_files_df(spark, export, "saved forecast")).drop(
            "file_id"
        )
    )
    log.info("Loaded %d forecast records", records_df.count())
    sort_keys = [length("file_name"), "file_name", "record_no"]
    numbered_df = with_running_totals(records_df, [], sort_keys, {"count": lit(1)})
    renumbered_df = numbered_df.withColumn(
        "record_no", col("running_count") - 1
    ).select(records_df.columns)
    return with_chart_metadata(renumbered_df.drop("file_name"), charts)


def _as_files_df(spark: SparkSession, files: Files, description: str) -> DataFrame:
    return (
        files if isinstance(files, DataFrame) else read_files(spark, files, description)
    )
