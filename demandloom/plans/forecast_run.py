"""The main job: select the top series, cluster them, forecast them with the ensemble and export the result."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    map_filter,
    map_from_arrays,
    size,
    try_element_at,
)

from demandloom.columns import SERIES_KEYS
from demandloom.functions.quantities import array_sum
from demandloom.models import Model
from demandloom.operators.blocks import BLOCK_ROWS
from demandloom.operators.forecasting import (
    compute_ensemble_forecast,
    build_ensemble_members,
    fit_models,
    get_model_failures,
)
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.panel import observed_months, sum_by_month, to_histories
from demandloom.operators.segmentation import assign_segments, join_segment_labels
from demandloom.operators.selection import (
    filter_top_series_by_totals,
    filter_trainable_series,
    sum_volume_by_name,
)
from demandloom.plans.loading import Files, ingest_histories
from demandloom.runtime import materialize, run_concurrently
from demandloom.settings import HORIZON, ForecastSettings
from demandloom.sources.folders import save_table
from demandloom.sources.forecast_csv import write_forecast_csv
from demandloom.sources.history_csv import HistoryLayout
from demandloom.sources.holidays import mexican_holidays, month_start_holidays
from demandloom.sources.order_sheet import row_totals, unpivot_sheet

log = logging.getLogger(__name__)

FORECAST_CSV = "forecast_csv"
MODEL_FAILURES = "model_failures"
PREVIEW_ROWS = 5


def forecast_from_files(
    spark: SparkSession,
    history_files: Files,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
    holidays: DataFrame | None = None,
    layout: HistoryLayout = HistoryLayout(),
) -> DataFrame:
    """Call :func:`run_forecast` on wide CSV histories, given as files, folders or a DataFrame of uploaded files."""
    uploads = ingest_histories(spark, history_files, output, layout)
    totals = uploads.record_totals(settings.cutoff or date.max)
    return run_forecast(uploads.demand(), output, settings, holidays, totals=totals)


def forecast_from_sheet(
    sheet: DataFrame,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Call :func:`run_forecast` on the typed, wide-format order sheet."""
    totals = row_totals(sheet, settings.cutoff or date.max)
    return run_forecast(unpivot_sheet(sheet), output, settings, holidays, totals=totals)


def forecast_from_lines(
    lines: DataFrame,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Call :func:`run_forecast` on order lines, zero-filling each series for months in which only others have orders."""
    return run_forecast(
        lines, output, settings, holidays, calendar=observed_months(lines)
    )


def run_forecast(
    lines: DataFrame,
    output: str,
    settings: ForecastSettings = ForecastSettings(),
    holidays: DataFrame | None = None,
    calendar: Sequence[date] | None = None,
    models: Mapping[str, Model] | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Forecast the selected series, write ``forecast_csv`` and ``model_failures``, and return the forecast.

    Besides the exported columns, the result has ``failed_models``, the training period's ``history_qty``
    and ``active_months``, and the ``actual`` quantity for any month held out by the cutoff.
    Each series uses its own months unless a ``calendar`` is given. Clustering does not affect forecast values.

    For a wide source, pass each record's ``total_qty`` before the cutoff as ``totals``. Products and customers
    are then ranked on these totals, and only the selected records are unpivoted.
    """
    models = models or build_default_models(lines.sparkSession, settings, holidays)
    histories = _single_partition_if_small(
        materialize(_select_histories(lines, totals, settings, calendar)), settings
    )

    def cluster_series() -> DataFrame:
        matrix = SeriesMatrix.from_histories(
            histories.select(*SERIES_KEYS, "months", "quantities")
        )
        return assign_segments(
            matrix, settings.components, settings.clusters, settings.seed
        )

    def fit_series() -> DataFrame:
        trainable_df = filter_trainable_series(
            histories, settings.min_history
        ).withColumn("history_qty", array_sum("quantities"))
        return fit_and_report(trainable_df, models, output, settings.horizon)

    segments_df, fitted_df = run_concurrently(
        lines.sparkSession, cluster_series, fit_series
    )
    monthly_df = compute_ensemble_forecast(join_segment_labels(fitted_df, segments_df))
    detail_cols = [
        "failed_models",
        "history_qty",
        "active_months",
        try_element_at("held_out", "month").alias("actual"),
    ]
    forecast_df = materialize(
        monthly_df.select(
            "month", *SERIES_KEYS, "forecast", "cluster_group", *detail_cols
        )
    )
    export_forecast(
        _single_partition_if_small(forecast_df, settings), output, settings.single_file
    )
    return forecast_df


def build_default_models(
    spark: SparkSession, settings: ForecastSettings, holidays: DataFrame | None
) -> dict[str, Model]:
    """Build the three ensemble models. Countries other than Mexico require a holiday table."""
    if holidays is None:
        if settings.holiday_country not in (None, "", "MX"):
            raise ValueError(
                f"Give a holiday table for the country {settings.holiday_country}"
            )
        holidays = mexican_holidays(spark)
    return build_ensemble_members(
        settings, month_start_holidays(holidays, settings.holiday_country)
    )


def fit_and_report(
    histories: DataFrame,
    models: Mapping[str, Model],
    output: str,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit the models, materialize the result and write failed fits to ``model_failures``."""
    fitted_df = materialize(fit_models(histories, models, horizon))
    report_failures(fitted_df, output)
    return fitted_df


def report_failures(fitted_df: DataFrame, output: str) -> None:
    """Write failed fits to ``model_failures`` and log how many fits of each model failed or did not converge."""
    save_table(get_model_failures(fitted_df), f"{output}/{MODEL_FAILURES}")
    by_model = fitted_df.select(inline("members")).groupBy("model_name")
    stats_df = by_model.agg(count("failure"), F.min("failure"), count_if("stopped"))
    for model, failed_count, sample_error, unconverged_count in stats_df.collect():
        if failed_count:
            log.warning(
                "Model %s failed on %d series (%s); see %s/%s",
                model,
                failed_count,
                sample_error,
                output,
                MODEL_FAILURES,
            )
        if unconverged_count:
            log.warning(
                "Model %s reached its step limit on %d series, which use its last step",
                model,
                unconverged_count,
            )


def export_forecast(
    forecast_df: DataFrame, output: str, single_file: bool = False
) -> str:
    """Write ``forecast_csv``, log its first rows and return its path."""
    path = f"{output}/{FORECAST_CSV}"
    write_forecast_csv(forecast_df, path, single_file)
    first_rows = (
        forecast_df.orderBy(*SERIES_KEYS, "month")
        .select("month", *SERIES_KEYS, "forecast", "cluster_group")
        .take(PREVIEW_ROWS)
    )
    preview = "".join("\n  " + " | ".join(map(str, row)) for row in first_rows)
    log.info("Wrote the forecast to %s%s", path, preview or ", without any series")
    return path


def _single_partition_if_small(df: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Coalesce to one partition if the settings allow at most one block of series, to avoid later shuffles."""
    limits = settings.top_products, settings.top_customers
    return (
        df.coalesce(1)
        if None not in limits and limits[0] * limits[1] <= BLOCK_ROWS
        else df
    )


def _select_histories(
    lines: DataFrame,
    totals: DataFrame | None,
    settings: ForecastSettings,
    calendar: Sequence[date] | None,
) -> DataFrame:
    """Return the top series' training histories, with quantities from the cutoff onwards in the ``held_out`` map."""
    cutoff = settings.cutoff or date.max
    if totals is None:
        totals = lines.filter(col("month") < cutoff).withColumnRenamed(
            "qty", "total_qty"
        )
    volumes_df = sum_volume_by_name(totals, col("total_qty"))
    selected_df = filter_top_series_by_totals(
        lines, volumes_df, settings.top_products, settings.top_customers
    )
    histories = to_histories(sum_by_month(selected_df))
    if calendar is not None:
        histories = SeriesMatrix.from_histories(histories, calendar).histories()

    train_size = size(F.filter("months", lambda month: month < cutoff))
    held_out = map_filter(
        map_from_arrays("months", "quantities"), lambda month, _: month >= cutoff
    )
    training_cols = {
        name: F.slice(name, 1, train_size) for name in ("months", "quantities")
    }
    return (
        histories.filter(train_size > 0)
        .withColumn("held_out", held_out)
        .withColumns(training_cols)
    )
