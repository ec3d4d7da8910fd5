"""Reports on published forecast runs.

A run is identified by its ``run_month`` and has one row per series and ``target_month``. Stored data
may contain duplicate rows; every function here counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.functions.labels import (
    chart_file_name,
    chart_title,
    cluster_label,
    short_label,
)
from demandloom.functions.months import month_array_literal
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.ordering import with_running_totals
from demandloom.operators.panel import observed_months
from demandloom.runtime import materialize

FORECAST_KEYS = [*SERIES_KEYS, "target_month"]
ABSENT_LABEL = "absent"


def latest_run_month(runs: DataFrame) -> Column:
    """Return the latest ``run_month`` as a scalar subquery."""
    return runs.select(F.max("run_month")).scalar()


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the rows with the latest ``run_month``."""
    return runs.filter(col("run_month") == latest_run_month(runs))


def without_copies(runs: DataFrame) -> DataFrame:
    """Deduplicate rows like ``distinct``, but partition the result by series so later steps need no further shuffle.

    Each series' rows are collected into one array, so its keys are not repeated per row in the shuffle.
    The array size is bounded by the number of runs, months and models.
    """
    value_cols = [name for name in runs.columns if name not in SERIES_KEYS]
    grouped_df = runs.groupBy(SERIES_KEYS).agg(
        collect_set(struct(value_cols)).alias("rows")
    )
    return grouped_df.select(*SERIES_KEYS, inline("rows")).select(runs.columns)


def summarize_series_by_run(archive_df: DataFrame) -> DataFrame:
    """Return one row per run and series, with ``cluster_label``, ``month_count`` and ``total_forecast``."""
    return (
        without_copies(archive_df)
        .groupBy("run_month", *SERIES_KEYS)
        .agg(
            cluster_label(min_by("cluster_group", "target_month")).alias(
                "cluster_label"
            ),
            count("*").cast("int").alias("month_count"),
            F.sum("forecast").alias("total_forecast"),
        )
    )


def build_series_directory(archive_df: DataFrame) -> DataFrame:
    """List each run's series with display labels, numbered from 0 in export order."""
    return with_running_totals(
        summarize_series_by_run(archive_df),
        ["run_month"],
        SERIES_KEYS,
        {"count": lit(1)},
    ).select(
        "run_month",
        *SERIES_KEYS,
        (col("running_count") - 1).alias("series_no"),
        short_label(PRODUCT, CUSTOMER).alias("short_label"),
        "cluster_label",
        "month_count",
        "total_forecast",
    )


def get_series_detail(
    matrix: SeriesMatrix, archive_df: DataFrame, product: str, customer: str
) -> DataFrame:
    """Join one series' history with the latest forecast for each month. The filter is pushed down to both scans."""
    series_filter = (col(PRODUCT) == product) & (col(CUSTOMER) == customer)
    history_df = (
        matrix.with_rows(matrix.rows.filter(series_filter))
        .panel()
        .select("month", "qty")
    )
    by_month = archive_df.filter(series_filter).groupBy(
        col("target_month").alias("month")
    )
    latest_df = by_month.agg(
        F.max("run_month").alias("run_month"),
        max_by("forecast", "run_month").alias("forecast"),
    )
    return history_df.join(latest_df, "month", "full")


def rollup_forecasts(run_df: DataFrame) -> DataFrame:
    """Return one run's monthly totals by product, by customer, by cluster and overall."""
    dimensions = {
        "product": col(PRODUCT),
        "customer": col(CUSTOMER),
        "cluster": cluster_label(col("cluster_group")),
        "total": lit("all"),
    }
    return (
        without_copies(run_df)
        .withColumns(dimensions)
        .unpivot(
            [col("target_month").alias("month"), "forecast"],
            list(dimensions),
            "dimension",
            "name",
        )
        .groupBy("dimension", "name", "month")
        .agg(
            count("*").alias("series_count"),
            count_if(col("forecast").isNull()).alias("unknown_count"),
            zeroifnull(F.sum("forecast")).alias("forecast"),
        )
    )


def compare_consecutive_runs(archive_df: DataFrame) -> DataFrame:
    """Compare each non-null forecast with the previous one for the same series and target month."""
    run_window = Window.partitionBy(FORECAST_KEYS).orderBy("run_month")
    return (
        archive_df.filter(col("forecast").isNotNull())
        .select("run_month", *FORECAST_KEYS, "forecast")
        .transform(without_copies)
        .select(
            "run_month",
            *FORECAST_KEYS,
            lag("run_month").over(run_window).alias("previous_run"),
            "forecast",
            lag("forecast").over(run_window).alias("previous_forecast"),
        )
        .filter(col("previous_run").isNotNull())
        .withColumn("change_qty", col("forecast") - col("previous_forecast"))
        .withColumn("change_ratio", try_divide("change_qty", "previous_forecast"))
    )


def count_cluster_migrations(archive_df: DataFrame) -> DataFrame:
    """Count series per cluster transition between consecutive runs, including series that appear or disappear."""
    run_months = observed_months(archive_df, "run_month")
    run_pairs = arrays_zip(
        month_array_literal(run_months[1:]).alias("run_month"),
        month_array_literal(run_months[:-1]).alias("previous_run"),
    )
    label = cluster_label(min_by("cluster_group", "target_month"))
    state_cols = {
        name: coalesce(try_element_at("states", run_col), lit(ABSENT_LABEL))
        for name, run_col in {
            "from_state": "previous_run",
            "to_state": "run_month",
        }.items()
    }
    from_state_total = F.sum("series_count").over(
        Window.partitionBy("run_month", "from_state")
    )
    return (
        archive_df.groupBy("run_month", *SERIES_KEYS)
        .agg(label.alias("state"))
        .groupBy(SERIES_KEYS)
        .agg(
            map_from_entries(collect_list(struct("run_month", "state"))).alias("states")
        )
        .select("states", inline(run_pairs))
        .withColumns(state_cols)
        .filter((col("from_state") != ABSENT_LABEL) | (col("to_state") != ABSENT_LABEL))
        .groupBy("run_month", "previous_run", *state_cols)
        .agg(count("*").alias("series_count"))
        .withColumn("from_share", col("series_count") / from_state_total)
    )


def keep_newest_run(rows: DataFrame) -> DataFrame:
    """Return the latest run's values for each series and target month, along with the earliest ``first_run``."""
    return rows.groupBy(FORECAST_KEYS).agg(
        F.max("run_month").alias("run_month"),
        max_by("forecast", "run_month").alias("forecast"),
        max_by("cluster_group", "run_month").alias("cluster_group"),
        F.min("first_run").alias("first_run"),
    )


def get_chart_points(records_df: DataFrame, max_charts: int) -> DataFrame:
    """Return the records of the first ``max_charts`` series to appear in each file, with chart title and file name."""
    series_df = _first_record_per_series(records_df, "file_id")
    charts_df = _add_chart_columns(series_df, Window.partitionBy("file_id")).filter(
        col("chart_no") <= max_charts
    )
    points_df = records_df.join(materialize(charts_df), ["file_id", *SERIES_KEYS])
    return points_df.select(
        "file_id",
        "record_no",
        "chart_no",
        *SERIES_KEYS,
        "month",
        "forecast",
        "title",
        "chart_name",
    )


def with_chart_metadata(records_df: DataFrame, max_charts: int) -> DataFrame:
    """Add chart number, title and file name to one forecast's records; these are null beyond the first ``max_charts`` series."""
    charts_df = _add_chart_columns(
        _first_record_per_series(records_df).orderBy("first_record").limit(max_charts),
        Window.partitionBy(),
    )
    return records_df.join(materialize(charts_df), SERIES_KEYS, "left").select(
        *records_df.columns, "chart_no", "title", "chart_name"
    )


def _first_record_per_series(records_df: DataFrame, *group_cols: str) -> DataFrame:
    return records_df.groupBy(*group_cols, *SERIES_KEYS).agg(
        F.min("record_no").alias("first_record"),
        min_by("cluster_group", "record_no").alias("first_cluster"),
    )


def _add_chart_columns(series_df: DataFrame, window: WindowSpec) -> DataFrame:
    return series_df.withColumns(
        {
            "chart_no": row_number().over(window.orderBy("first_record")),
            "title": chart_title(PRODUCT, CUSTOMER, col("first_cluster")),
            "chart_name": chart_file_name("first_record", PRODUCT),
        }
    )
