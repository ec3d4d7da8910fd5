"""Queries over published forecasts and stored model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators.ensembles import (
    average_members,
    select_best_members,
    compute_failure_impact,
    fit_ensemble_weights,
)
from demandloom.operators.published import (
    compare_consecutive_runs,
    count_cluster_migrations,
    get_series_detail,
    get_latest_run,
    rollup_forecasts,
    build_series_directory,
)
from demandloom.operators.reconciliation import reconcile_with_last_year
from demandloom.operators.replenishment import compute_reorder_points
from demandloom.plans.publishing import merge_runs, publish_latest_run, save_and_report
from demandloom.queries.inputs import (
    ARCHIVE_CTE,
    MEMBERS_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    load_matrix,
)
from demandloom.runtime import new_work_folder
from demandloom.settings import CHARTS
from demandloom.sources.tables import read_table


def publish_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest stored predictions, join cluster labels, export to CSV and read the result back."""
    members, labels = (
        read_table(spark, data_dir, name)
        for name in ("member_forecasts", "segment_labels")
    )
    return publish_latest_run(
        members, labels, new_work_folder(spark, "publish_ensemble")
    )


PUBLISH_ENSEMBLE_SQL = f"""
WITH {MEMBERS_CTE}
SELECT target_month AS month, {SERIES_KEYS_SQL}, if(count(value) = count(*), avg(value), NULL) AS forecast, cluster_group
FROM members LEFT JOIN segment_labels USING ({SERIES_KEYS_SQL})
WHERE run_month = (SELECT max(run_month) FROM members) GROUP BY ALL"""


def saved_forecast_report(
    spark: SparkSession, data_dir: str, charts: int = CHARTS, single_file: bool = False
) -> DataFrame:
    """Export the latest published run and read it back as one forecast, with charts for the first few series."""
    archive = read_table(spark, data_dir, "forecast_archive")
    return save_and_report(
        archive, new_work_folder(spark, "saved_forecast_report"), charts, single_file
    )


SAVED_FORECAST_REPORT_SQL = rf"""
WITH {ARCHIVE_CTE},
records AS (SELECT *, row_number() OVER (ORDER BY {SERIES_KEYS_SQL}, target_month) - 1 AS record_no FROM latest),
charts AS (
    SELECT {SERIES_KEYS_SQL}, row_number() OVER (ORDER BY {SERIES_KEYS_SQL})::INT AS chart_no,
        concat(product_name, chr(10), 'Cliente: ', customer_name, ' (Cluster ',
            coalesce(first(cluster_group ORDER BY record_no)::VARCHAR, 'N/A'), ')') AS title,
        concat('Grafica_', min(record_no), '_',
            replace(regexp_replace(left(product_name, 10), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ' ', '_'),
            '.png') AS chart_name
    FROM records GROUP BY {SERIES_KEYS_SQL} QUALIFY chart_no <= 5)
SELECT record_no, target_month AS month, {SERIES_KEYS_SQL}, forecast, cluster_group, chart_no, title, chart_name
FROM records LEFT JOIN charts USING ({SERIES_KEYS_SQL})"""


def product_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's reorder point from its lead time, service level and latest published forecast."""
    archive, supply_terms = (
        read_table(spark, data_dir, name)
        for name in ("forecast_archive", "supply_terms")
    )
    return compute_reorder_points(archive, load_matrix(spark, data_dir), supply_terms)


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each run's stored predictions, reporting their spread and counts of failed and floored members."""
    return average_members(read_table(spark, data_dir, "member_forecasts"))


ENSEMBLE_MEAN_SQL = f"""
WITH {MEMBERS_CTE}
SELECT run_month, {SERIES_KEYS_SQL}, target_month, count(*)::INT AS member_count, count(failure)::INT AS failed_count,
    (count(*) FILTER (failure IS NULL AND yhat < 0))::INT AS floored_count,
    if(count(value) = count(*), avg(value), NULL) AS forecast,
    if(count(value) = count(*), max(value) - min(value), NULL) AS spread
FROM members GROUP BY ALL"""


def member_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model failures that the ensemble treats as zeros, and the resulting loss in forecast volume."""
    return compute_failure_impact(read_table(spark, data_dir, "member_forecasts"))


MEMBER_FAILURE_REPORT_SQL = f"""
WITH {MEMBERS_CTE},
losses AS (
    SELECT *, avg(value) FILTER (failure IS NULL) OVER point / count(*) OVER point AS loss
    FROM members WINDOW point AS (PARTITION BY run_month, {SERIES_KEYS_SQL}, target_month))
SELECT run_month, model_name, count(DISTINCT ({SERIES_KEYS_SQL})) AS series_count,
    count(DISTINCT ({SERIES_KEYS_SQL})) FILTER (failure IS NOT NULL) AS failed_series,
    count(*) FILTER (value IS NULL) AS unknown_rows, count(*) FILTER (failure IS NULL AND yhat < 0) AS negative_rows,
    coalesce(sum(loss) FILTER (failure IS NOT NULL), 0) AS lost_qty
FROM losses GROUP BY ALL"""


def best_member_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast from each series' model with the lowest historical MAE, instead of the average."""
    return select_best_members(
        read_table(spark, data_dir, "member_forecasts"), load_matrix(spark, data_dir)
    )


BEST_MEMBER_PER_SERIES_SQL = f"""
WITH {PANEL}, {MEMBERS_CTE},
dated AS (SELECT *, target_month AS month, max(run_month) OVER () AS current_run FROM members),
chosen AS (
    SELECT {SERIES_KEYS_SQL}, model_name, avg(abs(value - qty)) FILTER (month < current_run) AS past_mae
    FROM dated LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month) GROUP BY {SERIES_KEYS_SQL}, model_name
    HAVING bool_and(failure IS NULL AND value IS NOT NULL) FILTER (run_month = current_run)
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL} ORDER BY past_mae NULLS LAST, model_name) = 1)
SELECT {SERIES_KEYS_SQL}, month, model_name, past_mae, value AS forecast
FROM dated JOIN chosen USING ({SERIES_KEYS_SQL}, model_name) WHERE run_month = current_run"""


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-segment weights for the three ensemble models against historical demand."""
    members, labels = (
        read_table(spark, data_dir, name)
        for name in ("member_forecasts", "segment_labels")
    )
    return fit_ensemble_weights(members, load_matrix(spark, data_dir), labels)


def forecast_series_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series of every published run in export order, with display and cluster labels."""
    return build_series_directory(read_table(spark, data_dir, "forecast_archive"))


_CLUSTER_LABEL = "coalesce(first(cluster_group ORDER BY target_month)::VARCHAR, 'N/A')"

FORECAST_SERIES_DIRECTORY_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT run_month, {SERIES_KEYS_SQL}, row_number() OVER (PARTITION BY run_month ORDER BY {SERIES_KEYS_SQL}) - 1 AS series_no,
    left(product_name, 20) || '... - ' || left(customer_name, 20) || '...' AS short_label,
    {_CLUSTER_LABEL} AS cluster_label, count(*)::INT AS month_count, sum(forecast) AS total_forecast
FROM archive GROUP BY run_month, {SERIES_KEYS_SQL}"""

DEFAULT_PRODUCT = "Tornillo zincado Velquor M8"
DEFAULT_CUSTOMER = "Almacenes Brulvexa"


def select_series(
    spark: SparkSession,
    data_dir: str,
    product: str = DEFAULT_PRODUCT,
    customer: str = DEFAULT_CUSTOMER,
) -> DataFrame:
    """Join one series' history with the latest published forecast for each month."""
    return get_series_detail(
        load_matrix(spark, data_dir),
        read_table(spark, data_dir, "forecast_archive"),
        product,
        customer,
    )


_IS_SELECTED = (
    f"product_name = '{DEFAULT_PRODUCT}' AND customer_name = '{DEFAULT_CUSTOMER}'"
)

SELECT_SERIES_SQL = f"""
WITH {PANEL},
newest AS (
    SELECT target_month AS month, run_month, forecast FROM forecast_archive WHERE {_IS_SELECTED}
    QUALIFY row_number() OVER (PARTITION BY target_month ORDER BY run_month DESC) = 1)
SELECT * FROM (SELECT month, qty FROM panel WHERE {_IS_SELECTED}) FULL JOIN newest USING (month)"""


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest published forecast by product, by customer, by cluster and overall."""
    return rollup_forecasts(
        get_latest_run(read_table(spark, data_dir, "forecast_archive"))
    )


FORECAST_ROLLUP_SQL = f"""
WITH {ARCHIVE_CTE},
named AS (
    SELECT *, unnest(['product', 'customer', 'cluster', 'total']) AS dimension,
        unnest([{SERIES_KEYS_SQL}, coalesce(cluster_group::VARCHAR, 'N/A'), 'all']) AS name
    FROM latest)
SELECT dimension, name, target_month AS month, count(*) AS series_count,
    count(*) - count(forecast) AS unknown_count, coalesce(sum(forecast), 0) AS forecast
FROM named GROUP BY ALL"""


def forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast change for each series and month between consecutive published runs."""
    return compare_consecutive_runs(read_table(spark, data_dir, "forecast_archive"))


FORECAST_CHANGES_SQL = f"""
WITH {ARCHIVE_CTE}
SELECT run_month, {SERIES_KEYS_SQL}, target_month, lag(run_month) OVER runs AS previous_run, forecast,
    lag(forecast) OVER runs AS previous_forecast, forecast - previous_forecast AS change_qty,
    change_qty / nullif(previous_forecast, 0) AS change_ratio
FROM archive WHERE forecast IS NOT NULL
WINDOW runs AS (PARTITION BY {SERIES_KEYS_SQL}, target_month ORDER BY run_month) QUALIFY previous_run IS NOT NULL"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cluster transitions between consecutive published runs, including added and removed series."""
    return count_cluster_migrations(read_table(spark, data_dir, "forecast_archive"))


SEGMENT_MIGRATION_SQL = f"""
WITH states AS (SELECT run_month AS run, {SERIES_KEYS_SQL}, {_CLUSTER_LABEL} AS state FROM forecast_archive GROUP BY ALL),
steps AS (
    SELECT run AS run_month, lag(run) OVER (ORDER BY run) AS previous_run
    FROM (SELECT DISTINCT run FROM states) QUALIFY previous_run IS NOT NULL),
moves AS (
    SELECT run_month, previous_run, coalesce(earlier.state, 'absent') AS from_state,
        coalesce(later.state, 'absent') AS to_state, count(*) AS series_count
    FROM (SELECT * FROM states JOIN steps ON run = previous_run) AS earlier
    FULL JOIN (SELECT * FROM states JOIN steps ON run = run_month) AS later USING (run_month, previous_run, {SERIES_KEYS_SQL})
    GROUP BY ALL)
SELECT *, series_count / sum(series_count) OVER (PARTITION BY run_month, from_state) AS from_share FROM moves"""


def current_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run in turn into a stored table of the latest forecast per series and month."""
    return merge_runs(
        read_table(spark, data_dir, "forecast_archive"),
        new_work_folder(spark, "current_forecast_upsert"),
    )


CURRENT_FORECAST_UPSERT_SQL = f"""
SELECT {SERIES_KEYS_SQL}, target_month, run_month, forecast, cluster_group,
    min(run_month) OVER (PARTITION BY {SERIES_KEYS_SQL}, target_month) AS first_run
FROM forecast_archive QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL}, target_month ORDER BY run_month DESC) = 1"""


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest forecasts towards last year's product and customer totals with minimal adjustment."""
    latest_run = get_latest_run(read_table(spark, data_dir, "forecast_archive"))
    return reconcile_with_last_year(latest_run, load_matrix(spark, data_dir))
