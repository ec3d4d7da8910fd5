"""Loaders for the cleaned inputs shared across queries, and the equivalent SQL common table expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandloom.models import Model
from demandloom.operators.forecasting import build_ensemble_members
from demandloom.operators.matrix import SeriesMatrix
from demandloom.settings import HOLIDAY_COUNTRY, ForecastSettings
from demandloom.sources.holidays import month_start_holidays
from demandloom.sources.order_lines import deduplicate_lines
from demandloom.sources.order_sheet import sheet_matrix
from demandloom.sources.tables import read_table


def load_matrix(spark: SparkSession, data_dir: str) -> SeriesMatrix:
    return sheet_matrix(read_table(spark, data_dir, "order_sheet"))


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_lines(read_table(spark, data_dir, "order_lines"))


def load_holidays(
    spark: SparkSession, data_dir: str, country: str | None = HOLIDAY_COUNTRY
) -> dict[str, list[date]]:
    return (
        month_start_holidays(read_table(spark, data_dir, "holiday_dates"), country)
        if country
        else {}
    )


def load_ensemble(spark: SparkSession, data_dir: str) -> dict[str, Model]:
    return build_ensemble_members(ForecastSettings(), load_holidays(spark, data_dir))


SERIES_KEYS_SQL = "product_name, customer_name"

LABEL_MONTH_SQL = """CASE WHEN regexp_full_match(month_label, '[0-9]{2}-[A-Za-z]{3}')
    THEN try_strptime(month_label, '%y-%b')::DATE END"""

SHEET_CELLS_CTE = f"""sheet_cells AS (
    SELECT {SERIES_KEYS_SQL}, strptime(label, 'm%Y_%m')::DATE AS month, CASE WHEN NOT isnan(cell) THEN cell END AS cell
    FROM order_sheet UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^m[0-9]{{4}}_[0-9]{{2}}$'))))"""

PANEL = f"""{SHEET_CELLS_CTE},
panel AS (
    SELECT {SERIES_KEYS_SQL}, month, sum(coalesce(cell, 0)) AS qty FROM sheet_cells
    WHERE product_name IS NOT NULL AND customer_name IS NOT NULL GROUP BY ALL)"""

LINES_CTE = f"""lines AS (
    SELECT DISTINCT line_id, {SERIES_KEYS_SQL}, date_trunc('month', ordered_at)::DATE AS month, booked_at,
        CASE WHEN NOT isnan(qty) THEN qty ELSE 0 END AS qty
    FROM order_lines WHERE product_name IS NOT NULL AND customer_name IS NOT NULL AND ordered_at IS NOT NULL),
panel AS (SELECT {SERIES_KEYS_SQL}, month, sum(qty) AS qty FROM lines GROUP BY ALL)"""

TOP_PANEL_CTE = """product_ranks AS (
    SELECT product_name, row_number() OVER (ORDER BY sum(qty) DESC, product_name)::INT AS product_rank
    FROM panel GROUP BY product_name),
customer_ranks AS (
    SELECT customer_name, row_number() OVER (ORDER BY sum(qty) DESC, customer_name)::INT AS customer_rank
    FROM panel GROUP BY customer_name),
top_panel AS (
    SELECT * FROM panel JOIN product_ranks USING (product_name) JOIN customer_ranks USING (customer_name)
    WHERE product_rank <= 10 AND customer_rank <= 5)"""

NAME_TOTALS_CTE = """name_totals AS (
    SELECT 'product' AS dimension, product_name AS name, sum(qty) AS total_qty,
        count(DISTINCT customer_name) AS series_count
    FROM panel GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_name, sum(qty), count(DISTINCT product_name) FROM panel GROUP BY ALL)"""

ARCHIVE_CTE = """archive AS (
    SELECT DISTINCT *, (datediff('month', run_month, target_month) + 1)::INT AS lead_months FROM forecast_archive),
latest AS (SELECT * FROM archive WHERE run_month = (SELECT max(run_month) FROM archive))"""

MEMBERS_CTE = """members AS (
    SELECT DISTINCT *, CASE WHEN failure IS NOT NULL THEN 0 WHEN NOT isnan(yhat) THEN greatest(yhat, 0) END AS value
    FROM member_forecasts)"""

LATEST_REVISIONS_CTE = f"""winners AS (
    SELECT {SERIES_KEYS_SQL}, month, CASE WHEN NOT isnan(qty) THEN qty ELSE 0 END AS qty, revision_id, revised_at
    FROM (SELECT *, {LABEL_MONTH_SQL} AS month FROM cell_revisions)
    WHERE product_name IS NOT NULL AND customer_name IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {SERIES_KEYS_SQL}, month ORDER BY revised_at DESC, revision_id DESC) = 1)"""
