"""Queries that rank products and customers and select series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandloom.operators.panel import sum_by_month
from demandloom.operators.quality import compute_control_totals
from demandloom.operators.selection import (
    filter_top_series_by_totals,
    filter_trainable_series,
    rank_customers_per_product,
    rank_names,
    sum_volume_by_name,
)
from demandloom.queries.inputs import (
    NAME_TOTALS_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    TOP_PANEL_CTE,
    load_matrix,
)
from demandloom.settings import (
    MIN_HISTORY,
    TOP_CUSTOMERS,
    TOP_PRODUCTS,
    TRAINING_CUTOFF,
)
from demandloom.sources.order_sheet import (
    month_columns,
    row_totals,
    unpivot_sheet,
    sheet_totals,
)
from demandloom.sources.tables import read_table


def volume_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products and customers by all-time volume, flagging the top 10 products and top 5 customers."""
    return rank_names(sheet_totals(read_table(spark, data_dir, "order_sheet")))


VOLUME_RANKINGS_SQL = f"""
WITH {PANEL}, {NAME_TOTALS_CTE}
SELECT *, row_number() OVER ranking AS volume_rank, volume_rank <= if(dimension = 'product', 10, 5) AS is_top,
    sum(total_qty) OVER ranking / nullif(sum(total_qty) OVER (PARTITION BY dimension), 0) AS cumulative_share
FROM name_totals WINDOW ranking AS (PARTITION BY dimension ORDER BY total_qty DESC, name)"""


def top_series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the demand history to the top 10 products and top 5 customers."""
    sheet = read_table(spark, data_dir, "order_sheet")
    volumes = sum_volume_by_name(row_totals(sheet), col("total_qty"))
    selected = filter_top_series_by_totals(
        unpivot_sheet(sheet), volumes, TOP_PRODUCTS, TOP_CUSTOMERS
    )
    return sum_by_month(
        selected,
        *(F.max(rank).alias(rank) for rank in ("product_rank", "customer_rank")),
    )


TOP_SERIES_FILTER_SQL = f"WITH {PANEL}, {TOP_PANEL_CTE} SELECT * FROM top_panel"


def top_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers for each product and their share of its volume."""
    return rank_customers_per_product(
        sheet_totals(read_table(spark, data_dir, "order_sheet"))
    )


TOP_CUSTOMERS_PER_PRODUCT_SQL = f"""
WITH {PANEL}, totals AS (SELECT {SERIES_KEYS_SQL}, sum(qty) AS total_qty FROM panel GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY total_qty DESC, customer_name)::INT AS customer_rank,
    total_qty / nullif(sum(total_qty) OVER (PARTITION BY product_name), 0) AS product_share
FROM totals QUALIFY customer_rank <= 5"""


def training_set(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Return the panel before the training cutoff, excluding series with too few non-zero months."""
    training = load_matrix(spark, data_dir).split(cutoff)
    return training.with_rows(
        filter_trainable_series(training.rows, min_history)
    ).panel("active_months")


TRAINING_SET_SQL = f"""
WITH {PANEL}
SELECT *, count(nullif(qty, 0)) OVER (PARTITION BY {SERIES_KEYS_SQL})::INT AS active_months
FROM panel WHERE month < DATE '2025-01-01' QUALIFY active_months >= 12"""


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for a run: rows loaded and dropped, series selected and the volume they cover."""
    sheet = read_table(spark, data_dir, "order_sheet")
    return compute_control_totals(
        sheet_totals(sheet, keep_nameless=True), len(month_columns(sheet))
    )


RUN_COUNTS_SQL = f"""
WITH {PANEL}, {TOP_PANEL_CTE}
SELECT count(*) AS sheet_rows, count(*) FILTER (product_name IS NULL OR customer_name IS NULL) AS dropped_rows,
    (SELECT count(DISTINCT ({SERIES_KEYS_SQL})) FROM panel) AS series_count, (SELECT count(*) FROM panel) AS panel_rows,
    (SELECT count(DISTINCT ({SERIES_KEYS_SQL})) FROM top_panel) AS selected_series,
    (SELECT 12 * count(DISTINCT ({SERIES_KEYS_SQL})) FROM top_panel) AS forecast_rows,
    (SELECT coalesce(sum(qty), 0) FROM panel) AS total_qty,
    (SELECT coalesce(sum(qty), 0) FROM top_panel) AS selected_qty,
    (SELECT coalesce(sum(qty), 0) FROM top_panel) / (SELECT nullif(sum(qty), 0) FROM panel) AS selected_share
FROM order_sheet"""
