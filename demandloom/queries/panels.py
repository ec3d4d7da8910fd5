"""Queries that build the monthly panel and its variants."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from demandloom.functions.months import parse_month_label
from demandloom.operators.features import build_feature_table, build_future_months
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.panel import densify, fill_gaps, observed_months, sum_by_month
from demandloom.plans.loading import (
    HISTORY_CSV,
    ingest_histories,
    export_history,
    store_panel,
)
from demandloom.queries.inputs import (
    LABEL_MONTH_SQL,
    LINES_CTE,
    SERIES_KEYS_SQL,
    PANEL,
    load_holidays,
    load_lines,
    load_matrix,
)
from demandloom.runtime import materialize, new_work_folder
from demandloom.sources.history_csv import MISSING_TOKENS
from demandloom.sources.history_export import EXPORT_LAYOUT
from demandloom.sources.order_lines import (
    deduplicate_lines,
    filter_valid_lines,
    build_warehouse_lines,
)
from demandloom.sources.tables import read_table


def parse_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each revision's month label, returning null for labels not formatted like ``23-Jan``."""
    labels = (
        read_table(spark, data_dir, "cell_revisions")
        .select("revision_id", "month_label")
        .distinct()
    )
    return labels.withColumn("month", parse_month_label(col("month_label")))


PARSE_MONTH_LABELS_SQL = f"SELECT DISTINCT revision_id, month_label, {LABEL_MONTH_SQL} AS month FROM cell_revisions"


def sheet_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide order sheet and store it as a panel with one row per series and month."""
    return store_panel(
        load_matrix(spark, data_dir).spread().panel(),
        new_work_folder(spark, "sheet_panel"),
    )


SHEET_PANEL_SQL = f"WITH {PANEL} SELECT * FROM panel"


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by series and order month."""
    return sum_by_month(load_lines(spark, data_dir), count("*").alias("line_count"))


MONTHLY_DEMAND_SQL = f"""
WITH {LINES_CTE}
SELECT {SERIES_KEYS_SQL}, month, sum(qty) AS qty, count(*) AS line_count FROM lines GROUP BY ALL"""


def dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by month, zero-filling every series across all observed months."""
    lines = load_lines(spark, data_dir)
    return densify(sum_by_month(lines), observed_months(lines))


_DENSE = f"""dense AS (
    SELECT {SERIES_KEYS_SQL}, month, coalesce(qty, 0) AS qty, qty IS NULL AS is_filled
    FROM (SELECT *, unnest((SELECT list(DISTINCT month) FROM panel)) AS month FROM (SELECT DISTINCT {SERIES_KEYS_SQL} FROM panel))
    LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month))"""

DENSE_PANEL_SQL = f"WITH {LINES_CTE}, {_DENSE} SELECT * FROM dense"


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines by month, zero-filling gaps between each series' first and last month."""
    return fill_gaps(sum_by_month(load_lines(spark, data_dir)))


UNBROKEN = f"""unbroken AS (
    SELECT {SERIES_KEYS_SQL}, month, coalesce(qty, 0) AS qty, qty IS NULL AS is_gap
    FROM (
        SELECT {SERIES_KEYS_SQL}, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM panel GROUP BY {SERIES_KEYS_SQL})
    LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month))"""

FILL_MONTH_GAPS_SQL = f"WITH {LINES_CTE}, {UNBROKEN} SELECT * FROM unbroken"


def series_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one quantity array per series, covering all observed months."""
    return SeriesMatrix.from_lines(load_lines(spark, data_dir)).rows


SERIES_MATRIX_SQL = f"""
WITH {LINES_CTE}, {_DENSE}
SELECT {SERIES_KEYS_SQL}, list(qty ORDER BY month) AS quantities FROM dense GROUP BY ALL"""


def export_wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip feed and manual orders through a wide history CSV, appending the cells it cannot represent."""
    lines = load_lines(spark, data_dir).union(
        deduplicate_lines(read_table(spark, data_dir, "manual_lines"))
    )
    output_dir = new_work_folder(spark, "export_wide_history")
    rejected = export_history(lines, output_dir).withColumnRenamed(
        "reason", "set_aside"
    )
    exported = ingest_histories(
        spark, f"{output_dir}/{HISTORY_CSV}", output_dir, EXPORT_LAYOUT
    ).demand()
    return exported.unionByName(rejected, allowMissingColumns=True)


EXPORT_WIDE_HISTORY_SQL = f"""
WITH cells AS (
    SELECT {SERIES_KEYS_SQL}, date_trunc('month', ordered_at)::DATE AS month,
        sum(CASE WHEN NOT isnan(qty) THEN qty ELSE 0 END) AS qty,
        CASE WHEN list_has_any([{SERIES_KEYS_SQL}], {MISSING_TOKENS}) THEN 'name_reads_as_missing'
            WHEN year(ordered_at) NOT BETWEEN 1969 AND 2068 THEN 'year_has_no_label' END AS set_aside
    FROM (SELECT DISTINCT * FROM order_lines UNION ALL SELECT DISTINCT * FROM manual_lines)
    WHERE product_name IS NOT NULL AND customer_name IS NOT NULL AND ordered_at IS NOT NULL GROUP BY ALL),
panel AS (SELECT * EXCLUDE (set_aside) FROM cells WHERE set_aside IS NULL), {_DENSE}
SELECT * EXCLUDE (is_filled), NULL AS set_aside FROM dense UNION ALL SELECT * FROM cells WHERE set_aside IS NOT NULL"""


def warehouse_panel(
    spark: SparkSession, data_dir: str, before: date = date(2001, 8, 1)
) -> DataFrame:
    """Build a dense panel by brand and customer nation from the warehouse, excluding its incomplete last month."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "part", "customer", "nation")
    )
    panel = materialize(sum_by_month(build_warehouse_lines(*tables, before)))
    return densify(panel, observed_months(panel)).drop("is_filled")


WAREHOUSE_PANEL_SQL = f"""
WITH panel AS (
    SELECT p_brand AS product_name, n_name AS customer_name, date_trunc('month', o_orderdate)::DATE AS month,
        sum(CASE WHEN NOT isnan(l_quantity) THEN l_quantity ELSE 0 END) AS qty
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE p_brand IS NOT NULL AND n_name IS NOT NULL AND o_orderdate < DATE '2001-08-01' GROUP BY ALL),
{_DENSE}
SELECT * EXCLUDE (is_filled) FROM dense"""


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the 12 months after each series' last order month, with calendar features."""
    return build_future_months(
        filter_valid_lines(read_table(spark, data_dir, "order_lines"))
    )


_CALENDAR_FEATURES = "year(month)::INT AS year, month(month)::INT AS month_of_year, quarter(month)::INT AS quarter"

FUTURE_CALENDAR_SQL = f"""
WITH {LINES_CTE},
leads AS (SELECT {SERIES_KEYS_SQL}, max(month) AS last_month, unnest(range(1, 13))::INT AS lead_months FROM panel GROUP BY {SERIES_KEYS_SQL})
SELECT *, (last_month + to_months(lead_months))::DATE AS month, {_CALENDAR_FEATURES} FROM leads"""


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar and holiday features for every history and horizon month of each series."""
    return build_feature_table(
        load_matrix(spark, data_dir), load_holidays(spark, data_dir)
    )


MODEL_FEATURES_SQL = f"""
WITH {PANEL},
months AS (
    SELECT *, false AS is_future FROM panel
    UNION ALL
    SELECT {SERIES_KEYS_SQL}, (max(month) + to_months(unnest(range(1, 13))::INT))::DATE, NULL, true FROM panel GROUP BY {SERIES_KEYS_SQL}),
holidays AS (
    SELECT holiday_date AS month, count(*) AS found, string_agg(holiday_name, '|' ORDER BY holiday_name) AS names
    FROM (SELECT DISTINCT * FROM holiday_dates WHERE country = 'MX') GROUP BY ALL)
SELECT months.*, {_CALENDAR_FEATURES}, coalesce(found, 0)::INT AS holiday_count, coalesce(names, '') AS holiday_names
FROM months LEFT JOIN holidays USING (month)"""
