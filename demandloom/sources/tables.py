"""Schemas and readers for the input tables, each a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_SERIES_KEYS_DDL = "product_name string, customer_name string"
_ORDER_LINES_DDL = f"line_id bigint, {_SERIES_KEYS_DDL}, ordered_at timestamp_ntz, booked_at timestamp_ntz, qty double"

SCHEMAS = {
    "history_files": "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "forecast_files": "file_id bigint, file_name string, content binary",
    "order_lines": _ORDER_LINES_DDL,
    "manual_lines": _ORDER_LINES_DDL,
    "cell_revisions": f"revision_id bigint, {_SERIES_KEYS_DDL}, month_label string, qty double, revised_at timestamp_ntz",
    "forecast_archive": f"run_month date, {_SERIES_KEYS_DDL}, target_month date, forecast double, cluster_group int",
    "member_forecasts": f"run_month date, {_SERIES_KEYS_DDL}, target_month date, model_name string, yhat double, failure string",
    "segment_labels": f"{_SERIES_KEYS_DDL}, cluster_group int",
    "holiday_dates": "holiday_date date, country string, holiday_name string",
    "supply_terms": "product_name string, lead_time_months int, service_level double",
}

# Input bytes per core in each micro-batch when a stream processes a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream that ingests each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )
    # A literal path must be a folder, whereas a glob can match either a folder or a single file.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


def batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The {table_name} has no column {' or '.join(missing_columns)}"
        )
