"""Read and write the forecast CSV export that planners open in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    format_string,
    get,
    lit,
    nullif,
    raise_error,
    size,
    when,
)

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.functions.evaluation import evaluate_once
from demandloom.sources.csv_records import explode_records, header_position, read_chunks
from demandloom.sources.folders import CSV_DIALECT, require_path, save_csv

# Export schema in file order: (internal column name, CSV header, data type).
COLUMNS = [
    ("month", "Fecha", "date"),
    (PRODUCT, "Producto_Descripcion", "string"),
    (CUSTOMER, "Cliente_Descripcion", "string"),
    ("forecast", "Pronostico_Demanda", "double"),
    ("cluster_group", "Cluster_Grupo", "int"),
]


def write_forecast_csv(
    forecast: DataFrame, path: str, single_file: bool = False
) -> None:
    """Overwrite ``path`` with CSV part files with headers, sorted by product, customer and month.

    With ``single_file``, the folder contains one CSV file, which is easier to open manually.
    """
    ordered = forecast.orderBy(*SERIES_KEYS, "month")
    save_csv(
        ordered.select([col(name).alias(header) for name, header, _ in COLUMNS]),
        path,
        single_file,
    )


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export from :func:`write_forecast_csv`, failing on mismatched headers or malformed values."""
    require_path(spark, path, "forecast export")
    schema = ", ".join(f"{header} {dtype}" for _, header, dtype in COLUMNS)
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return (
        reader.csv(path).toDF(*(name for name, _, _ in COLUMNS)).fillna("", SERIES_KEYS)
    )


def parse_forecast_files(files: DataFrame) -> DataFrame:
    """Parse saved forecast files into one typed row per record.

    The cluster column is optional. Any other missing column raises an error.
    """

    def cast_field(text: Column, dtype: str) -> Column:
        if dtype == "string":
            return coalesce(text, lit(""))
        non_empty = nullif(text, lit(""))
        # Spreadsheet tools write integers as 2.0 when their column has missing values.
        return (non_empty.cast("double") if dtype == "int" else non_empty).cast(dtype)

    headers = [header for _, header, _ in COLUMNS]
    missing_header = get(array_except(lit(headers[:-1]), "header"), 0)
    error = raise_error(
        format_string(
            "The forecast file %s has no column %s", "file_name", missing_header
        )
    )
    positions = when((size("header") > 0) & missing_header.isNotNull(), error)
    chunks = read_chunks(files).withColumn(
        "at", evaluate_once(positions.otherwise(array(*map(header_position, headers))))
    )
    values = (
        cast_field(get("record", col("at")[i]), dtype).alias(name)
        for i, (name, _, dtype) in enumerate(COLUMNS)
    )
    return explode_records(chunks).select("file_id", "file_name", "record_no", *values)
