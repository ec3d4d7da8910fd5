"""Parse wide-format CSV order histories: two key columns (product, customer) and one quantity column per month."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    get,
    isnan,
    least,
    lit,
    min_by,
    nanvl,
    octet_length,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from demandloom.columns import SERIES_KEYS, has_series_keys
from demandloom.functions.evaluation import evaluate_once
from demandloom.functions.months import MONTH_LABEL_PATTERN, parse_month_label
from demandloom.functions.quantities import array_sum, zero_if_missing
from demandloom.operators.panel import sum_by_month
from demandloom.runtime import materialize, stage_to_parquet, partition_count_for
from demandloom.sources.csv_records import explode_records, header_position, read_chunks

# Strings treated as null in both key columns and month cells.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"]
DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

ACCEPTED = "ok"

# Validation errors of rejected files use a broadcast join up to about this size, and a shuffle join above it.
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FAULT = 64

# A task holds every cell it aggregates in memory, including keys, so the partition count scales with the cell count.
CELLS_PER_TASK = 500_000
# The same applies to the per-file reconciliation, which holds the keys and totals of each record.
RECORDS_PER_TASK = 100_000


@dataclass(frozen=True)
class HistoryLayout:
    """The key column headers and the zero-based range of column positions that may hold months.

    If ``max_months`` is ``None``, the range includes every column from ``first_month_position`` onward.
    """

    product_header: str = "Producto_Descripcion"
    customer_header: str = "Cliente_Descripcion"
    first_month_position: int = 3
    max_months: int | None = 81

    @property
    def name_headers(self) -> list[str]:
        return [self.product_header, self.customer_header]


class HistoryUploads:
    """History files, parsed once and staged under ``folder``. Any validation error rejects the entire file.

    ``rejected_count`` is the number of rejected files. ``cut_count`` is the number of truncated files, which have
    months beyond the layout's range.
    """

    def __init__(
        self,
        files: DataFrame,
        layout: HistoryLayout = HistoryLayout(),
        folder: str | None = None,
    ) -> None:
        self._files = files
        self._layout = layout
        self._chunks = stage_to_parquet(_parse(files, layout), folder)
        self._verdicts = materialize(_verdicts(self._chunks))
        is_rejected = col("status") != ACCEPTED
        summary = self._verdicts.select(
            count_if(is_rejected),
            count_if("is_cut"),
            zeroifnull(F.max(when(~is_rejected, col("month_positions")))),
            zeroifnull(
                F.sum(when(~is_rejected, col("record_count") * col("month_columns")))
            ),
            zeroifnull(F.sum(when(~is_rejected, col("record_count")))),
            zeroifnull(F.sum(octet_length("bad_value"))),
        ).first()
        self.rejected_count, self.cut_count, *sizes, bad_value_bytes = summary
        self._month_positions, self._cell_count, self._record_count = sizes
        errors = self._verdicts.filter(is_rejected).select(
            "file_id", col("status").alias("reason"), "bad_value"
        )
        can_broadcast = (
            self.rejected_count * _BYTES_PER_FAULT + bad_value_bytes
            <= MAX_BROADCAST_BYTES
        )
        self._faults = broadcast(errors) if can_broadcast else errors

    def rejected(self) -> DataFrame:
        """Return the original row of each rejected file, with the ``reason`` and any ``bad_value``."""
        return (self._files if self.rejected_count else self._files.limit(0)).join(
            self._faults, "file_id"
        )

    def cells(self) -> DataFrame:
        """Unpivot the month range of accepted files to one row per cell, with its source file, record and column."""
        offset = col("offset")
        return (
            self._records()
            .select("*", posexplode("months").alias("offset", "month"))
            .select(
                "file_id",
                "record_no",
                (offset + self._layout.first_month_position).alias("column_no"),
                *SERIES_KEYS,
                get("labels", offset).alias("month_label"),
                "month",
                nanvl(get("values", offset), lit(None)).alias("qty"),
            )
        )

    def demand(self) -> DataFrame:
        """Return the cells that have both series keys and a month, filling null ``qty`` with 0."""
        valid_cells = self.cells().filter(has_series_keys() & col("month").isNotNull())
        return valid_cells.select(*SERIES_KEYS, "month", zeroifnull("qty").alias("qty"))

    def record_totals(self, cutoff: date) -> DataFrame:
        """Return ``total_qty`` before ``cutoff`` for each record with both series keys and a month in that period."""
        quantities = zip_with(
            "months", "values", lambda month, qty: zeroifnull(when(month < cutoff, qty))
        )
        valid_records = self._records().filter(
            has_series_keys() & (array_min("months") < cutoff)
        )
        return valid_records.withColumn(
            "total_qty", evaluate_once(array_sum(quantities))
        ).select(*SERIES_KEYS, "total_qty")

    def panel(self) -> DataFrame:
        """Sum :meth:`demand` by series and month, adding ``file_count`` and ``last_received`` to each row.

        Records are shuffled in wide format, which moves a tenth of the bytes that exploded cells would.
        Aggregation follows the shuffle, as a task scanning compressed records sees too many series to hold in memory.
        """

        def aggregate_by_layout(df: DataFrame) -> DataFrame:
            sums = ", ".join(
                f"sum(coalesce(get(values, {i}), 0D))"
                for i in range(self._month_positions or 1)
            )
            return df.groupBy(*SERIES_KEYS, "months").agg(
                expr(f"array({sums})").alias("values"),
                count_distinct("file_id").alias("files"),
                F.min("file_id").alias("file_id"),
                F.max("received_at").alias("received_at"),
            )

        valid_records = self._records().filter(
            has_series_keys() & (col("month_columns") > 0)
        )
        values = F.slice("values", 1, size("months")).alias("values")
        records = valid_records.select(
            *SERIES_KEYS,
            "months",
            values,
            lit(1).alias("files"),
            "file_id",
            "received_at",
        )
        row_number_in_file = row_number().over(
            Window.partitionBy(*SERIES_KEYS, "file_id").orderBy("files")
        )
        cells = (
            self._reduce_dominant(records, aggregate_by_layout)
            .repartition(
                partition_count_for(
                    records.sparkSession, self._cell_count, CELLS_PER_TASK
                ),
                *SERIES_KEYS,
            )
            .withColumn("files", when(row_number_in_file == 1, col("files")))
            .select("*", posexplode("months").alias("offset", "month"))
            .filter(col("month").isNotNull())
            .withColumn("qty", zeroifnull(get("values", col("offset"))))
        )
        # Count a file only once even if it has duplicate months, such as 23-Jan and 23-JAN.
        is_first_occurrence = (
            array_position("months", col("month")) == col("offset") + 1
        )
        file_count = F.sum(when(is_first_occurrence, col("files")))
        return sum_by_month(
            cells,
            file_count.alias("file_count"),
            F.max("received_at").alias("last_received"),
        )

    def account(self) -> DataFrame:
        """Return a per-file reconciliation: ``status`` and, if accepted, ``panel_rows`` and a quantity breakdown.

        Quantities are split into ``loaded_qty``, ``nameless_qty`` (a series key is missing), ``overflow_qty`` (the
        month is beyond the layout's range) and ``unlabelled_qty`` (the header is not a month, or is a duplicate).
        """

        def sum_for_role(role: str) -> Column:
            cells = zip_with(
                "roles",
                "values",
                lambda cell_role, qty: when(
                    cell_role == role, zero_if_missing(qty)
                ).otherwise(0),
            )
            return array_sum(cells).alias(role)

        def aggregate_by_series(df: DataFrame) -> DataFrame:
            return df.groupBy("file_id", *SERIES_KEYS, "month_count").agg(
                *(F.sum(role).alias(role) for role in roles)
            )

        roles = ("month", "overflow", "other")
        month_count = size(array_distinct(array_compact("months"))).alias("month_count")
        totals = self._records().select(
            "file_id", *SERIES_KEYS, month_count, *map(sum_for_role, roles)
        )
        num_partitions = partition_count_for(
            totals.sparkSession, self._record_count, RECORDS_PER_TASK
        )
        series_totals = aggregate_by_series(
            self._reduce_dominant(totals, aggregate_by_series).repartition(
                num_partitions, "file_id", *SERIES_KEYS
            )
        )
        measures = {
            "panel_rows": when(has_series_keys(), col("month_count")),
            "loaded_qty": when(has_series_keys(), col("month")),
            "nameless_qty": when(~has_series_keys(), col("month")),
            "overflow_qty": col("overflow"),
            "unlabelled_qty": col("other"),
        }
        file_totals = series_totals.groupBy("file_id").agg(
            *(F.sum(value).alias(name) for name, value in measures.items())
        )
        accepted_measures = (
            when(col("status") == ACCEPTED, zeroifnull(name)).alias(name)
            for name in measures
        )
        return self._verdicts.join(file_totals, "file_id", "left").select(
            "file_id", "file_name", "status", *accepted_measures
        )

    def _accepted(self) -> DataFrame:
        return (
            self._chunks.join(self._faults, "file_id", "left_anti")
            if self.rejected_count
            else self._chunks
        )

    def _records(self) -> DataFrame:
        return explode_records(self._accepted()).select("*", "record.*")

    def _reduce_dominant(
        self, records: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate the records of skewed series so that shuffling by series key does not overload any task."""
        if not self._dominant_series:
            return records
        is_skewed = _series_hash(*SERIES_KEYS).isin(self._dominant_series)
        return records.filter(~is_skewed).unionByName(
            aggregate(records.filter(is_skewed))
        )

    @cached_property
    def _dominant_series(self) -> list[int]:
        """Hashes of the skewed series, each with over ``CELLS_PER_TASK`` cells. Bounded by the number of tasks."""
        if self._cell_count <= CELLS_PER_TASK:
            return []
        hashes = zip_with(*(f"records.{key}" for key in SERIES_KEYS), _series_hash)
        records = self._accepted().select(
            explode(hashes).alias("series"), "month_columns"
        )
        cell_counts = records.groupBy("series").agg(
            F.sum("month_columns").alias("cells")
        )
        return [
            row["series"]
            for row in cell_counts.filter(col("cells") > CELLS_PER_TASK).collect()
        ]


def audit_files(files: DataFrame, layout: HistoryLayout = HistoryLayout()) -> DataFrame:
    """Return one row per file with its encoding, record count, column counts and validation ``status``.

    The status is the first match among ``empty``, ``missing_key`` (a key column is missing),
    ``long_record`` (more fields than the header), ``bad_number`` and ``ok``.
    """
    return _verdicts(_parse(files, layout)).drop("is_cut", "month_positions")


def _series_hash(product: Column | str, customer: Column | str) -> Column:
    return xxhash64(product, customer)


def _parse(files: DataFrame, layout: HistoryLayout) -> DataFrame:
    """Parse files into record chunks, with validation results and the role of each column from the first month on.

    In a record's ``values``, missing cells are null and non-numeric cells are NaN.
    """
    header = col("header")
    first_position = layout.first_month_position
    month_limit = size(header) if layout.max_months is None else lit(layout.max_months)

    def slice_data_cells(fields: Column) -> Column:
        return F.slice(fields, first_position + 1, size(fields))

    def classify_column(label: Column, offset: Column) -> Column:
        # A duplicate header indicates a different measure, such as units invoiced, so only the first is used.
        return (
            when(array_position(header, label) <= first_position + offset, "other")
            .when(label.isin(layout.name_headers), "name")
            .when(~label.rlike(MONTH_LABEL_PATTERN), "other")
            .when(offset < month_limit, "month")
            .otherwise("overflow")
        )

    def parse_month(label: Column, offset: Column) -> Column:
        return when(col("roles")[offset] == "month", parse_month_label(label))

    def parse_number(cell: Column) -> Column:
        return when(cell.rlike(DECIMAL_NUMBER), cell.cast("double")).when(
            ~cell.isin(MISSING_TOKENS), math.nan
        )

    def parse_record(fields: Column) -> Column:
        raw_keys = (get(fields, header_position(name)) for name in layout.name_headers)
        key_columns = (
            when(~value.isin(MISSING_TOKENS), value).alias(key)
            for value, key in zip(raw_keys, SERIES_KEYS)
        )
        return struct(
            *key_columns,
            transform(slice_data_cells(fields), parse_number).alias("values"),
        )

    def find_first_invalid_cell(fields: Column, values: Column) -> Column:
        invalid_cells = F.filter(
            slice_data_cells(fields),
            lambda _, i: isnan(values[i]) & get("months", i).isNotNull(),
        )
        return when(array_contains(values, math.nan), get(invalid_cells, 0))

    validation_columns = {
        "has_header": size(header) > 0,
        "has_names": least(*map(header_position, layout.name_headers)) >= 0,
        "data_columns": size("roles"),
        "month_positions": size("months"),
        "month_columns": size(array_compact("months")),
        "is_cut": array_contains("roles", "overflow"),
        "record_count": size("fields"),
        "has_long_record": exists("fields", lambda fields: size(fields) > size(header)),
        "bad_value": get(
            array_compact(
                zip_with("fields", "records.values", find_first_invalid_cell)
            ),
            0,
        ),
    }
    return (
        read_chunks(files)
        .withColumnRenamed("records", "fields")
        .withColumn(
            "roles", evaluate_once(transform(slice_data_cells(header), classify_column))
        )
        .withColumn("labels", F.slice(header, first_position + 1, month_limit))
        .withColumn("months", evaluate_once(transform("labels", parse_month)))
        .withColumn("records", evaluate_once(transform("fields", parse_record)))
        .withColumns(validation_columns)
        .drop("header", "fields")
    )


def _verdicts(chunks: DataFrame) -> DataFrame:
    status = (
        when(~col("has_header"), "empty")
        .when(~col("has_names"), "missing_key")
        .when(col("has_long_record"), "long_record")
        .when(col("first_bad").isNotNull(), "bad_number")
        .otherwise(ACCEPTED)
    )
    header_metadata_columns = [
        "has_header",
        "has_names",
        "data_columns",
        "month_positions",
        "month_columns",
        "is_cut",
    ]
    return (
        chunks.groupBy("file_id", "file_name", "encoding", *header_metadata_columns)
        .agg(
            F.sum("record_count").alias("record_count"),
            bool_or("has_long_record").alias("has_long_record"),
            min_by(
                "bad_value", when(col("bad_value").isNotNull(), col("first_record"))
            ).alias("first_bad"),
        )
        .select(
            "file_id",
            "file_name",
            "encoding",
            "record_count",
            "month_columns",
            (col("data_columns") - col("month_columns")).alias("ignored_columns"),
            status.alias("status"),
            when(status == "bad_number", col("first_bad")).alias("bad_value"),
            "is_cut",
            "month_positions",
        )
    )
