"""Dirty and empty copies of the test tables for edge-case testing. All names added here are synthetic."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAME_COLUMNS = ["product_name", "customer_name"]

# For each table, the columns that may be null.
NULLABLE_COLUMNS = {
    "order_sheet": [*NAME_COLUMNS, "m2019_01", "m2024_12", "m2025_09"],
    "order_lines": [*NAME_COLUMNS, "ordered_at", "qty"],
    "manual_lines": [*NAME_COLUMNS, "ordered_at", "qty"],
    "supply_terms": [],
    "cell_revisions": [*NAME_COLUMNS, "month_label", "qty"],
    "forecast_archive": ["forecast", "cluster_group"],
    "member_forecasts": ["yhat", "failure"],
    "holiday_dates": [],
    "lineitem": ["l_partkey", "l_quantity"],
    "segment_labels": [],
    "history_files": [],
    "forecast_files": [],
    "orders": ["o_custkey", "o_orderdate"],
    "part": ["p_brand"],
    "customer": ["c_nationkey"],
    "nation": [],
}
UNIQUE_ROW_TABLES = {
    "segment_labels",
    "supply_terms",
    "history_files",
    "forecast_files",
}
UNIQUE_ROW_TABLES |= {"orders", "part", "customer", "nation"}

EDGE_CASE_NAMES = [
    "",
    " ",
    "NA",
    "#1",
    'a,"b"\\',
    "two\r\nlines",
    "\N{FULLWIDTH TILDE}",
    "\N{NUT AND BOLT}",
    "Ñu",
    "ñu ",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(7)
    member_forecasts = pq.read_table(f"{source_dir}/member_forecasts.parquet")
    replacements = {
        key: dict(
            zip(sorted(set(member_forecasts[key].to_pylist()))[1:], EDGE_CASE_NAMES[:6])
        )
        for key in NAME_COLUMNS
    }
    labelled_products = pq.read_table(f"{source_dir}/segment_labels.parquet")[
        "product_name"
    ].to_pylist()
    replacements["product_name"] |= dict(
        zip(
            sorted(set(labelled_products) - set(replacements["product_name"])),
            EDGE_CASE_NAMES[6:],
        )
    )

    for table_name, nullable_columns in NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            row.update(
                {
                    key: replacements[key].get(row[key], row[key])
                    for key in NAME_COLUMNS
                    if key in row
                }
            )
            # Pick the values to null out by hashing the row, so that duplicate rows stay identical.
            row.update(
                {
                    column: None
                    for column in nullable_columns
                    if zlib.crc32(f"{column}{row}".encode()) % 25 == 0
                }
            )
        if table_name not in UNIQUE_ROW_TABLES:
            rows += [row for row in rows if rng.random() < 0.1]
            rows += [
                next(
                    row
                    for row in rows
                    if all(row.get(key, "") is not None for key in NAME_COLUMNS)
                )
            ] * (len(rows) // 2)
        shuffled_rows = [rows[i] for i in rng.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled_rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for table_name in NULLABLE_COLUMNS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{table_name}.parquet").empty_table(),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
