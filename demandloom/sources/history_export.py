"""Export demand in the wide history CSV layout for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_overlap, col, expr, lit, when, year

from demandloom.columns import SERIES_KEYS
from demandloom.functions.months import LABEL_YEAR_RANGE, month_label
from demandloom.operators.matrix import SeriesMatrix
from demandloom.sources.folders import save_csv
from demandloom.sources.history_csv import MISSING_TOKENS, HistoryLayout

# No month limit, so an export of any width can be read back in full.
EXPORT_LAYOUT = HistoryLayout(max_months=None)


def export_rejection_reason() -> Column:
    """Return the reason a cell cannot be exported, or null if it can.

    A cell is rejected if a series key would be read back as missing, or its year as a different year.
    """
    key_rejection = when(
        arrays_overlap(array(*SERIES_KEYS), lit(MISSING_TOKENS)),
        "name_reads_as_missing",
    )
    return key_rejection.when(
        ~year("month").between(LABEL_YEAR_RANGE[0], LABEL_YEAR_RANGE[-1]),
        "year_has_no_label",
    )


def write_history_csv(matrix: SeriesMatrix, path: str) -> None:
    """Overwrite the export at ``path`` with one record per series.

    :func:`export_rejection_reason` must be null for every cell.
    """
    key_cols = (
        col(key).alias(header)
        for key, header in zip(SERIES_KEYS, EXPORT_LAYOUT.name_headers)
    )
    month_cols = (
        expr(f"quantities[{i}] AS `{month_label(month)}`")
        for i, month in enumerate(matrix.months)
    )
    save_csv(
        matrix.rows.select(
            *key_cols, lit(None).cast("string").alias("Notas"), *month_cols
        ),
        path,
    )
