"""Validation and upsert of revisions. A revision restates a series' total for a month; the latest takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from demandloom.columns import SERIES_KEYS, has_series_keys
from demandloom.functions.months import month_array_literal, parse_month_label
from demandloom.functions.quantities import zero_if_missing
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.panel import CELL_KEYS, to_histories


def _rejection_reason() -> Column:
    return when(~has_series_keys(), "missing_name").when(
        parse_month_label(col("month_label")).isNull(), "bad_label"
    )


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return revisions with both series keys and a valid label, parsing ``month`` and filling missing ``qty`` with 0."""
    month = parse_month_label(col("month_label")).alias("month")
    qty = zero_if_missing("qty").alias("qty")
    return revisions.filter(_rejection_reason().isNull()).select(
        *SERIES_KEYS, month, qty, "revision_id", "revised_at"
    )


def get_rejected_revisions(revisions: DataFrame) -> DataFrame:
    """Return the invalid revisions, deduplicated, with their rejection ``reason``."""
    return (
        revisions.withColumn("reason", _rejection_reason())
        .filter(col("reason").isNotNull())
        .distinct()
    )


def latest_per_cell(cells: DataFrame, *others: Column) -> DataFrame:
    """Return the latest row per cell by ``revised_at``, then ``revision_id``. Unrevised rows have the lowest priority."""
    latest = F.max(struct("revised_at", "revision_id", "qty"))
    fields = (latest[name].alias(name) for name in ("qty", "revision_id", "revised_at"))
    return cells.groupBy(CELL_KEYS).agg(*fields, *others)


def upsert_revisions(matrix: SeriesMatrix, latest_revisions: DataFrame) -> DataFrame:
    """Return the updated history of each series in ``latest_revisions``, with its count of ``changed_cells``.

    A cell counts as changed if it is new or its quantity differs from the one in ``matrix``.
    """
    updates = to_histories(latest_revisions).select(
        *SERIES_KEYS, map_from_arrays("months", "quantities").alias("revised")
    )
    original_months = when(
        col("quantities").isNotNull(), month_array_literal(matrix.months)
    ).otherwise(array())
    merged_quantities = transform(
        "months",
        lambda month: coalesce(try_element_at("revised", month), matrix.qty_in(month)),
    )
    changed_cells = map_filter(
        "revised", lambda month, qty: ~matrix.qty_in(month).eqNullSafe(qty)
    )
    return (
        updates.join(matrix.for_join(), SERIES_KEYS, "left")
        .withColumn("changed_cells", size(changed_cells))
        .withColumn(
            "months", sort_array(array_union(original_months, map_keys("revised")))
        )
        .withColumn("quantities", merged_quantities)
        .drop("revised")
    )
