"""Data quality checks on the inputs: raw cell profiling, control totals, spelling variants and source comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from demandloom.columns import DIMENSIONS, SERIES_KEYS, has_series_keys
from demandloom.functions.labels import normalize_name
from demandloom.functions.months import month_array_literal, month_index
from demandloom.functions.quantities import zero_if_missing, is_null_or_nan
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.panel import to_histories
from demandloom.operators.selection import filter_top_series, name_totals
from demandloom.operators.skew import SkewedKey
from demandloom.runtime import materialize
from demandloom.settings import ForecastSettings


def profile_cell_quality(raw_matrix: SeriesMatrix) -> DataFrame:
    """Count blank, zero, negative and fractional raw cells per month, and sum the kept and dropped volume.

    The cell counts only cover rows that have both series keys.
    """
    has_keys, qty = has_series_keys(), col("qty")
    cells = (
        raw_matrix.by_month()
        .withColumnRenamed("qty", "raw")
        .withColumn("qty", zero_if_missing("raw"))
    )
    counts = cells.groupBy("position").agg(
        count_if(has_keys & is_null_or_nan(col("raw"))).alias("blank_cells"),
        count_if(has_keys & (col("raw") == 0)).alias("zero_cells"),
        count_if(has_keys & (qty < 0)).alias("negative_cells"),
        count_if(has_keys & (qty != rint(qty))).alias("fractional_cells"),
        F.sum(when(has_keys, qty)).alias("kept_qty"),
        F.sum(when(~has_keys, qty)).alias("dropped_qty"),
    )
    calendar = raw_matrix.rows.sparkSession.tvf.posexplode(
        month_array_literal(raw_matrix.months)
    ).toDF("position", "month")
    return calendar.join(counts, "position", "left").drop("position").fillna(0)


def compute_control_totals(
    totals: DataFrame, month_count: int, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return a single row of control totals for what a run loads, drops, selects and will forecast.

    ``totals`` has the ``total_qty`` and ``row_count`` of each product-customer pair, including pairs with null keys.
    """
    totals = materialize(totals)
    series = totals.filter(has_series_keys())
    selected = filter_top_series(
        series, col("total_qty"), settings.top_products, settings.top_customers
    )
    tagged = totals.withColumn(
        "kind", when(has_series_keys(), "series").otherwise("dropped")
    ).unionByName(
        selected.select(lit("selected").alias("kind"), "total_qty"),
        allowMissingColumns=True,
    )

    def sum_for_kind(kind: str, column: str) -> Column:
        return zeroifnull(F.sum(when(col("kind") == kind, col(column))))

    series_count, selected_count = (
        count_if(col("kind") == kind) for kind in ("series", "selected")
    )
    return tagged.agg(
        zeroifnull(F.sum("row_count")).alias("sheet_rows"),
        sum_for_kind("dropped", "row_count").alias("dropped_rows"),
        series_count.alias("series_count"),
        (series_count * month_count).alias("panel_rows"),
        selected_count.alias("selected_series"),
        (selected_count * settings.horizon).alias("forecast_rows"),
        sum_for_kind("series", "total_qty").alias("total_qty"),
        sum_for_kind("selected", "total_qty").alias("selected_qty"),
    ).withColumn("selected_share", try_divide("selected_qty", "total_qty"))


def find_spelling_variants(totals: DataFrame) -> DataFrame:
    """Find names that differ only in case, whitespace or Unicode form.

    The variant with the highest volume is the canonical ``main_name``.
    """
    names = materialize(
        name_totals(totals).withColumn("folded", normalize_name("name"))
    )
    groups = names.groupBy("dimension", "folded").agg(
        F.min(struct(-col("total_qty"), "name"))["name"].alias("main_name"),
        count("*").cast("int").alias("variant_count"),
    )
    variant_groups = groups.filter(col("variant_count") > 1)
    variants = SkewedKey(names, "folded", "name").join(
        names, variant_groups, also_on=["dimension"]
    )
    return variants.select(
        "dimension", "name", "total_qty", "main_name", "variant_count"
    )


def canonicalize_names(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace each name listed by :func:`find_spelling_variants` with its ``main_name``."""
    canonical_df = df
    for (dimension, key), other_key in zip(DIMENSIONS.items(), reversed(SERIES_KEYS)):
        name_lookup = variants.filter(col("dimension") == dimension).select(
            col("name").alias(key), "main_name"
        )
        canonical_df = SkewedKey(df, key, other_key).join(
            canonical_df, name_lookup, "left"
        )
        canonical_df = canonical_df.withColumn(key, coalesce("main_name", key)).drop(
            "main_name"
        )
    return canonical_df


def compare_sources(matrix: SeriesMatrix, panel: DataFrame) -> DataFrame:
    """Compare the matrix's demand (``sheet_``) with an order feed panel (``feed_``) for each month of the matrix.

    ``mismatch`` is the sum of absolute differences per series divided by the sum of absolute quantities
    in both sources: 0 if they agree everywhere, and 1 if no series has demand in both.
    """
    overlapping_panel = panel.filter(
        month_index(col("month"), matrix.months).isNotNull()
    )
    feed = SeriesMatrix.from_histories(
        to_histories(overlapping_panel), matrix.months
    ).rows
    joined = matrix.rows.join(
        feed.withColumnRenamed("quantities", "feed_quantities"), SERIES_KEYS, "full"
    )
    sheet_qty, feed_qty = (
        zeroifnull(col(name)[col("position")])
        for name in ("quantities", "feed_quantities")
    )
    return (
        joined.select(
            "*",
            posexplode(month_array_literal(matrix.months)).alias("position", "month"),
        )
        .groupBy("month")
        .agg(
            F.sum(sheet_qty).alias("sheet_qty"),
            F.sum(feed_qty).alias("feed_qty"),
            count_if((sheet_qty != 0) & (feed_qty == 0)).alias("sheet_only_series"),
            count_if((sheet_qty == 0) & (feed_qty != 0)).alias("feed_only_series"),
            try_divide(
                F.sum(F.abs(sheet_qty - feed_qty)),
                F.sum(F.abs(sheet_qty) + F.abs(feed_qty)),
            ).alias("mismatch"),
        )
    )
