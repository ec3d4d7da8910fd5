"""Volume ranking of products and customers, and selection of the series to forecast.

Rankings are by total quantity descending, with ties broken by name ascending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from demandloom.columns import CUSTOMER, DIMENSIONS, SERIES_KEYS, PRODUCT
from demandloom.functions.quantities import active_months
from demandloom.operators.ordering import with_running_totals
from demandloom.runtime import materialize
from demandloom.settings import MIN_HISTORY, TOP_CUSTOMERS, TOP_PRODUCTS

# Top-N lists up to this length are broadcast or inlined; longer ones use range-partitioned ranking and a shuffle join.
MAX_LISTED_NAMES = 500


def explode_dimensions(rows: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Explode each row into two ``dimension`` and ``name`` rows, one for its product and one for its customer."""
    name_structs = (
        struct(lit(dimension).alias("dimension"), col(key).alias("name"))
        for dimension, key in DIMENSIONS.items()
    )
    return rows.select(inline(array(*name_structs)), *extra_cols)


def name_totals(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Roll up series totals to a ``total_qty`` and ``series_count`` for every product and customer."""
    grouped = explode_dimensions(totals, *within, "total_qty").groupBy(
        *within, "dimension", "name"
    )
    return grouped.agg(
        F.sum("total_qty").alias("total_qty"), F.count("*").alias("series_count")
    )


def sum_volume_by_name(
    rows: DataFrame, volume: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``volume`` into ``total_qty`` by ``dimension`` and ``name``, from rows at any grain with both series keys."""
    exploded = explode_dimensions(rows, *within, volume.alias("total_qty"))
    return exploded.groupBy(*within, "dimension", "name").agg(
        F.sum("total_qty").alias("total_qty")
    )


def filter_top_series(
    rows: DataFrame,
    volume: Column,
    top_products: int | None = TOP_PRODUCTS,
    top_customers: int | None = TOP_CUSTOMERS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep rows with both a top product and a top customer, adding ``product_rank`` and ``customer_rank``.

    Both rankings sum ``volume`` over all rows, so they are independent. A limit of ``None`` keeps every
    name. ``within`` lists columns, such as a cutoff, that partition the ranking.
    """
    return filter_top_series_by_totals(
        rows,
        sum_volume_by_name(rows, volume, within),
        top_products,
        top_customers,
        within,
    )


def filter_top_series_by_totals(
    rows: DataFrame,
    totals: DataFrame,
    top_products: int | None,
    top_customers: int | None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Filter like :func:`filter_top_series`, using a precomputed ``total_qty`` per ``dimension`` and ``name``.

    A short top-N list becomes an ``IN`` predicate, which Spark pushes down to the scan, ahead of any unpivot.
    """
    counts = {
        dim: count
        for dim, count in zip(DIMENSIONS, (top_products, top_customers))
        if count is not None
    }
    if not counts:
        return rows
    top_names = top_names_per_dimension(totals, max(counts.values()), within)
    if within or max(counts.values()) > MAX_LISTED_NAMES:
        return _join_top_names(rows, materialize(top_names), counts, within)

    top_name_rows = sorted(top_names.select("rank", "dimension", "name").collect())
    for dimension, count in counts.items():
        key = col(DIMENSIONS[dimension])
        names = [name for _, dim, name in top_name_rows if dim == dimension][:count]
        rank = array_position(lit(names), key).cast("int")
        rows = rows.filter(key.isin(names)).withColumn(f"{dimension}_rank", rank)
    return rows


def top_names_per_dimension(
    totals: DataFrame, count: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` names per dimension with their ``rank``, without sorting all names in a single task."""
    partition_cols = [*within, "dimension"]
    order_cols = [desc("total_qty"), "name"]
    if count <= MAX_LISTED_NAMES:
        # With a small rank limit, Spark's window group limit keeps only each task's top names before the shuffle.
        ranked = totals.withColumn(
            "rank",
            row_number().over(Window.partitionBy(partition_cols).orderBy(order_cols)),
        )
    else:
        ranked = with_running_totals(
            totals, partition_cols, order_cols, {"rank": lit(1)}
        ).withColumnRenamed("running_rank", "rank")
    return ranked.filter(col("rank") <= count).select(
        *totals.columns, col("rank").cast("int")
    )


def _join_top_names(
    rows: DataFrame,
    top_names: DataFrame,
    counts: Mapping[str, int],
    within: Sequence[str],
) -> DataFrame:
    should_broadcast = top_names.count() <= MAX_LISTED_NAMES
    for dimension, count in counts.items():
        key = DIMENSIONS[dimension]
        rank_lookup = top_names.filter(
            (col("dimension") == dimension) & (col("rank") <= count)
        )
        rank_lookup = rank_lookup.select(
            *within, col("name").alias(key), col("rank").alias(f"{dimension}_rank")
        )
        rows = rows.join(
            broadcast(rank_lookup) if should_broadcast else rank_lookup, [*within, key]
        )
    return rows


def rank_names(
    totals: DataFrame,
    top_products: int = TOP_PRODUCTS,
    top_customers: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Rank all products and all customers by volume, with the cumulative share of volume at each rank."""
    measures = {"rank": lit(1), "qty": col("total_qty")}
    ranked = with_running_totals(
        name_totals(totals), ["dimension"], [desc("total_qty"), "name"], measures
    )
    rank_limit = when(col("dimension") == "product", top_products).otherwise(
        top_customers
    )
    return ranked.select(
        "dimension",
        "name",
        "total_qty",
        "series_count",
        col("running_rank").alias("volume_rank"),
        (col("running_rank") <= rank_limit).alias("is_top"),
        try_divide("running_qty", "overall_qty").alias("cumulative_share"),
    )


def rank_customers_per_product(
    totals: DataFrame, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top ``count`` customers of each product, with their share of the product's volume."""
    rank = row_number().over(
        Window.partitionBy(PRODUCT).orderBy(desc("total_qty"), CUSTOMER)
    )
    top_series = totals.withColumn("customer_rank", rank).filter(
        col("customer_rank") <= count
    )
    product_totals = totals.groupBy(PRODUCT).agg(
        F.sum("total_qty").alias("product_qty")
    )
    share = try_divide("total_qty", "product_qty").alias("product_share")
    return top_series.join(product_totals, PRODUCT).select(
        *SERIES_KEYS, "total_qty", "customer_rank", share
    )


def filter_trainable_series(
    series: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Keep series with at least ``min_history`` non-zero ``quantities``, adding that count as ``active_months``."""
    return series.withColumn("active_months", active_months("quantities")).filter(
        col("active_months") >= min_history
    )
