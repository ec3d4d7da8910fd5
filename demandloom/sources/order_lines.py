"""Build order lines from the order feed or from normalised warehouse tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT, has_series_keys
from demandloom.functions.months import truncate_to_month
from demandloom.functions.quantities import zero_if_missing


def filter_valid_lines(feed_df: DataFrame) -> DataFrame:
    """Keep lines with both series keys and an order date, derive ``month`` and fill missing ``qty`` with 0.

    Redelivered lines are not deduplicated. Supports both batch and streaming DataFrames.
    """
    return feed_df.filter(has_series_keys() & col("ordered_at").isNotNull()).select(
        "line_id",
        *SERIES_KEYS,
        truncate_to_month("ordered_at").alias("month"),
        zero_if_missing("qty").alias("qty"),
        "booked_at",
    )


def deduplicate_lines(feed_df: DataFrame) -> DataFrame:
    """Return the valid lines, deduplicated, with columns ``product_name, customer_name, month, qty``."""
    # Lines sharing an id are duplicates. distinct() uses a hash aggregate; keeping the first row per id would sort.
    return filter_valid_lines(feed_df).drop("booked_at").distinct().drop("line_id")


def build_warehouse_lines(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Return lines ordered before ``cutoff_date``, using part brand as product and buyer nation as customer.

    Every join has the lines on one side and a base table on the other, so adaptive query execution
    can split partitions that are skewed by an order, part or buyer.
    """
    return (
        lineitem.join(part, col("l_partkey") == col("p_partkey"))
        .join(
            orders.filter(col("o_orderdate") < cutoff_date),
            col("l_orderkey") == col("o_orderkey"),
        )
        .join(customer, col("o_custkey") == col("c_custkey"))
        .join(nation, col("c_nationkey") == col("n_nationkey"))
        .filter(col("p_brand").isNotNull() & col("n_name").isNotNull())
        .select(
            col("p_brand").alias(PRODUCT),
            col("n_name").alias(CUSTOMER),
            truncate_to_month("o_orderdate").alias("month"),
            zero_if_missing("l_quantity").alias("qty"),
        )
    )
