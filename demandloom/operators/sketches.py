"""Approximate distinct counts, quantiles and heavy hitters computed from mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from demandloom.columns import CUSTOMER, DIMENSIONS, SERIES_KEYS, PRODUCT
from demandloom.runtime import materialize

# A theta sketch of 2**14 hashes is exact up to that cardinality, and has a standard error of 0.8% beyond it.
SKETCH_SIZE_LOG2 = 14
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(order_lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct products, customers and series per month, per year and overall (``all``).

    Sketches are built once per month and merged for the longer periods. A sketch depends only on
    the set of keys, so duplicate order lines and row order do not affect the result.
    """
    keys_by_metric = {
        "product_count": [PRODUCT],
        "customer_count": [CUSTOMER],
        "series_count": SERIES_KEYS,
    }
    sketches = (
        theta_sketch_agg(xxhash64(*keys), SKETCH_SIZE_LOG2).alias(metric)
        for metric, keys in keys_by_metric.items()
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(metric, SKETCH_SIZE_LOG2)).alias(metric)
        for metric in keys_by_metric
    )
    monthly_sketches = order_lines.groupBy("month").agg(*sketches)
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*estimates)
    )


def estimate_demand_quantiles(panel: DataFrame) -> DataFrame:
    """Return the exact number of series with positive demand per month, and approximate quantiles of that demand."""
    estimates = percentile_approx("qty", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = (
        estimates[position].alias(name) for position, name in enumerate(QUANTILES)
    )
    return (
        panel.filter(col("qty") > 0)
        .groupBy("month")
        .agg(count("*").alias("active_count"), *quantile_cols)
    )


def find_heavy_hitters(
    order_lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find every product and customer with at least ``min_share`` of the positive volume.

    No name below ``min_share - max_error`` is returned, and ``estimated_qty`` underestimates by at most
    ``max_error`` of that volume. Each task keeps a fixed number of counters (Misra and Gries, 1982),
    regardless of cardinality.
    """
    positive_lines = order_lines.filter(col("qty") > 0).select(*SERIES_KEYS, "qty")
    capacity = math.ceil(1 / max_error)
    counters = positive_lines.mapInArrow(
        partial(_sketch_heavy_hitters, capacity),
        "dimension string, name string, qty double",
    )
    merged = materialize(
        counters.groupBy("dimension", "name").agg(F.sum("qty").alias("estimated_qty"))
    )
    total_volume = (
        merged.filter(col("dimension") == "total").select("estimated_qty").scalar()
    )
    return merged.filter(
        (col("dimension") != "total")
        & (col("estimated_qty") >= (min_share - max_error) * total_volume)
    )


def _sketch_heavy_hitters(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"name": pa.string(), "qty": pa.float64()})
    counters = dict.fromkeys(DIMENSIONS, schema.empty_table())
    total_volume = 0.0
    for batch in batches:
        total_volume += batch["qty"].to_numpy().sum()
        for dimension, key in DIMENSIONS.items():
            combined = pa.concat_tables(
                [
                    counters[dimension],
                    pa.table([batch[key], batch["qty"]], schema=schema),
                ]
            )
            sums = combined.group_by("name", use_threads=False).aggregate(
                [("qty", "sum")]
            )
            qty = sums["qty_sum"].to_numpy()
            if len(qty) > capacity:
                qty = qty - np.partition(qty, -capacity - 1)[-capacity - 1]
            counters[dimension] = pa.table([sums["name"], qty], schema=schema).filter(
                qty > 0
            )
    counters["total"] = pa.table([["all"], [total_volume]], schema=schema)
    for dimension, table in counters.items():
        yield from table.add_column(
            0, "dimension", pa.repeat(dimension, len(table))
        ).to_batches()
