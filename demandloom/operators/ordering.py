"""Row numbers, running totals and exact quantiles over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, when, zeroifnull

from demandloom.runtime import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
    range_id: Column | None = None,
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each measure. A constant measure of 1 gives row numbers.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned by the sort
    order, each range is summed independently, and only the subtotals are combined. Pass ``range_id`` if
    an existing column increases with the sort order and splits the rows into task-sized ranges.
    """
    if range_id is None:
        df = df.repartitionByRange(*group_cols, *order_cols)
        range_id = spark_partition_id()
    # Range boundaries are sampled, so materialize to ensure that both sides of the join see the same ranges.
    ranged_df = materialize(df.withColumn("_range", range_id))
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals_df = ranged_df.groupBy(range_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in measures),
    )
    local_sums = {
        f"running_{name}": F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    running_totals = {
        name: col(name) + local_sum for name, local_sum in local_sums.items()
    }
    return (
        ranged_df.join(offsets_df, range_keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with ``count``, ``running_count`` and ``overall_count``."""
    counts_df = df.groupBy(*group_cols, value_col).count()
    return with_running_totals(
        counts_df, group_cols, [value_col], {"count": col("count")}
    )


def exact_quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`value_counts` output to the quantile at position ``probability * (n - 1)``, linearly interpolated."""
    position = probability * (col("overall_count") - 1)

    def value_at(index: Column) -> Column:
        return F.min(when(col("running_count") > index, col(value_col)))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
