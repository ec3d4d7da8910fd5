"""Streaming jobs that consume the order feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    last_day,
    lit,
    when,
    zeroifnull,
)

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.functions.quantities import floor_at_zero
from demandloom.operators.panel import CELL_KEYS, sum_by_month
from demandloom.operators.selection import (
    explode_dimensions,
    filter_top_series_by_totals,
)
from demandloom.runtime import persisted
from demandloom.settings import MIN_HISTORY, TOP_CUSTOMERS, TOP_PRODUCTS
from demandloom.sources.batch_tables import BatchTable, KeyedTable
from demandloom.sources.order_lines import filter_valid_lines
from demandloom.streaming.job import StreamJob


class OrderStream(StreamJob):
    """Base job that keeps valid order lines and deduplicates them by ``line_id``.

    There is no watermark, so late lines are always accepted and late duplicates are always dropped.
    """

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        lines_df = self.narrow(filter_valid_lines(feed_df))
        return lines_df.mapInArrow(
            _deduplicate_locally, lines_df.schema
        ).dropDuplicates(["line_id"])

    def narrow(self, lines_df: DataFrame) -> DataFrame:
        """Prune data that :meth:`store` does not use before the shuffle.

        Spark cannot push column pruning from ``foreachBatch`` into the streaming plan.
        """
        return lines_df


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``line_id`` before the shuffle.

    Streaming deduplication only runs after the shuffle, so a repeatedly redelivered line would overload one task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["line_id"].to_numpy(), return_index=True)[1])


class MonthlyDemand(OrderStream):
    """Maintain monthly ``qty``, ``line_count`` and ``last_booked`` per series. Late lines update their order month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.demand = KeyedTable(
            spark, f"{folder}/monthly_demand", CELL_KEYS, self._combine
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.demand.upsert(
            batch_df.withColumns(
                {"line_count": lit(1), "last_booked": col("booked_at")}
            ),
            batch_name,
        )

    def computes_once(self, batch_name: str) -> bool:
        return not self.demand.has(batch_name)

    def read(self) -> DataFrame:
        return self.demand.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return sum_by_month(
            df,
            F.sum("line_count").alias("line_count"),
            F.max("last_booked").alias("last_booked"),
        )


class MonthClose(OrderStream):
    """Maintain each customer's monthly volume booked before and after month close, and the ``late_lines`` table.

    A month closes at the start of day ``closing_day`` of the next month. Lateness is based on booking time rather
    than arrival time, so the result does not depend on feed order. The single-row ``last_booked`` table
    determines which months are closed without a second scan of the monthly table.
    """

    def __init__(self, spark: SparkSession, folder: str, closing_day: int = 6) -> None:
        super().__init__(spark, folder)
        self.closing_day = closing_day
        self.months = KeyedTable(
            spark, f"{folder}/customer_months", [CUSTOMER, "month"], self._combine
        )
        self.late_lines = BatchTable(spark, f"{folder}/late_lines")
        self.last_booked = KeyedTable(spark, f"{folder}/last_booked", [])

    def narrow(self, lines_df: DataFrame) -> DataFrame:
        """Null out the product of on-time lines, since it is only stored for late lines."""
        return lines_df.withColumn(PRODUCT, when(self._is_late(), col(PRODUCT)))

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        is_late = self._is_late()
        lateness_cols = {
            "on_time_qty": when(is_late, 0.0).otherwise(col("qty")),
            "late_qty": when(is_late, col("qty")).otherwise(0.0),
            "late_lines": is_late.cast("int"),
        }
        with persisted(batch_df):
            last_booked_df = self._last_booked_with(batch_df)
            self.late_lines.append(batch_df.filter(is_late), batch_name)
            self.months.upsert(batch_df.withColumns(lateness_cols), batch_name)
            self.last_booked.replace(last_booked_df, batch_name)

    def computes_once(self, batch_name: str) -> bool:
        return not self.months.has(batch_name)

    def read(self) -> DataFrame:
        batch_name = self.last_booked.last_name()
        months_df = self.months.read()
        # ``last_booked`` lags behind the monthly table until the batch's final write completes.
        is_current = batch_name == self.months.last_name()
        last_booked_df = (
            self.last_booked.read_batch(batch_name)
            if is_current
            else months_df.select(F.max("booked_at"))
        )
        return months_df.withColumn(
            "is_closed", last_booked_df.scalar() >= self._closing_time()
        ).drop("booked_at")

    def _last_booked_with(self, batch_df: DataFrame) -> DataFrame:
        """Return the maximum ``booked_at`` across this batch and the stored data."""
        source_table = (
            self.last_booked
            if self.last_booked.last_name() == self.months.last_name()
            else self.months
        )
        bookings_df = batch_df.select("booked_at")
        if source_table.exists():
            bookings_df = bookings_df.union(source_table.read().select("booked_at"))
        return bookings_df.select(F.max("booked_at").alias("booked_at"))

    def _is_late(self) -> Column:
        return col("booked_at") >= self._closing_time()

    def _closing_time(self) -> Column:
        return date_add(last_day("month"), self.closing_day).cast("timestamp_ntz")

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("on_time_qty", "late_qty", "late_lines")
        )
        return df.groupBy(CUSTOMER, "month").agg(
            *sums, F.max("booked_at").alias("booked_at")
        )


class TopSeries(OrderStream):
    """Maintain the series of the top products and top customers, flagging those with enough history to train.

    Monthly demand is stored for all series, since returns can lower a total and move any series into the selection.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_products: int = TOP_PRODUCTS,
        top_customers: int = TOP_CUSTOMERS,
        min_history: int = MIN_HISTORY,
    ) -> None:
        super().__init__(spark, folder)
        self.top_products = top_products
        self.top_customers = top_customers
        self.min_history = min_history
        self.demand = KeyedTable(
            spark, f"{folder}/monthly_demand", CELL_KEYS, sum_by_month
        )
        self.totals = KeyedTable(
            spark, f"{folder}/name_totals", ["dimension", "name"], self._sum_totals
        )
        self.selection = KeyedTable(spark, f"{folder}/selection", SERIES_KEYS)

    def narrow(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.drop("booked_at")

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        with persisted(sum_by_month(batch_df)) as (monthly_df,):
            demand_df = self._demand_with(monthly_df, batch_name)
            self.demand.upsert(monthly_df, batch_name, is_combined=True)
            self.totals.upsert(
                explode_dimensions(monthly_df, col("qty").alias("total_qty")),
                batch_name,
            )
            selected_df = (
                filter_top_series_by_totals(
                    demand_df, self.totals.read(), self.top_products, self.top_customers
                )
                .groupBy(*SERIES_KEYS, "product_rank", "customer_rank")
                .agg(
                    F.sum("qty").alias("total_qty"),
                    count_if(col("qty") != 0).cast("int").alias("active_months"),
                )
                .withColumn("is_trainable", col("active_months") >= self.min_history)
            )
            self.selection.replace(selected_df, batch_name)

    def computes_once(self, batch_name: str) -> bool:
        return not self.demand.has(batch_name)

    def read(self) -> DataFrame:
        return self.selection.read()

    def _demand_with(self, monthly_df: DataFrame, batch_name: str) -> DataFrame:
        """Return the demand including this batch. Call before the upsert to avoid reading ``monthly_df`` back."""
        if not self.demand.exists():
            return monthly_df
        stored_df = self.demand.read()
        return (
            stored_df
            if self.demand.has(batch_name)
            else sum_by_month(stored_df.unionByName(monthly_df))
        )

    @staticmethod
    def _sum_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("dimension", "name").agg(
            F.sum("total_qty").alias("total_qty")
        )


class ForecastConsumption(OrderStream):
    """Track how much of each planned ``forecast`` has been ordered.

    ``plan`` has one row per series and ``month``. It is snapshotted on the first batch and never updated.
    Order lines with no matching plan row are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, plan: DataFrame) -> None:
        super().__init__(spark, folder)
        self.plan = plan
        self.fixed_plan = BatchTable(spark, f"{folder}/plan")
        self.consumption = KeyedTable(
            spark, f"{folder}/consumption", CELL_KEYS, self._combine
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.fixed_plan.append(self.plan.select(*CELL_KEYS, "forecast"), "plan")
        ordered_df = batch_df.groupBy(CELL_KEYS).agg(F.sum("qty").alias("ordered_qty"))
        join_type = "inner" if self.consumption.exists() else "right"
        self.consumption.upsert(
            ordered_df.join(self.fixed_plan.read(), CELL_KEYS, join_type), batch_name
        )

    def read(self) -> DataFrame:
        return self.consumption.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        forecast = F.max("forecast")
        ordered_qty = zeroifnull(F.sum("ordered_qty"))
        return df.groupBy(CELL_KEYS).agg(
            forecast.alias("forecast"),
            ordered_qty.alias("ordered_qty"),
            floor_at_zero(forecast - ordered_qty).alias("remaining_qty"),
            (ordered_qty > forecast).alias("is_exceeded"),
        )
