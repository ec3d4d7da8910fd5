"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, max_by, struct

from demandloom.runtime import (
    has_few_files,
    scratch_folder,
    stage_to_parquet,
    default_partition_count,
)

MAX_BROADCAST_IDS = 200_000

# With long texts, Spark's defaults use hundreds of megabytes of off-heap memory: 64 MB Arrow batches on both sides
# of a Python UDF, plus a buffer the size of a column chunk in every thread that has performed a vectored read.
OFF_HEAP_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "parquet.hadoop.vectored.io.enabled": "false",
}

_DROP_USED_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet in shared storage and reads it back.

    Materialized results survive executor loss, and downstream reads benefit from column pruning.
    The tables are written to a new directory, which is deleted when the context exits.
    """
    with scratch_folder(spark, job) as scratch_dir:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup(spark):
                return stage_to_parquet(rows, scratch_dir)

        yield store


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. Without it, the files stay on disk until a later garbage collection."""
    previous_value = spark.conf.get(_DROP_USED_SHUFFLES)
    spark.conf.set(_DROP_USED_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_USED_SHUFFLES, previous_value)


def deduplicate_by_key(rows: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_cols`` values for each key.

    The duplicate check reads only the key column, so the other columns are not shuffled if keys are already unique.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return rows
    return (
        rows.groupBy(key)
        .agg(max_by(struct("*"), struct(*order_cols)).alias("row"))
        .select("row.*")
    )


def prepare_for_python_udf(rows: DataFrame) -> DataFrame:
    """Configure small Arrow batches for a Python UDF, and repartition if the scan would leave most cores idle.

    :data:`OFF_HEAP_DEFAULTS` are applied only where the session has no value. They are not restored afterwards,
    because Spark reads them at execution time.
    """
    spark = rows.sparkSession
    for key, value in OFF_HEAP_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return (
        rows.repartition(default_partition_count(spark))
        if has_few_files(rows)
        else rows
    )


def join_on_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join on the first column of the narrow, materialized ``ids``, broadcasting it if small to avoid a shuffle."""
    should_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return rows.join(broadcast(ids) if should_broadcast else ids, ids.columns[0], how)
