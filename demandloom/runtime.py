"""Cluster runtime helpers: shared storage, parallelism and size checks."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="demandloom-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run of ``job``."""
    return f"{get_shared_folder(spark)}/demandloom/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Yield a path from :func:`new_work_folder` and delete it recursively on exit."""
    folder = new_work_folder(spark, job)
    try:
        yield folder
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def stage_to_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back, so downstream queries benefit from column pruning."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_work_folder(spark, "staged")
    )
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing them on each read."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Persist the DataFrames for the duration of the block, preserving their partitioning and lineage."""
    try:
        yield [df.persist() for df in frames]
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps in parallel threads to make use of otherwise idle cores."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def default_partition_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) or 0),
    )


def partition_count_for(
    spark: SparkSession, item_count: int, items_per_task: int
) -> int:
    """Return a partition count that uses every core and limits each task to about ``items_per_task`` items."""
    return max(default_partition_count(spark), math.ceil(item_count / items_per_task))


def has_few_files(rows: DataFrame) -> bool:
    """Return whether ``rows`` is read from too few files to keep half of the cores busy."""
    return (
        0
        < 2 * len(rows._jdf.inputFiles())
        < rows.sparkSession.sparkContext.defaultParallelism
    )


def spread(rows: DataFrame, *unique_keys: str | Column) -> DataFrame:
    """Hash-repartition rows evenly across all cores before expensive per-row work.

    Adaptive query execution sizes partitions by bytes, and would assign thousands of model fits to one core.
    """
    return rows.repartition(
        default_partition_count(rows.sparkSession), xxhash64(*unique_keys)
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return collected
