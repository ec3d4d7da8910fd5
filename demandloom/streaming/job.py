"""Base class for streaming jobs: output folder, checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandloom.runtime import (
    SHUFFLE_PARTITIONS_KEY,
    persisted,
    default_partition_count,
)
from demandloom.sources.folders import entries

log = logging.getLogger(__name__)

# State never expires, so use RocksDB to keep it on disk rather than in the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Incrementally update the tables in ``folder`` from a stream. Restart with the same folder to resume.

    After a restart, Spark replays an uncommitted batch with the same batch id and rows. Table writes
    are idempotent: each is tagged with the batch id and skipped if that batch was already written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful ones."""
        return feed_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of prepared rows to the tables."""

    def computes_once(self, batch_name: str) -> bool:
        """Return whether :meth:`store` evaluates every row of this batch exactly once.

        If not, the batch is cached before it is passed to :meth:`store`.
        """
        return False

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, feed_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to Spark, e.g. ``processingTime="5 minutes"``.

        The tables are readable once this returns, even if no data has arrived yet.
        """
        self._create_tables(feed_df)
        return self._run(feed_df, trigger)

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process any available data, then stop and return the current result."""
        self._run(feed_df, {"availableNow": True}).awaitTermination()
        self._create_tables(feed_df)
        return self.read()

    def _create_tables(self, feed_df: DataFrame) -> None:
        """Initialise the tables with an empty batch, unless the checkpoint shows a batch has already started."""
        if not entries(self.spark, f"{self.folder}/checkpoint/offsets"):
            self.store(
                self.spark.createDataFrame([], self.prepare(feed_df).schema).limit(0),
                "start",
            )

    def _run(self, feed_df: DataFrame, trigger: Mapping[str, object]) -> StreamingQuery:
        writer = self.prepare(feed_df).writeStream.foreachBatch(self._take)
        if trigger:
            writer = writer.trigger(**trigger)
        with _apply_session_defaults(
            feed_df.sparkSession,
            STATE_STORE_DEFAULTS
            | {SHUFFLE_PARTITIONS_KEY: str(default_partition_count(self.spark))},
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        if self.computes_once(batch_name):
            log.info("%s takes batch %d", type(self).__name__, batch_id)
            self.store(batch_df, batch_name)
            return
        with persisted(batch_df):
            # count() also commits the batch's state when all of its writes are skipped on replay.
            log.info(
                "%s takes batch %d of %d rows",
                type(self).__name__,
                batch_id,
                batch_df.count(),
            )
            self.store(batch_df, batch_name)


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
