"""Crash-safe Parquet tables that are written incrementally in batches.

Each write goes to a new numbered folder and is committed only once Spark has written its success marker.
Existing data is never modified or deleted, so readers never see a partial write. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, split

from demandloom.runtime import partition_count_for
from demandloom.sources.folders import (
    entries,
    has_success_marker,
    writer_with_success_marker,
    total_size_bytes,
)

_FOLDER = re.compile(r"(\d{9})-(batch|snapshot)-(.*)")
_NAME = re.compile(r"[\w.-]*", re.ASCII)

MAX_PENDING_SHARE = 0.25

# Parquet can compress a row to a few bytes, so merges are partitioned by row count rather than file size.
ROWS_PER_TASK = 500_000


class _Write(NamedTuple):
    path: str
    number: int
    kind: str
    name: str


class BatchTable:
    """An append-only table. Appends of named batches are idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._schema = None
        self._seen_complete: set[_Write] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_complete, self._list()))

    def has(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return bool(self._named(self._list(), name))

    def names(self) -> list[str]:
        """Return the distinct names of all committed writes, oldest first."""
        return list(
            dict.fromkeys(
                write.name for write in filter(self._is_complete, self._list())
            )
        )

    def last_name(self) -> str | None:
        """Return the name of the latest committed write, or ``None`` if there is none."""
        return next(
            (write.name for write in filter(self._is_complete, reversed(self._list()))),
            None,
        )

    def append(self, rows: DataFrame, name: str = "") -> None:
        """Append ``rows``, unless a batch with this ``name`` has already been committed."""
        self._schema = rows.schema
        writes = self._list()
        if not (name and self._named(writes, name)):
            self._write(writes, rows, "batch", name)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(self._live(self._list()))

    def read_batch(self, name: str) -> DataFrame:
        """Read the batch with this name."""
        return self._read(self._named(self._list(), name)[:1])

    def _list(self) -> list[_Write]:
        """List all writes, including uncommitted ones, oldest first."""
        matches = filter(None, map(_FOLDER.fullmatch, entries(self.spark, self.path)))
        return [
            _Write(f"{self.path}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _is_complete(self, write: _Write) -> bool:
        if write not in self._seen_complete and has_success_marker(
            self.spark, write.path
        ):
            self._seen_complete.add(write)
        return write in self._seen_complete

    def _named(self, writes: Sequence[_Write], name: str) -> list[_Write]:
        return [
            write for write in writes if write.name == name and self._is_complete(write)
        ]

    def _live(self, writes: Sequence[_Write]) -> list[_Write]:
        """Return the committed writes from the latest snapshot onward, oldest first."""
        live_writes = []
        for write in filter(self._is_complete, reversed(writes)):
            live_writes.append(write)
            if write.kind == "snapshot":
                break
        return live_writes[::-1]

    def _read(self, writes: Sequence[_Write]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(write.path for write in writes))
        self._schema = df.schema
        return df

    def _write(
        self, writes: Sequence[_Write], rows: DataFrame, kind: str, name: str
    ) -> _Write:
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"The batch name {name!r} may hold only letters, digits, dots, dashes and underscores"
            )
        version = writes[-1].number + 1 if writes else 1
        write = _Write(f"{self.path}/{version:09d}-{kind}-{name}", version, kind, name)
        writer_with_success_marker(rows).partitionBy(self.partition_by).parquet(
            write.path
        )
        self._schema = rows.schema
        return write


class KeyedTable(BatchTable):
    """A merge-on-read table whose upsert cost scales with the size of the change rather than the table.

    An upsert writes only its own rows. Reads merge these with the latest snapshot in a single pass over it.
    Every ``check_every`` upserts, the table is compacted into a new snapshot if the pending upserts have
    reached ``MAX_PENDING_SHARE`` of the current snapshot's size.

    ``combine`` aggregates rows with the same ``keys``, preserving the schema, and must be commutative
    and associative. Without it, an upsert replaces all existing rows with matching keys.

    ``together`` is the subset of keys to repartition by when merging. It should identify small groups of rows
    that are stored contiguously, such as the months of a series. These stay co-located during the shuffle,
    so their repeated values compress well.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        check_every: int = 16,
        together: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.combine = combine
        self.check_every = check_every
        self.together = list(together or keys)

    def replace(self, rows: DataFrame, name: str = "") -> None:
        """Replace the table contents with ``rows``, which must already be combined."""
        self._write(self._list(), rows, "snapshot", name)

    def upsert(
        self, rows: DataFrame, name: str = "", is_combined: bool = False
    ) -> None:
        """Upsert ``rows``. Pass a ``name`` to make the write idempotent if a retry would double-count them."""
        writes = self._list()
        if name and self._named(writes, name):
            return
        rows = self.combine(rows) if self.combine and not is_combined else rows
        live_writes = self._live(writes)
        is_initial_load = not live_writes or (
            len(live_writes) == 1 and self._read(live_writes).isEmpty()
        )
        writes.append(
            self._write(writes, rows, "snapshot" if is_initial_load else "batch", name)
        )

        snapshot, *pending = self._live(writes)
        if pending and len(pending) % self.check_every == 0:
            pending_bytes = sum(
                total_size_bytes(self.spark, write.path) for write in pending
            )
            if pending_bytes >= MAX_PENDING_SHARE * total_size_bytes(
                self.spark, snapshot.path
            ):
                self._write(writes, self._merge([snapshot, *pending]), "snapshot", name)

    def read(self) -> DataFrame:
        """Read the current rows, with all upserts applied."""
        return self._merge(self._live(self._list()))

    def read_unmerged(self) -> DataFrame:
        """Read the latest snapshot and later upserts as stored, for callers that combine only some of the keys."""
        return super().read()

    def superseded(self) -> list[str]:
        """Return the folders older than the latest snapshot, which a retention policy may delete."""
        writes = self._list()
        return [
            write.path
            for current in self._live(writes)[:1]
            for write in writes
            if write.number < current.number
        ]

    def _merge(self, live_writes: Sequence[_Write]) -> DataFrame:
        snapshot = self._read(live_writes[:1])
        if len(live_writes) == 1:
            return snapshot
        changes = self._read(live_writes[1:])
        if self.combine:
            df = snapshot.unionByName(changes)
            merged = self.combine(
                df.repartition(
                    partition_count_for(self.spark, df.count(), ROWS_PER_TASK),
                    *self.together,
                )
            )
        else:
            merged = snapshot.join(
                changes.select(self.keys), self.keys, "left_anti"
            ).unionByName(self._newest(changes))
        return merged.select(snapshot.columns)

    def _newest(self, changes: DataFrame) -> DataFrame:
        batch_folder = element_at(split("_metadata.file_path", "/"), -2)
        rank = F.rank().over(Window.partitionBy(self.keys).orderBy(batch_folder.desc()))
        return changes.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
