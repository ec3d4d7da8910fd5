"""Salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from demandloom.runtime import default_partition_count

# Key values with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 100_000

_SALT = "_salt"


class SkewedKey:
    """A many-to-one join key whose hot values are salted to avoid overloading a single task.

    The most frequent key values in ``rows`` are detected once. In each join their rows are spread across all
    partitions by a hash of ``salt_by``, and only their lookup rows are replicated to match. Up to one value
    per partition is salted, so no unsalted frequent value can exceed the average partition size.
    """

    def __init__(
        self, rows: DataFrame, key: str, salt_by: str, min_rows: int | None = None
    ) -> None:
        frequent_keys = (
            rows.groupBy(key).count().filter(col("count") >= (min_rows or MIN_HOT_ROWS))
        )
        partition_count = default_partition_count(rows.sparkSession)
        self.hot_values = [
            row[key]
            for row in frequent_keys.orderBy(desc("count")).take(partition_count)
        ]
        self._on = [key, _SALT] if self.hot_values else [key]
        self._ways = when(col(key).isin(self.hot_values), partition_count).otherwise(1)
        self._salt = pmod(F.hash(salt_by), self._ways)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on the key and the ``also_on`` columns. ``how`` must be ``inner`` or ``left``."""
        if self.hot_values:
            lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), self._ways - 1)))
        return self._salted(rows).join(lookup, [*self._on, *also_on], how).drop(_SALT)

    def partition(self, rows: DataFrame, partition_count: int) -> DataFrame:
        """Repartition ``rows`` by the salted join key. Persist the result to join it repeatedly without reshuffling."""
        return self._salted(rows).repartition(partition_count, *self._on)

    def _salted(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_SALT, self._salt)
            if self.hot_values and _SALT not in rows.columns
            else rows
        )
