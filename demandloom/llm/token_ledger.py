"""Incrementally maintained token totals by source, language and tokenizer version."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, zeroifnull

from demandloom.llm.arrays import iter_text_slices
from demandloom.llm.frames import prepare_for_python_udf, join_on_ids
from demandloom.llm.tokenizing import BroadcastTokenizer
from demandloom.runtime import materialize
from demandloom.sources.batch_tables import KeyedTable

GROUP_KEYS = ["source", "lang", "tokenizer"]

_COUNT_KEYS = ["doc_id", "tokenizer"]
_COLUMN_TYPES = {
    "doc_id": "long",
    "source": "string",
    "lang": "string",
    "tokenizer": "string",
    "tokens": "long",
}


def count_tokens(docs: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer`` version and untruncated count of ``tokens``.

    Null or empty text has 0 tokens. Other columns are ignored.
    """

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        counts = [
            tokenizer.encode(texts[chunk]).lengths for chunk in iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    version = lit(tokenizer.version).alias("tokenizer")
    return prepare_for_python_udf(docs).select(
        "doc_id", "source", "lang", version, token_count_udf("text").alias("tokens")
    )


class TokenLedger:
    """Token counts for a changing corpus, stored under ``base_dir``. Concurrent writers are not supported.

    Each batch is recorded as signed deltas: retractions of the existing counts for the affected documents, plus the
    new counts. Totals are updated by the sum of those deltas, so no text is re-tokenized and no other entry is
    re-aggregated. For a small batch, entries are filtered during the scan, so only its own documents are shuffled.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self._entries = KeyedTable(
            spark, f"{base_dir}/entries", ["doc_id", *GROUP_KEYS], _sum_deltas
        )
        self._totals = KeyedTable(spark, f"{base_dir}/totals", GROUP_KEYS, _sum_deltas)

    def commit(
        self,
        batch_name: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Delete the ``doc_id``s in ``deleted``, then upsert ``counts``. Return whether the batch was new.

        Commits are idempotent by batch name, even after a partial failure. A count replaces the existing one for the
        same document and tokenizer version, and may change its source or language. Deleting an unknown document is a
        no-op. Null is a valid source, language or version, null tokens count as 0, and rows with a null id are
        dropped. If a batch has several rows for one document and version, the row with the most tokens is kept.
        """
        if not batch_name:
            raise ValueError("A batch needs a name")
        is_new = not self._entries.has(batch_name)
        if is_new:
            self._entries.upsert(self._signed_entries(counts, deleted), batch_name)
        aggregated_batches = set(self._totals.names())
        for name in self._entries.names():
            if name not in aggregated_batches:
                self._totals.upsert(self._entries.read_batch(name).drop("doc_id"), name)
        return is_new

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` by source, language and version. Groups with no documents are omitted."""
        return (
            self._totals.read()
            if self._totals.exists()
            else _sum_deltas(self._credits(None).drop("doc_id"))
        )

    def _credits(self, counts: DataFrame | None) -> DataFrame:
        if counts is None:
            counts = self.spark.range(0).withColumns(
                dict.fromkeys(_COLUMN_TYPES, lit(None))
            )
        typed_counts = counts.select(
            [col(name).cast(data_type) for name, data_type in _COLUMN_TYPES.items()]
        ).dropna(subset="doc_id")
        max_count = F.max(
            struct(zeroifnull("tokens").alias("tokens"), "source", "lang")
        ).alias("count")
        return (
            typed_counts.groupBy(_COUNT_KEYS)
            .agg(max_count)
            .select(*_COUNT_KEYS, "count.*", lit(1).cast("long").alias("documents"))
        )

    def _signed_entries(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> DataFrame:
        if not self._entries.exists():
            return self._credits(counts)
        new_entries = materialize(self._credits(counts))
        affected_keys = new_entries.select(
            "doc_id",
            col("tokenizer").alias("version"),
            lit(False).alias("all_versions"),
        )
        if deleted is not None:
            affected_keys = affected_keys.union(
                deleted.select("doc_id", lit(None), lit(True)).distinct()
            )
        affected_keys = materialize(affected_keys)
        existing_entries = _sum_deltas(
            join_on_ids(
                self._entries.read_unmerged(),
                affected_keys.select("doc_id"),
                "left_semi",
            )
        )
        join_condition = expr(
            "held.doc_id = touched.doc_id AND (all_versions OR tokenizer <=> version)"
        )
        entries_to_retract = existing_entries.alias("held").join(
            affected_keys.alias("touched"), join_condition, "left_semi"
        )
        return entries_to_retract.withColumns(
            {name: -col(name) for name in ("documents", "tokens")}
        ).unionByName(new_entries)


def _sum_deltas(entries: DataFrame) -> DataFrame:
    """Sum signed entries or totals by key, dropping rows that net to zero."""
    keys = [name for name in ("doc_id", *GROUP_KEYS) if name in entries.columns]
    sums = entries.groupBy(keys).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    return sums.filter((col("documents") != 0) | (col("tokens") != 0))
