"""Mix corpus sources to target weights using weighted fair queueing."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    regexp_count,
    sequence,
    xxhash64,
    zeroifnull,
)

from demandloom.llm.frames import deduplicate_by_key
from demandloom.llm.hashing import WHITESPACE_CHARS
from demandloom.operators.ordering import with_running_totals
from demandloom.runtime import collect_bounded, materialize

# A mixing recipe lists a weight per source, so cardinality should be low. Exceeding this limit raises an error.
MAX_SOURCES = 200_000

Source = str | None


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+"))).cast("long")


def compute_document_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size``, materialized so that texts are scanned only once.

    Null sizes become 0. Rows with a null id are dropped, and duplicate ids keep the row with the greatest size.
    Other columns are ignored.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", zeroifnull(size).cast("long").alias("size"))
    )
    return deduplicate_by_key(doc_sizes, "doc_id", "size", "source")


def collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Collect the total size per source, sorted by code point. Null counts as its own source and sorts last."""
    totals = collect_bounded(
        doc_sizes.groupBy("source").sum("size"), MAX_SOURCES, "sources"
    )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight. Sources without a weight get a target of 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget -= target
        remaining_weight -= positive_weights[source]
    return targets


def with_source_values(df: DataFrame, **columns: Mapping[Source, float]) -> DataFrame:
    """Add a double column for each mapping by looking up ``source``. Unmapped sources get null."""
    sources = list({source for values in columns.values() for source in values})
    arrays = {
        name: pa.array([values.get(key) for key in sources], pa.float64())
        for name, values in columns.items()
    }
    lookup = df.sparkSession.createDataFrame(
        pa.table({"source": pa.array(sources, pa.string()), **arrays})
    )
    same_source = df["source"].eqNullSafe(lookup["source"])
    return (
        df.drop(*columns)
        .join(broadcast(lookup), same_source, "left")
        .drop(lookup["source"])
    )


def order_by_fair_queueing(
    doc_sizes: DataFrame,
    targets: Mapping[Source, float],
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Mix :func:`compute_document_sizes` rows into training order, adding ``epoch``, ``finish_time`` and ``position``.

    Each source queues its documents, reshuffled for each of up to ``max_epochs`` epochs, until it reaches its
    target. A document's virtual finish time is the source's cumulative size divided by that target. Documents are
    sorted by finish time and truncated at the sum of the targets, so the mix and every prefix of it match the target
    proportions to within one document per source.

    Documents are never split, and those of size 0 get no special treatment. Ties go to the smaller id, and the result
    depends only on the input rows and ``seed``. Empty input produces empty output. Cumulative sizes are computed over
    range partitions, so a large source does not cause skew.
    """
    docs = with_source_values(
        doc_sizes.select("doc_id", "source", "size"), target=targets
    ).filter(col("target") > 0)
    queued = docs.withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    ).withColumns(
        {"queue": array("source"), "draw": xxhash64(lit(seed), "epoch", "doc_id")}
    )
    cumulative = with_running_totals(
        queued, ["queue"], ["epoch", "draw", "doc_id"], {"size": col("size")}
    )
    columns = ["doc_id", "source", "size", "epoch"]
    selected = cumulative.filter(col("running_size") - col("size") < col("target"))
    scheduled = materialize(
        selected.select(
            *columns, (col("running_size") / col("target")).alias("finish_time")
        )
    )
    order_cols = ["finish_time", "doc_id", "epoch"]
    mixed = with_running_totals(
        scheduled, [], order_cols, {"size": col("size"), "count": lit(1)}
    )
    within_budget = mixed.filter(col("running_size") <= round(sum(targets.values())))
    return within_budget.select(
        *columns, "finish_time", (col("running_count") - 1).alias("position")
    )
