"""Test source mixing by weighted fair queueing."""

import random

import pyarrow.parquet as pq
import pytest

from demandloom.llm import mixing, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_dirty_data,
    split_words,
)
from tests.support import assert_same_rows, make_df, session_settings

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(16, [10, 4, 2]), (80, [20, 40, 20]), (200, [20, 60, 120]), (999, [20, 60, 200])],
)
def test_redistributes_excess_of_capped_sources_by_weight(budget, expected):
    sizes = {"a": 10, "b": 30, None: 100, "empty": 0, "unwanted": 9}
    weights = {"a": 5, "b": 2, None: 1, "empty": 3}
    assert list(
        mixing.compute_capped_targets(sizes, weights, budget, max_epochs=2).values()
    ) == [*expected, 0, 0]


def test_fair_queueing_order_with_tied_finish_times(spark):
    sizes_df = make_df(
        spark, SIZED_DOCUMENTS_SCHEMA, [(2, "a", 10), (1, "b", 10), (3, "c", 10)]
    )
    mix_df = mixing.order_by_fair_queueing(
        sizes_df, {"a": 20.0, "b": 10.0}, max_epochs=3
    )
    assert_same_rows(
        mix_df,
        [(2, "a", 10, 0, 0.5, 0), (1, "b", 10, 0, 1.0, 1), (2, "a", 10, 1, 1.0, 2)],
    )


def test_every_prefix_matches_target_proportions_regardless_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, rng.choice(["large"] * 6 + ["small", None]), rng.randrange(40))
        for doc_id in range(3000)
    ]
    targets = {"large": 10_000.0, "small": 12_000.0, None: 3000.0}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix_table = mixing.order_by_fair_queueing(
            make_df(spark, SIZED_DOCUMENTS_SCHEMA, rows), targets, max_epochs=2
        ).toArrow()
    assert_same_rows(
        mixing.order_by_fair_queueing(
            make_df(spark, SIZED_DOCUMENTS_SCHEMA, rows[::-1]), targets, max_epochs=2
        ),
        mix_table,
        tolerance=0,
    )

    mix = mix_table.to_pandas().sort_values("position")
    assert (
        mix["position"].tolist() == list(range(len(mix)))
        and mix["finish_time"].is_monotonic_increasing
    )
    assert (
        25_000 - 40 < mix["size"].sum() <= 25_000
        and not mix.duplicated(["doc_id", "epoch"]).any()
    )
    for source, target in targets.items():
        source_mask = mix["source"].isin([source])
        lag = mix["finish_time"] * target - (mix["size"] * source_mask).cumsum()
        assert (
            lag[mix["finish_time"] <= 1].between(-1e-6, 40).all()
            and abs(mix["size"][source_mask].sum() - target) < 40
        )
        assert not mix["doc_id"][source_mask].is_monotonic_increasing
    assert set(mix.query("source == 'small' and epoch == 0")["doc_id"]) == {
        row[0] for row in rows if row[1] == "small"
    }


def test_computes_sizes_of_edge_case_and_long_texts_with_dirty_data(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 500_000]
    sources = ["b", None, "é", "B", "", "b", None]
    docs_df = add_dirty_data(
        make_documents_df(
            spark,
            [
                (doc_id, text, None, source)
                for doc_id, (text, source) in enumerate(zip(texts, sources))
            ],
        )
    )
    sizes_df = mixing.compute_document_sizes(docs_df, mixing.word_count("text"))
    assert_same_rows(
        sizes_df,
        [
            (doc_id, sources[doc_id], len(split_words(text)))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert list(mixing.collect_source_sizes(sizes_df).items()) == [
        ("", 2),
        ("B", 1),
        ("b", 4),
        ("é", 0),
        (None, 500_000),
    ]


def test_source_mix_query_meets_targets_on_documents_table(spark, medium):
    result = queries.source_mix(spark, medium).toPandas()
    table = pq.read_table(f"{medium}/documents.parquet")
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in table.to_pylist()}
    assert (
        dict(zip(result["doc_id"], result["size"])) == sizes
        and (result["taken"] <= 2 * result["size"]).all()
    )
    source_stats = result.groupby("source").agg(
        {"size": "max", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert source_stats["target"].sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert (
        (source_stats["taken"] - source_stats["target"]).abs() <= source_stats["size"]
    ).all()
    target_per_weight = (
        source_stats["target"] / ([5, 2, 1] * len(source_stats))[: len(source_stats)]
    )
    is_capped = source_stats["target"] == 2 * source_stats["source_size"]
    assert target_per_weight[~is_capped].tolist() == pytest.approx(
        [target_per_weight.max()] * (~is_capped).sum()
    )
