"""Test the corpus queries against reference SQL and on empty tables, and the pipeline on synthetic dirty data."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from demandloom.llm import definitions, queries
from demandloom.runtime import stage_to_parquet
from tests.llm.corpora import make_documents_df, add_dirty_data
from tests.support import assert_same_rows, executed_plan, run_sql

WITH_SQL = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.near_duplicate_documents: definitions.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.nearest_embeddings: definitions.NEAREST_EMBEDDINGS_SQL,
}


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, medium, query):
    actual = query(spark, medium).toArrow()
    expected = run_sql(WITH_SQL[query], medium)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.source_mix, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, small, tmp_path, query):
    for file_name in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{small}/{file_name}").empty_table(), tmp_path / file_name
        )
    assert query(spark, str(tmp_path)).isEmpty()


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark):
    rng = random.Random(6)

    def generate_text(syllables, num_words):
        """Generate random text in a synthetic language defined by its syllables."""
        return " ".join(
            "".join(rng.choices(syllables.split(), k=4)) for _ in range(num_words)
        )

    north_syllables = "ka ku kri sk tor vek"
    south_syllables = "la mi no sa lu be"
    clean_rows = [
        (doc_id, generate_text(north_syllables, 200) + "\n", "north", "a")
        for doc_id in range(10)
    ]
    clean_rows += [
        (doc_id, "  " + generate_text(south_syllables, 200), "south", None)
        for doc_id in range(10, 20)
    ]
    unique_text = generate_text(north_syllables, 150)
    first_doc_words = clean_rows[0][1].split()
    dirty_texts = {
        20: None,
        21: "12 34",
        22: clean_rows[1][1],
        23: clean_rows[2][1] + "kakakaka",
        24: " ".join([unique_text, *first_doc_words[:60]]),
        25: " ".join(first_doc_words[100:160]),
    }
    rows = [
        *clean_rows,
        *((doc_id, text, None, "b") for doc_id, text in dirty_texts.items()),
    ]
    docs_df = add_dirty_data(make_documents_df(spark, rows))
    results = {}
    for stage_name, run_stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = run_stage(spark, docs_df, "")
        assert executed_plan(result_df).count("ArrowEvalPython") <= 1
        docs_df = stage_to_parquet(result_df)
        results[stage_name] = docs_df.collect()
        assert (
            docs_df.columns == corpus_pipeline.COLUMNS
            or stage_name == "sequence_packing"
        )

    assert {row.doc_id for row in results["language_id"]} == {
        None,
        *range(20),
        22,
        23,
        24,
        25,
    }
    assert sorted(row.doc_id for row in results["jaccard_join"]) == [*range(20), 24, 25]
    expected_rows = [
        (*row, len(row[1]))
        for row in (*clean_rows, (24, f"{unique_text} ", "north", "b"))
    ]
    assert_same_rows(results["substring_dedup"], expected_rows)

    sample_counts = Counter(row.doc_id for row in results["source_mixing"])
    assert set(map(tuple, results["source_mixing"])) <= set(expected_rows)
    assert [sample_counts[doc_id] for doc_id in (*range(10), 24)] == [2] * 11 and sum(
        sample_counts.values()
    ) == 22 + 9
    assert (
        Counter(row.doc_id for row in results["sequence_packing"] if row.piece == 0)
        == sample_counts
    )
