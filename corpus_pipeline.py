"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the same columns, with ``n_chars``
updated whenever the text changes. Other columns are dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from demandloom.llm import mixing
from demandloom.llm.frames import join_on_ids, deduplicate_by_key
from demandloom.llm.jaccard_join import find_jaccard_components
from demandloom.llm.language_id import LanguageModel
from demandloom.llm.packing import pack_pieces, tokenize_pieces
from demandloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    MIX_EPOCHS,
    SEQUENCE_TOKENS,
    TOKENIZER_FILENAME,
    compute_mix_targets,
)
from demandloom.llm.substring_dedup import remove_repeated_passages
from demandloom.llm.tokenizing import resolve_tokenizer_path
from demandloom.runtime import new_work_folder
from demandloom.sources.folders import save_table
from demandloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

MIN_LANGUAGE_SCORE = 0.5
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MIN_PASSAGE_WORDS = 50
# Two bytes suffice because the vocabulary has fewer than 65,536 tokens.
ID_BYTES = 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where no language scores above ``MIN_LANGUAGE_SCORE``, including null texts and those without letters.

    The model is trained on the labelled documents, and a null ``lang`` is filled with the prediction.
    """
    docs = docs.select(COLUMNS)
    identified_df = (
        LanguageModel.fit(docs).identify(docs).filter(col("score") > MIN_LANGUAGE_SCORE)
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and duplicate ids are dropped first."""
    docs = _prepare_documents(docs)
    components_df = find_jaccard_components(docs, SHINGLE_WORDS, MIN_SIMILARITY)
    return join_on_ids(
        docs,
        components_df.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "left_anti",
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop any documents this leaves empty."""
    deduped_df = remove_repeated_passages(docs.select(COLUMNS), MIN_PASSAGE_WORDS)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the source mix. Null is treated as a separate source."""
    docs = _prepare_documents(docs)
    sizes_df = mixing.compute_document_sizes(docs, mixing.word_count("text"))
    mix_df = mixing.order_by_fair_queueing(
        sizes_df, compute_mix_targets(mixing.collect_source_sizes(sizes_df)), MIX_EPOCHS
    )
    return docs.join(mix_df.select("doc_id"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into pieces of 16-bit token ids with a ``sequence_id`` and ``offset``."""
    pieces_df = tokenize_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        ID_BYTES,
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to the shared work directory."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(COLUMNS), *COLUMNS)
