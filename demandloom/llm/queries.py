"""Corpus operators applied to a directory of tables, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    rint,
    sha2,
    size,
    transform,
    trim,
    zeroifnull,
)

from demandloom.llm import mixing
from demandloom.llm.embedding_dedup import find_embedding_duplicates
from demandloom.llm.hashing import WHITESPACE_CHARS
from demandloom.llm.jaccard_join import find_jaccard_components
from demandloom.llm.language_id import LanguageModel
from demandloom.llm.packing import pack_pieces, tokenize_pieces
from demandloom.llm.substring_dedup import remove_repeated_passages
from demandloom.llm.suffix_dedup import remove_repeated_bytes
from demandloom.llm.tokenizing import resolve_tokenizer_path
from demandloom.llm.top_k_search import search_top_k
from demandloom.llm.url_filter import Rule, UrlClassifier, apply_rules, classify_urls
from demandloom.sources.tables import read_table

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# The rules give little training signal for hosts they don't match, so the classifier only blocks at high confidence.
URL_BLOCK_THRESHOLD = 0.9

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
SEQUENCE_TOKENS = 2048

# Weights are assigned to sources round-robin. The budget is a multiple of the corpus size; epochs are capped per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classifier = UrlClassifier.fit(apply_rules(pages, URL_RULES))
    classified = classify_urls(pages, URL_RULES, classifier, URL_BLOCK_THRESHOLD)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 13 or more words that appear in an earlier document."""
    docs = remove_repeated_passages(_read_texts(spark, data_dir), min_words=13)
    normalized_text = trim(
        regexp_replace("text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return docs.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_jaccard_components(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a weighted source mix samples from each document, with its source's size and target."""
    doc_sizes = mixing.compute_document_sizes(
        read_table(spark, data_dir, "documents"), mixing.word_count("text")
    )
    source_sizes = mixing.collect_source_sizes(doc_sizes)
    targets = compute_mix_targets(source_sizes)
    sampled_words = (
        mixing.order_by_fair_queueing(doc_sizes, targets, MIX_EPOCHS)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    docs = mixing.with_source_values(
        doc_sizes, source_size=source_sizes, target=targets
    ).join(sampled_words, "doc_id", "left")
    source_size = col("source_size").cast("long")
    return docs.select(
        "doc_id",
        "size",
        source_size,
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def compute_mix_targets(
    source_sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Compute the target word count of each source under the default mix."""
    weights = dict(zip(source_sizes, cycle(MIX_WEIGHTS)))
    return mixing.compute_capped_targets(
        source_sizes, weights, MIX_BUDGET * sum(source_sizes.values()), MIX_EPOCHS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, with components quantized in steps of 1/64."""

    def quantize(component: Column) -> Column:
        # Unlike floor, this returns a double, so NaN and infinity are preserved.
        scaled = component.cast("double") * 64
        return rint(scaled) - (rint(scaled) > scaled).cast("int")

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    neighbors = search_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
    return neighbors.withColumn("score", col("score").try_cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return model.identify(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and degree in the graph of pairs with a cosine similarity of at least 0.95."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 100 or more bytes that occur earlier in the corpus."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
