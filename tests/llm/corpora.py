"""Small synthetic test corpora. Many of the texts are deliberate near-duplicates."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTORS_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " two  words\n",
    "Ñu\N{NO-BREAK SPACE}É \N{NUT AND BOLT}\x00 \x1c\x85 x",
]

# Names of the operators' output and intermediate columns, used to test for name collisions.
CONFLICTING_COLUMNS = """spans kept n_words n_removed anchor digest start length size count row group member key id filter
    host path rule verdict score features grams page label probability prediction lang_pred tokens tokenizer documents
    piece ids sequence_id offset target epoch draw position component_id query_id rank query block a.b""".split()


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an id-to-text mapping or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = (
        ((*row, None, None))[:4]
        for row in (texts.items() if isinstance(texts, Mapping) else texts)
    )
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit("extra"), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def add_dirty_data(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Duplicate every row, add a third copy with a null id, and add columns that collide with the operators' own."""
    return add_conflicting_columns(
        df.union(df).union(df.withColumn(id_col, lit(None))).coalesce(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def make_overlapping_texts(seed: int, count: int = 120) -> dict[int, str | None]:
    """Generate texts, keyed by random ids, with exact and edited excerpts, a shared phrase and internal repeats."""
    rng = random.Random(seed)
    shared_phrase = random_words(rng, 30)
    texts = [random_words(rng, 200)]
    while len(texts) < count:
        source = rng.choice(texts)
        start = rng.randrange(len(source) + 1)
        parts = [
            random_words(rng, rng.randrange(30)),
            shared_phrase[: rng.choice([8, 30])],
            apply_random_edits(
                rng, source[start : start + rng.randrange(120)], rng.randrange(4)
            ),
            random_words(rng, rng.randrange(60), vocabulary=2),
            random_words(rng, rng.randint(1, 3), vocabulary=3) * rng.randrange(40),
            ["é", "\N{NUT AND BOLT}"] * rng.randrange(20),
        ]
        texts.append(source if rng.random() < 0.1 else sum(rng.sample(parts, 3), []))
    joined_texts = [
        "".join(word + rng.choice([" "] * 99 + ["\n", " \t"]) for word in words)
        for words in texts
    ]
    all_texts = [*joined_texts, *joined_texts[:10], *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-50, 10**12), len(all_texts)), all_texts))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
