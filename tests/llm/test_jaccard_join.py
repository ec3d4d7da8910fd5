"""Test the grouped prefix-filter Jaccard join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from demandloom.llm import frames, jaccard_join
from demandloom.llm.components import connected_components
from demandloom.llm.jaccard_join import find_jaccard_components, find_jaccard_links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
    reference_connected_components,
    add_dirty_data,
    split_words,
)
from tests.support import assert_same_rows, make_df


def shingle_sets(texts, length):
    words_by_id = {
        doc_id: split_words((text or "").encode().lower().decode())
        for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + length])
            for i in range(max(len(words) - length + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(shingles, threshold):
    pairs = combinations(sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2)
    scored_pairs = (
        (a, b, Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(str(threshold))
    ]


def assert_components(docs_df, texts, length, threshold):
    shingles = shingle_sets(texts, length)
    component_ids = reference_connected_components(
        shingles, (pair[:2] for pair in brute_force_similar_pairs(shingles, threshold))
    )
    expected = [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]
    assert_same_rows(find_jaccard_components(docs_df, length, threshold), expected)


def make_near_duplicate_chains(seed):
    """Generate clusters of successively edited texts, so many pairs lie near any threshold and components form chains."""
    rng, texts = random.Random(seed), []
    for length in (4, 12, 21, 40, 40, 90, 300):
        cluster = [random_words(rng, length, vocabulary=60)]
        for _ in range(40):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(2 + length // 40)
                )
            )
        texts += [
            " ".join(words).upper() if rng.random() < 0.1 else " ".join(words)
            for words in cluster
        ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    return dict(zip(rng.sample(range(10**6), len(texts)), texts))


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.75)])
def test_components_match_brute_force(spark, length, threshold):
    texts = make_near_duplicate_chains(seed=length)
    assert_components(make_documents_df(spark, texts), texts, length, threshold)


def test_finds_all_links_with_random_shingle_order_and_broadcast_disabled(
    spark, monkeypatch
):
    random_frequencies = np.random.default_rng(0).integers(
        0, 32, jaccard_join._RARITY_SLOTS, np.uint8
    )
    monkeypatch.setattr(jaccard_join, "_commonness", lambda *_: random_frequencies)
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    texts = make_near_duplicate_chains(seed=0)
    shingles = shingle_sets(texts, 3)
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in shingles if shingles[other_id] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    links_df, membership_df = find_jaccard_links(
        make_documents_df(spark, texts), 3, 0.8
    )
    assert_same_rows(membership_df, canonical_ids.items())
    assert_same_rows(
        links_df,
        brute_force_similar_pairs(
            {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, 0.8
        ),
    )


def test_shingle_order_uses_frequencies_from_all_documents(spark):
    texts = {doc_id: f"shared own{doc_id} own{doc_id}" for doc_id in range(64)}
    with frames.scratch_tables(spark, "test") as store:
        frequencies = jaccard_join._commonness(
            make_documents_df(spark, texts), 3, store
        )
    word_hashes = jaccard_join._hash_lowercase_words(pa.array(list(texts.values())))
    assert (
        frequencies[jaccard_join._frequency_buckets(word_hashes.values)].tolist()
        == [6, 1, 1] * 64
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated_with_dirty_data(spark):
    rng = random.Random(1)
    letters = "a b c d e f g h i j k l"
    shared_prefix = random_words(rng, 100_000)
    long_texts = [
        " ".join(shared_prefix + random_words(rng, count))
        for count in (1000, 1001, 100_000)
    ]
    texts = {
        7: letters,
        3: letters[:-2],
        9: letters[4:],
        20: long_texts[0],
        21: long_texts[1],
        22: long_texts[2],
        30: None,
        31: None,
    }
    result_df = find_jaccard_components(
        add_dirty_data(make_documents_df(spark, texts)), 3, 0.9
    )
    expected = {7: 3, 3: 3, 9: 9, 20: 20, 21: 20, 22: 22, 30: 30, 31: 31}
    assert_same_rows(result_df.drop("n_shingles"), expected.items())


def test_empty_input(spark):
    assert_components(make_documents_df(spark, {}), {}, 5, 0.8)


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(3).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in component_ids.items() if node != root]
    assert_same_rows(
        connected_components(make_df(spark, "left long, right long", edges)), expected
    )
