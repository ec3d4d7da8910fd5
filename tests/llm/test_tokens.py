"""Tests for tokenization, sequence packing and the token ledger."""

import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from demandloom.llm import frames, queries, tokenizing
from demandloom.llm.pack_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_packing,
)
from demandloom.llm.packing import build_sequences, pack_pieces, tokenize_pieces
from demandloom.llm.token_ledger import TokenLedger, count_tokens
from demandloom.llm.tokenizing import (
    CachingEncoder,
    BroadcastTokenizer,
    resolve_tokenizer_path,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

EDGE_CASE_FRAGMENTS = [
    *"aAé'sΣς1.,İß \t\n\v\x1c\x85\xa0\u0301\u2003🔩",
    "the",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(placements, capacity):
    """Assert that ``(sequence_id, offset, length)`` placements are contiguous and within capacity.

    Returns the number of sequences.
    """
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(map(tuple, placements)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values(), default=0) <= capacity
    )
    return len(sequence_lengths)


def expand_placements(runs):
    return [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in runs
        for i in range(run.count)
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BUCKETS", 50)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer.to_str())
    for _ in range(20):
        texts = [
            *EDGE_CASE_TEXTS,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
                for _ in range(200)
            ),
        ]
        encoded = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(encoded.values, encoded.bounds[1:-1])
        ] == expected


class TestPlan:
    @settings(max_examples=30, deadline=None, derandomize=True, database=None)
    @given(
        counts=st.lists(
            st.integers(0, 3) | st.integers(0, 300), min_size=1, max_size=24
        )
    )
    def test_places_each_piece_exactly_once(self, counts):
        placements = expand_placements(plan_packing(np.array([0, *counts])))
        assert Counter(length for _, _, length in placements) == +Counter(
            dict(enumerate(counts, 1))
        )
        assert_contiguous_packing(placements, len(counts))

    def test_exact_patterns_use_fewer_sequences_than_best_fit(self):
        histogram = np.bincount([51, 26, 23, 27, 27, 46] * 100, minlength=101)
        patterns, repeats = fit_repeat_counts(
            enumerate_exact_patterns(histogram), histogram
        )
        assert dict(zip(map(tuple, patterns.tolist()), repeats.round())) == {
            (51, 26, 23): 100,
            (46, 27, 27): 100,
        }
        assert (
            assert_contiguous_packing(expand_placements(plan_packing(histogram)), 100)
            == 200
        )
        assert (
            assert_contiguous_packing(
                expand_placements(best_fit_decreasing(histogram.tolist())), 100
            )
            > 210
        )

    def test_packs_long_tailed_corpus_with_minimal_padding(self):
        lengths = (
            np.random.default_rng(1).lognormal(6.3, 0.9, 50_000).astype(int) % 2048 + 1
        )
        num_sequences = assert_contiguous_packing(
            expand_placements(plan_packing(np.bincount(lengths, minlength=2049))), 2048
        )
        assert num_sequences < 1.002 * lengths.sum() / 2048


class TestPacking:
    def test_packed_sequences_preserve_all_tokens(self, spark, path, ids_of):
        texts = [
            *EDGE_CASE_TEXTS,
            "a " * 31,
            "a " * 32,
            "a " * 63,
            " ".join(random_words(random.Random(1), 20_000)),
        ]
        rows = [*enumerate(texts), (3, "one"), (3, "one"), (None, "no id")]
        pieces_df = tokenize_pieces(
            add_conflicting_columns(make_documents_df(spark, rows)),
            path,
            end_id=9,
            capacity=32,
        )
        packed_df = pack_pieces(
            pieces_df.selectExpr("*", "'x' AS offset", "'y' AS row", "'z' AS count"),
            capacity=32,
        )
        sequences = {
            row.sequence_id: np.frombuffer(row.ids, "<u4")
            for row in build_sequences(packed_df).collect()
        }
        placements = packed_df.collect()
        actual = [
            (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
            for row in placements
        ]
        tokenized_docs = [(doc_id, [*ids_of(text), 9]) for doc_id, text in rows]
        expected = [
            (doc_id, start // 32, start, ids[start : start + 32])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 32)
        ]
        assert_same_rows(
            [(*piece_key, ids.tolist()) for *piece_key, ids in actual], expected
        )
        assert assert_contiguous_packing(
            [(row.sequence_id, row.offset, row.length) for row in placements], 32
        ) == len(sequences)

    def test_uint16_encoding_preserves_ids_and_rejects_overflow(
        self, spark, path, ids_of
    ):
        docs_df = make_documents_df(spark, {1: "two words"})
        uint16_piece = tokenize_pieces(docs_df, path, end_id=0, id_bytes=2).first()
        assert np.frombuffer(uint16_piece.ids, "<u2").tolist() == [
            *ids_of("two words"),
            0,
        ]
        with pytest.raises(PythonException, match="70000 does not fit 2 bytes"):
            tokenize_pieces(docs_df, path, end_id=70_000, id_bytes=2).first()

    def test_handles_empty_input_and_rejects_invalid_lengths(self, spark, path):
        assert pack_pieces(
            tokenize_pieces(make_documents_df(spark, {}), path, end_id=0)
        ).isEmpty()
        with pytest.raises(ValueError, match="2 pieces have a length outside 1 to 8"):
            pack_pieces(
                make_df(
                    spark,
                    "doc_id long, piece int, length long",
                    [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                ),
                8,
            )

    def test_packed_sequences_query_matches_reference(self, spark, medium, ids_of):
        expected = []
        for row in pq.read_table(f"{medium}/documents.parquet").to_pylist():
            ids = [*ids_of(row["text"]), 0]
            for piece_index, piece in enumerate(
                ids[start : start + 2048] for start in range(0, len(ids), 2048)
            ):
                checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
                expected.append(
                    (
                        row["doc_id"],
                        piece_index,
                        2048 * piece_index,
                        len(piece),
                        checksum,
                    )
                )
        result = queries.packed_sequences(spark, medium).toArrow()
        assert_same_rows(result.drop_columns(["sequence_id", "offset"]), expected)
        placements = (
            result.select(["sequence_id", "offset", "length"]).to_pandas().to_numpy()
        )
        assert (
            assert_contiguous_packing(placements, 2048)
            <= 1.005 * placements[:, 2].sum() / 2048 + 1
        )


class TestLedger:
    COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"

    @pytest.mark.parametrize("max_broadcast_ids", [0, frames.MAX_BROADCAST_IDS])
    def test_totals_reflect_inserts_updates_and_deletes(
        self, spark, output, monkeypatch, max_broadcast_ids
    ):
        monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", max_broadcast_ids)

        def commit(batch_id, counts, deleted=()):
            deleted_ids_df = make_df(
                spark, "doc_id long", [(doc_id,) for doc_id in deleted]
            )
            return TokenLedger(spark, output).commit(
                batch_id, make_df(spark, self.COUNTS, counts), deleted_ids_df
            )

        first_batch = [
            (1, "web", "en", "v1", 10),
            (2, "web", "en", "v1", 20),
            (2, "web", "en", "v2", 25),
        ]
        first_batch += [
            (3, None, None, None, None),
            (4, "web", "de", "v1", 5),
            (4, "web", "de", "v1", 4),
            (None, *"abc", 9),
        ]
        assert commit("first", first_batch * 2)
        expected = [
            ("web", "en", "v1", 2, 30),
            ("web", "en", "v2", 1, 25),
            ("web", "de", "v1", 1, 5),
        ]
        assert_same_rows(
            TokenLedger(spark, output).totals(), [*expected, (None, None, None, 1, 0)]
        )

        second_batch = [
            (1, "web", "en", "v1", 11),
            (3, None, None, None, 7),
            (4, "books", "de", "v1", 5),
        ]
        assert commit("second", second_batch, deleted=[2, 2, 4, 99, None])
        assert not commit("first", first_batch) and not commit(
            "second", second_batch, deleted=[1]
        )
        expected = [
            ("web", "en", "v1", 1, 11),
            ("books", "de", "v1", 1, 5),
            (None, None, None, 1, 7),
        ]
        assert_same_rows(TokenLedger(spark, output).totals(), expected)

        assert commit(
            "third",
            [(1, "web", "en", "v1", 12), (2, "web", "en", "v1", 1)],
            deleted=[3, 4],
        )
        assert_same_rows(
            TokenLedger(spark, output).totals(), [("web", "en", "v1", 2, 13)]
        )

    def test_retry_after_partial_commit_does_not_double_count(
        self, spark, output, monkeypatch
    ):
        failing_ledger = TokenLedger(spark, output)
        counts_df = make_df(spark, self.COUNTS, [(1, "web", "en", "v1", 10)])
        monkeypatch.setattr(failing_ledger._totals, "upsert", None)
        with pytest.raises(TypeError):
            failing_ledger.commit("first", counts_df)
        ledger = TokenLedger(spark, output)
        assert ledger.totals().isEmpty()
        ledger.commit("nothing")
        ledger.commit("first", counts_df)
        assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10)])

    def test_counts_tokens_in_edge_case_and_very_long_texts(
        self, spark, output, path, ids_of
    ):
        texts = [*EDGE_CASE_TEXTS, "word " * 1_000_000]
        tokenizer = BroadcastTokenizer(spark, path)
        ledger = TokenLedger(spark, output)
        ledger.commit("none", count_tokens(make_documents_df(spark, {}), tokenizer))
        assert ledger.totals().isEmpty()
        ledger.commit(
            "all",
            count_tokens(
                add_conflicting_columns(make_documents_df(spark, enumerate(texts))),
                tokenizer,
            ),
        )
        expected_tokens = sum(len(ids_of(text)) for text in EDGE_CASE_TEXTS) + 1_000_000
        assert_same_rows(
            ledger.totals(),
            [(None, None, tokenizer.version, len(texts), expected_tokens)],
        )
