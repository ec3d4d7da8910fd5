"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample. The phrase count times the log
of the sample length estimates the text's code length in bits. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    create_map,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from demandloom.functions.evaluation import evaluate_once
from demandloom.llm.arrays import RaggedArray, concat_ranges, iter_text_slices
from demandloom.llm.frames import prepare_for_python_udf
from demandloom.runtime import collect_bounded

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

# Texts are split into chunks of this many bytes, so that parsing is vectorized across long and short texts alike.
_CHUNK_LENGTH = 512
_BATCH_BYTES = 8 * 2**20

# Adjacent phrases are strongly correlated, so the estimated bits are scaled by this factor when computing scores.
_EVIDENCE_SHARE = 0.1


class SuffixAutomaton(NamedTuple):
    """Suffix automaton of a language sample.

    ``edges`` holds the source states, symbols and target states of the edges. ``symbol_of`` maps bytes to symbols.
    """

    symbol_of: np.ndarray
    edges: np.ndarray
    bits_per_phrase: float

    def moves(self) -> np.ndarray:
        """Build the dense transition table, indexed by state and symbol.

        The table is ten times the size of the edge list, so tasks build it on demand.

        A transition missing from the sample starts a new phrase. It leads to one of the first ``shape[1]`` states,
        which are added to represent single-symbol phrases and are otherwise unreachable.
        """
        (states, symbols, targets), n_symbols = (
            self.edges,
            int(self.symbol_of.max()) + 1,
        )
        transitions = np.tile(
            np.arange(n_symbols, dtype=np.int32), (n_symbols + targets.max() + 1, 1)
        )
        transitions[n_symbols + states, symbols] = n_symbols + targets
        transitions[1:n_symbols] = transitions[transitions[n_symbols, 1:]]
        return transitions


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_chars: int = 2**16, passages: int = 512
    ) -> LanguageModel:
        """Fit each ``lang`` on at most ``sample_chars`` characters of its ``text``, from up to ``passages`` passages.

        Passages are sampled by text hash, so duplicates count once and row order does not matter.
        Rows with a null language or no letters are ignored.
        """
        valid = labelled.filter(col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        counts = valid.groupBy("lang").agg(
            least(F.count("*"), lit(passages)).alias("passages")
        )
        passage_counts = collect_bounded(counts, MAX_LANGUAGES, "languages")
        if not passage_counts:
            return cls({})
        lengths = create_map(
            *(
                lit(x)
                for lang, count in passage_counts
                for x in (lang, sample_chars // count)
            )
        )
        length = lengths[col("lang")]
        text_hash = xxhash64("text")
        start = 1 + pmod(
            xxhash64(text_hash), greatest(F.length("text") - length + 1, lit(1))
        )
        candidates = valid.select(
            "lang",
            text_hash.alias("draw"),
            substring("text", start, length).alias("passage"),
        )
        sampled = candidates.groupBy("lang", pmod("draw", passages)).agg(
            min_by("passage", "draw").alias("passage")
        )
        sample_text = array_join(array_sort(collect_list("passage")), " ")
        samples = (
            sampled.groupBy("lang")
            .agg(sample_text.alias("text"))
            .toArrow()
            .sort_by("lang")
        )
        normalized = normalize_texts(samples["text"].combine_chunks())
        automata = map(
            build_automaton, np.split(normalized.values, normalized.bounds[1:-1])
        )
        return cls(dict(zip(samples["lang"].to_pylist(), automata)))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its confidence ``score``, using only each row's full ``text``.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Duplicate rows are kept and get the same prediction. The new
        columns overwrite input columns of the same names. Empty input produces empty output.
        """
        if not self.automata:
            return docs.withColumns(
                {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
            )
        languages = pa.array(list(self.automata))
        automata_bc = docs.sparkSession.sparkContext.broadcast(
            [tuple(automaton) for automaton in self.automata.values()]
        )

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            automata = [SuffixAutomaton(*tables) for tables in automata_bc.value]
            batches = (
                normalize_texts(texts[text_slice])
                for text_slice in iter_text_slices(texts, _BATCH_BYTES)
            )
            bits = np.hstack([count_phrases(batch, automata) for batch in batches])
            bits = bits * np.array(
                [[automaton.bits_per_phrase] for automaton in automata]
            )
            odds = np.exp2(_EVIDENCE_SHARE * (bits.min(axis=0) - bits))
            fields = [languages.take(bits.argmin(axis=0)), 1 / odds.sum(axis=0)]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        undetermined = struct(
            lit(UNDETERMINED_LANGUAGE).alias("lang"), lit(0.0).alias("score")
        )
        prediction = when(_has_letter(), predict_language("text")).otherwise(
            undetermined
        )
        scored = prepare_for_python_udf(docs).withColumn(
            "lang_pred", evaluate_once(prediction)
        )
        return scored.withColumns(
            {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
        )


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return UTF-8 bytes with A-Z lowercased and each run of non-letter ASCII characters collapsed to one space."""
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[:128] = [
        ord(chr(code).lower() if chr(code).isalpha() else " ") for code in range(128)
    ]
    raw = RaggedArray.from_binary(texts)
    values = byte_map[raw.values]
    is_space = values == ord(" ")
    is_extra_space = np.append(False, is_space) & np.append(is_space, False)
    is_extra_space[raw.starts] = False
    return RaggedArray(
        values[~is_extra_space[:-1]],
        raw.bounds - np.searchsorted(np.flatnonzero(is_extra_space), raw.bounds),
    )


def build_automaton(sample: np.ndarray) -> SuffixAutomaton:
    """Build a suffix automaton online (Blumer et al., 1985). Symbol 0 represents all bytes absent from the sample."""
    alphabet = np.unique(sample)
    symbol_of = np.zeros(256, np.uint8)
    symbol_of[alphabet] = np.arange(len(alphabet)) + 1

    edges = [{}]
    suffix_link = [-1]
    max_length = [0]
    last = 0
    for symbol in symbol_of[sample].tolist():
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]

    edge_list = np.array(
        [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        np.int32,
    )
    return SuffixAutomaton(symbol_of, edge_list.T, float(np.log2(len(sample) + 256)))


def count_phrases(texts: RaggedArray, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Return the cross-parsing phrase counts, indexed by automaton and text."""
    chunk_counts = -(-texts.lengths // _CHUNK_LENGTH)
    row = np.arange(len(texts)).repeat(chunk_counts)
    offset = concat_ranges(0, chunk_counts) * _CHUNK_LENGTH
    length = np.minimum(texts.lengths[row] - offset, _CHUNK_LENGTH)
    order = np.argsort(-length, kind="stable")
    row, start = row[order], (texts.starts[row] + offset)[order]
    active_counts = np.searchsorted(-length[order], -np.arange(length.max(initial=0)))
    bytes_by_step = [
        texts.values[start[:n_active] + step]
        for step, n_active in enumerate(active_counts)
    ]

    counts = []
    for automaton in automata:
        state, phrase_counts = np.zeros((2, len(row)), np.int32)
        transitions = automaton.moves()
        n_symbols = transitions.shape[1]
        for step_bytes in bytes_by_step:
            state = transitions.take(
                state[: len(step_bytes)] * n_symbols
                + automaton.symbol_of.take(step_bytes)
            )
            phrase_counts[: len(step_bytes)] += state < n_symbols
        counts.append(np.bincount(row, phrase_counts, len(texts)))
    return np.array(counts)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
