"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix-filter join.

When shingles are sorted in one global order, rarest first, two similar sets must share a shingle in their prefixes.
Sets with the same prefix and size form a group (Bouros et al., 2012). Groups are joined on prefix shingles and pruned
with size and positional filters. The remaining pairs are expanded to their members and verified on the full sets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    mode,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
)

from demandloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from demandloom.llm.components import connected_components
from demandloom.llm.frames import (
    Materializer,
    prepare_for_python_udf,
    join_on_ids,
    deduplicate_by_key,
    scratch_tables,
)
from demandloom.llm.hashing import RollingHash, mix64, word_hashes
from demandloom.runtime import materialize, default_partition_count

# Word and shingle frequencies are counted in a fixed-size hash table that is aggregated page by page.
_RARITY_SLOTS = 2**23
_PAGE_SLOTS = 2**15

# A shingle's sort key is its two frequency estimates followed by this many bits of its hash.
_FINGERPRINT_BITS = 53


def find_jaccard_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``. Words are
    split on ASCII whitespace, ASCII-lowercased and compared by hash. A text with fewer than ``shingle_words`` words
    yields one shingle; a null or blank text yields none and is never linked. Texts are not truncated.
    Rows with a null id are dropped, duplicate ids keep the lexicographically greatest text, and other columns
    are ignored. Empty input produces empty output.

    Each set is first compared with a single hub candidate, which connects most of a duplicate cluster. All remaining
    candidate pairs are then compared, except those already in the same component.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        join = _GroupedPrefixJoin(docs, shingle_words, threshold, store)
        components = connected_components(join.verified(join.pairs_with_hubs()))
        remaining_links = join.verified(join.pairs_across(components)).select(
            "left", "right"
        )
        components = connected_components(remaining_links.union(components))
        labelled = join.membership().join(
            components.withColumnRenamed("id", "member"), "member", "left"
        )
        component_id = coalesce("component_id", "member").alias("component_id")
        return materialize(
            labelled.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def find_jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets (``left`` < ``right``, ``similarity``) and each ``doc_id``'s ``member``.

    A set is identified by its smallest document id. See :func:`find_jaccard_components` for the matching rules.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        join = _GroupedPrefixJoin(docs, shingle_words, threshold, store)
        empty_components = docs.sparkSession.range(0).withColumn(
            "component_id", col("id")
        )
        links = join.verified(join.pairs_across(empty_components))
        return materialize(links), materialize(
            join.membership().select("doc_id", "member")
        )


class _GroupedPrefixJoin:
    """Materialized intermediate tables for one similarity join.

    A member is a distinct shingle set. Members and groups are identified by their smallest document id.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, store: Materializer
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.texts = deduplicate_by_key(
            docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
        )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.store = store

        self.described = store(self._describe())
        non_empty = self.described.filter(col("size") > 0)
        self.sets = store(
            non_empty.groupBy("set_key", "prefix_key").agg(
                F.min("doc_id").alias("member")
            )
        )
        groups = store(
            self.sets.groupBy("prefix_key").agg(F.min("member").alias("group"))
        )
        self.members = store(
            self.sets.join(groups, "prefix_key").select("group", "member")
        )

        prefixes = store(
            non_empty.selectExpr("doc_id AS group", "size", "prefix").join(
                groups, "group", "left_semi"
            )
        )
        postings = prefixes.select(
            "group", "size", posexplode("prefix").alias("position", "shingle")
        )
        shared_shingles = store(
            postings.groupBy("shingle")
            .count()
            .filter(col("count") > 1)
            .select("shingle")
        )
        self.postings = store(postings.join(shared_shingles, "shingle", "left_semi"))

    def membership(self) -> DataFrame:
        with_members = self.described.join(
            self.sets.select("set_key", "member"), "set_key", "left"
        )
        return with_members.select(
            "doc_id", "size", coalesce("member", "doc_id").alias("member")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each member with its own group and with the most frequent hub among its prefix shingles.

        A shingle's hub is the group in whose prefix it appears earliest. Shared shingles appear early in sets with
        few rare shingles of their own, so hubs tend to be central to their duplicate cluster.
        """
        earliest_posting = F.min(struct("position", "group", "size")).alias("hub")
        hubs = self.store(self.postings.groupBy("shingle").agg(earliest_posting))
        candidates = (
            self.postings.alias("own")
            .join(hubs, "shingle")
            .filter(self._may_link("own", "hub"))
        )
        other_hubs = candidates.filter(col("group") != col("hub.group"))
        best_hubs = self.store(
            other_hubs.groupBy("group").agg(
                mode("hub.group", deterministic=True).alias("hub")
            )
        )
        pairs = self.members.join(best_hubs, "group", "left").select(
            "member", explode(array("group", "hub"))
        )
        return pairs.toDF("left", "right").filter(col("left") != col("right"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all member pairs that pass the filters and belong to different ``components``."""
        labelled = self.members.join(
            components.withColumnRenamed("id", "member"), "member", "left"
        )
        labelled = labelled.select(
            "group", "member", coalesce("component_id", "member").alias("class")
        )
        members = self.store(
            labelled.join(
                self.described.selectExpr("doc_id AS member", "size", "parity"),
                "member",
            )
        )
        subgroups = self.store(members.select("group", "class").distinct())
        postings = self.store(self.postings.join(subgroups, "group"))

        # The component is part of the join key, so pairs within a component are never generated, however large it is.
        index_keys = self.store(
            postings.filter(self._is_indexed()).select("shingle", "class").distinct()
        )
        probes = postings.join(
            index_keys.withColumnRenamed("class", "other"), "shingle"
        )
        probes = probes.filter(col("class") != col("other")).alias("a")
        keys_match = (col("a.shingle") == col("b.shingle")) & (
            col("a.other") == col("b.class")
        )
        is_larger = struct("a.size", "a.group") > struct("b.size", "b.group")
        indexed = postings.filter(self._is_indexed()).alias("b")
        inter_group = probes.join(
            indexed, keys_match & is_larger & self._may_link("a", "b")
        )
        same_group = (col("a.group") == col("b.group")) & (
            col("a.class") < col("b.class")
        )
        intra_group = subgroups.alias("a").join(subgroups.alias("b"), same_group)

        pair_cols = [
            struct(f"{side}.group", f"{side}.class").alias(side) for side in "ab"
        ]
        subgroup_pairs = (
            inter_group.select(pair_cols)
            .union(intra_group.select(pair_cols))
            .distinct()
        )
        member_lookup = members.select(
            struct("group", "class"), struct("member", "size", "parity")
        )
        pairs = subgroup_pairs.join(member_lookup.toDF("a", "x"), "a").join(
            member_lookup.toDF("b", "y"), "b"
        )
        size_sum = col("x.size") + col("y.size")
        id_cols = ("x.member", "y.member")
        max_overlap = shiftright(
            size_sum
            - _symmetric_difference_lower_bound(col("x.parity"), col("y.parity")),
            1,
        )
        candidates = pairs.filter(self._is_enough(max_overlap, size_sum))
        return candidates.select(
            least(*id_cols).alias("left"), greatest(*id_cols).alias("right")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``left``, ``right`` pairs that meet the threshold, with their Jaccard ``similarity``."""
        pairs = self.store(pairs)
        shingle_words = self.shingle_words
        ids = self.store(
            pairs.select(explode(array("left", "right")).alias("doc_id")).distinct()
        )

        def build_shingle_sets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                shingles, _, _ = _hash_shingles(
                    _hash_lowercase_words(batch["text"]), shingle_words
                )
                shingle_sets = _build_sorted_sets(
                    shingles.values.view(np.int64), shingles.bounds
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "shingles": shingle_sets.to_lists()}
                )

        texts = prepare_for_python_udf(join_on_ids(self.texts, ids, "left_semi"))
        sets = self.store(
            texts.mapInArrow(build_shingle_sets, "doc_id long, shingles array<long>")
        )
        joined = pairs.join(sets.toDF("left", "a"), "left").join(
            sets.toDF("right", "b"), "right"
        )
        overlap = size(array_intersect("a", "b")).cast("long")
        sizes = joined.select(
            "left",
            "right",
            overlap.alias("common"),
            (size("a") + size("b") - overlap).alias("all"),
        )
        links = self.store(sizes).filter(
            col("common") * self.threshold.denominator
            >= col("all") * self.threshold.numerator
        )
        return links.select(
            "left", "right", (col("common") / col("all")).alias("similarity")
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= size_sum * numerator

    def _may_link(self, a: str, b: str) -> Column:
        """Check whether two sets can still meet the threshold, given the positions of their first shared shingle."""
        max_overlap = least(
            *(col(f"{side}.size") - col(f"{side}.position") for side in (a, b))
        )
        return self._is_enough(max_overlap, col(f"{a}.size") + col(f"{b}.size"))

    def _is_indexed(self) -> Column:
        """Check whether a posting is early enough to be the first shingle shared with a match at least as large."""
        return self._is_enough(col("size") - col("position"), 2 * col("size"))

    def _describe(self) -> DataFrame:
        """Compute each document's set size, prefix, parity bitmap, and 128-bit set and group hashes."""
        shingle_words, (numerator, denominator) = (
            self.shingle_words,
            self.threshold.as_integer_ratio(),
        )
        freq_table = self.texts.sparkSession.sparkContext.broadcast(
            _commonness(self.texts, shingle_words, self.store)
        )

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                sets = _sort_shingles_by_frequency(
                    _hash_lowercase_words(batch["text"]),
                    shingle_words,
                    freq_table.value,
                )
                sizes = sets.lengths
                prefixes = sets.cut(
                    sets.starts,
                    np.minimum(
                        sizes, sizes * (denominator - numerator) // denominator + 1
                    ),
                )
                key_cols = {
                    "set_key": _set_digests(sets, sizes),
                    "prefix_key": _set_digests(prefixes, sizes),
                }
                array_cols = {
                    "prefix": prefixes.to_lists(),
                    "parity": _parity_bitmaps(sets).to_lists(),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "size": sizes, **key_cols, **array_cols}
                )

        schema = "doc_id long, size long, set_key binary, prefix_key binary, prefix array<long>, parity array<long>"
        return prepare_for_python_udf(self.texts).mapInArrow(compute_signatures, schema)


def _hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    return word_hashes(pc.ascii_lower(texts))


def _hash_shingles(
    words: RaggedArray, length: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the hash, starting word index and word count of every shingle."""
    counts = np.maximum(words.lengths - length + 1, np.minimum(words.lengths, 1))
    starts = concat_ranges(words.starts, counts)
    lengths = np.minimum(words.lengths, length).repeat(counts)
    return (
        RaggedArray.of(mix64(RollingHash(words.values).at(starts, lengths)), counts),
        starts,
        lengths,
    )


def _commonness(
    texts: DataFrame, shingle_words: int, store: Materializer
) -> np.ndarray:
    """Return the log2 corpus frequency of words and shingles, indexed by hash bucket.

    Rare terms fill all buckets evenly as the corpus grows, so counts are normalized by the median bucket count.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_RARITY_SLOTS, np.int64)
        for batch in rebatch_by_text_size(batches):
            words = _hash_lowercase_words(batch["text"])
            for terms in (words, _hash_shingles(words, shingle_words)[0]):
                np.add.at(counts, _frequency_buckets(terms.values), 1)
        for page, page_counts in enumerate(counts.reshape(-1, _PAGE_SLOTS)):
            if len(slots := np.flatnonzero(page_counts)):
                yield pa.record_batch(
                    {
                        "page": [page],
                        "slots": [slots.astype(np.int16)],
                        "counts": [page_counts[slots]],
                    }
                )

    def aggregate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_PAGE_SLOTS, np.int64))
        for batch in batches:
            for page, slots, counts in zip(*batch.columns):
                totals[page.as_py()][
                    slots.values.to_numpy()
                ] += counts.values.to_numpy()
        for page, counts in totals.items():
            log_freqs = (
                np.log2(np.maximum(counts / (np.median(counts) + 1), 1))
                .clip(max=31)
                .astype(np.uint8)
            )
            yield pa.record_batch({"page": [page], "levels": [log_freqs.tobytes()]})

    term_counts = prepare_for_python_udf(texts).mapInArrow(
        count_terms, "page long, slots array<short>, counts array<long>"
    )
    counts_by_page = term_counts.repartition(
        default_partition_count(texts.sparkSession), "page"
    )
    freq_table = np.zeros((_RARITY_SLOTS // _PAGE_SLOTS, _PAGE_SLOTS), np.uint8)
    for page, log_freqs in store(
        counts_by_page.mapInArrow(aggregate_pages, "page long, levels binary")
    ).collect():
        freq_table[page] = np.frombuffer(log_freqs, np.uint8)
    return freq_table.ravel()


def _frequency_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_RARITY_SLOTS - 1)


def _sort_shingles_by_frequency(
    words: RaggedArray, shingle_words: int, freq_table: np.ndarray
) -> RaggedArray:
    """Return each text's shingle set, sorted by shingle frequency, then word frequency, then hash."""
    shingles, starts, lengths = _hash_shingles(words, shingle_words)
    cumulative_freq = np.append(
        0, freq_table[_frequency_buckets(words.values)].cumsum(dtype=np.int64)
    )
    word_freq = np.minimum(
        2
        * (cumulative_freq[starts + lengths] - cumulative_freq[starts])
        // shingle_words,
        31,
    )
    shingle_freq = freq_table[_frequency_buckets(shingles.values)].astype(np.int64)
    fingerprint = (shingles.values >> np.uint64(64 - _FINGERPRINT_BITS)).view(np.int64)
    return _build_sorted_sets(
        (shingle_freq * 32 + word_freq) << _FINGERPRINT_BITS | fingerprint,
        shingles.bounds,
    )


def _build_sorted_sets(keys: np.ndarray, bounds: np.ndarray) -> RaggedArray:
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        keys[start:end].sort()
    is_duplicate = np.zeros(len(keys) + 1, bool)
    is_duplicate[1:-1] = keys[1:] == keys[:-1]
    is_duplicate[bounds] = False
    return RaggedArray(
        keys[~is_duplicate[:-1]],
        bounds - np.searchsorted(np.flatnonzero(is_duplicate), bounds),
    )


def _set_digests(sets: RaggedArray, sizes: np.ndarray) -> pa.Array:
    hashes = mix64(sets.values)
    digest_halves = [
        RaggedArray(values, sets.bounds).sums() + mix64(sizes)
        for values in (hashes, mix64(hashes))
    ]
    return RaggedArray.of(
        np.stack(digest_halves, axis=1).ravel(), np.full(len(sets), 2)
    ).to_binary()


def _parity_bitmaps(sets: RaggedArray) -> RaggedArray:
    """Build a bitmap per set in which each shingle toggles one bit. Its length in 64-bit words is a power of two."""
    widths = 1 << np.ceil(np.log2(np.maximum(sets.lengths / 64, 1))).astype(np.int64)
    bounds = lengths_to_offsets(widths)
    bit_indices = (64 * bounds[:-1]).repeat(sets.lengths) + (
        sets.values & (64 * widths - 1).repeat(sets.lengths)
    )
    return RaggedArray(
        np.packbits(np.bincount(bit_indices, minlength=64 * bounds[-1]) & 1).view(
            np.int64
        ),
        bounds,
    )


def _symmetric_difference_lower_bound(first: Column, second: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps, XOR-folded to the same length.

    This is a lower bound on the size of the symmetric difference of the two shingle sets.
    """
    width = least(size(first), size(second))

    def xor_word(acc: Column, index: Column) -> Column:
        return acc.bitwiseXOR(
            coalesce(get(first, index), get(second, index - size(first)))
        )

    def add_bit_count(acc: Column, offset: Column) -> Column:
        indices = sequence(offset, size(first) + size(second) - 1, width)
        return acc + bit_count(aggregate(indices, lit(0).cast("long"), xor_word))

    return aggregate(sequence(lit(0), width - 1), lit(0), add_bit_count)
