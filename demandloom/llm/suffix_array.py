"""Suffix array construction by grouping suffixes on their Lyndon prefixes (GSACA; Baier, 2016).

The algorithm is sequential within a text. A task has thousands of short texts, so each step is vectorized across them.
"""

from __future__ import annotations

import numpy as np

from demandloom.llm.arrays import RaggedArray, concat_ranges, find_key_runs

_NONE = -1


def build_suffix_arrays(texts: RaggedArray) -> np.ndarray:
    """Return the concatenated suffix arrays of all rows of bytes, as offsets into ``texts.values``."""
    terminated = RaggedArray.of(
        np.insert(texts.values.astype(np.int64) + 1, texts.bounds[1:], 0),
        texts.lengths + 1,
    )
    group, previous_smaller = _group_by_lyndon_prefix(terminated)
    order = _sort_within_groups(terminated, group, previous_smaller) - terminated.rows()
    return np.delete(order, terminated.starts)


class _SuffixGroups:
    """An ordered partition of all suffixes. A group's id is its first slot in the suffix array.

    Deletion is lazy: a suffix that leaves a group stays in its member list and is skipped on read.
    """

    def __init__(self, keys: np.ndarray) -> None:
        size = len(keys)
        self.of_suffix, self._end, self._list_start, self._list_length = np.zeros(
            (4, size), np.int64
        )
        self.ending_at = np.zeros(size + 1, np.int64)
        self._lists = np.zeros(2 * size, np.int64)
        self._listed = 0
        keys, suffixes = np.divmod(np.sort(keys * size + np.arange(size)), max(size, 1))
        run_starts, run_lengths = find_key_runs(keys)
        self._open(run_starts, suffixes, run_starts, run_lengths)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes of each group, in text order."""
        lengths = self._list_length[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], lengths)]
        return candidates[self.of_suffix[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, priorities: np.ndarray) -> None:
        """Move suffixes into new groups directly above their current ones, one group per distinct priority."""
        keys = self.of_suffix[suffixes] << 32 | priorities
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_starts, moved_counts = find_key_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self._end[old_groups] = ends = self._end[old_groups] - moved_counts
        is_nonempty = ends > old_groups
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        run_starts, run_lengths = find_key_runs(keys)
        self._open(
            concat_ranges(ends, moved_counts)[run_starts],
            suffixes,
            run_starts,
            run_lengths,
        )

    def _open(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        run_starts: np.ndarray,
        run_lengths: np.ndarray,
    ) -> None:
        self.of_suffix[suffixes] = groups.repeat(run_lengths)
        self._end[groups] = ends = groups + run_lengths
        self.ending_at[ends] = groups
        self._list_start[groups], self._list_length[groups] = (
            self._listed + run_starts,
            run_lengths,
        )
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and previous smaller suffix. Every row must end in a unique smallest sentinel.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The known prefixes
    of the unprocessed suffixes form a factorization of the text. Processing a group appends each run of its factors
    to the factor on the left, which is their previous smaller suffix, and ranks that suffix above those whose prefix
    was not extended.
    """
    groups = _SuffixGroups(texts.rows() * 257 + texts.values)
    left = np.arange(len(texts.values)) - 1
    right = np.arange(len(texts.values)) + 1
    left[texts.starts] = _NONE
    lowest_group = texts.starts
    current_group = texts.bounds[1:]
    while True:
        current_group = groups.ending_at[current_group]
        is_active = current_group > lowest_group
        lowest_group = lowest_group[is_active]
        current_group = current_group[is_active]
        if not len(current_group):
            return groups.of_suffix, left
        members = groups.members(current_group)
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = left[members[1:]] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        parents = left[members[boundaries[:-1]]]
        ends = right[members[boundaries[1:] - 1]]
        run_lengths = boundaries[1:] - boundaries[:-1]
        left[members], left[ends] = parents.repeat(run_lengths), parents
        has_parent = parents != _NONE
        parents = parents[has_parent]
        right[parents] = ends[has_parent]
        groups.promote(parents, run_lengths[has_parent])


def _sort_within_groups(
    texts: RaggedArray, group: np.ndarray, previous_smaller: np.ndarray
) -> np.ndarray:
    """Sort each group by induction: scan placed suffixes in ascending order and place those whose Lyndon prefix ends there."""
    order = np.zeros(len(group), np.int64)
    next_free_slot = np.arange(len(group))
    order[texts.starts] = texts.bounds[1:] - 1
    # Sentinels are marked as placed, which stops any traversal that leaves its row or finds no smaller suffix.
    is_placed = texts.values == 0
    has_text = texts.lengths > 1
    slot = texts.starts[has_text]
    last_slot = texts.bounds[1:][has_text] - 1
    suffix = last_slot - 1
    while len(slot):
        is_pending = ~is_placed[suffix]
        pending_suffixes = suffix[is_pending]
        target_group = group[pending_suffixes]
        order[next_free_slot[target_group]] = pending_suffixes
        next_free_slot[target_group] += 1
        is_placed[pending_suffixes] = True
        suffix[is_pending] = previous_smaller[pending_suffixes]

        should_advance = is_placed[suffix]
        slot += should_advance
        suffix[should_advance] = order[slot[should_advance]] - 1
        if not (is_active := slot < last_slot).all():
            slot = slot[is_active]
            last_slot = last_slot[is_active]
            suffix = suffix[is_active]
    return order
