"""Random forest regression on year, month and quarter (Breiman, "Random Forests", 2001).

With these features a history is a grid of years by calendar months, and a tree node is a rectangle
in it. A future month falls on the later side of every year split, so only nodes that include the
last year are grown. In a table of cumulative sums over the grid, such a node is a ``start`` position
and a ``width`` in months, and its total is the difference of two entries.

Series that cover the same months share bootstrap samples, so candidate splits are enumerated once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from demandloom.models.base import require_min_months

# Trees grown per batch: large enough to amortize NumPy overhead, small enough to fit in the CPU cache.
TREES_PER_BATCH = 5000

# Each year of cumulative sums has one entry before each month and one after the last.
_NUM_MONTH_EDGES = 13
_MONTH_SPLITS = np.array(list(combinations(range(_NUM_MONTH_EDGES), 3))).T


@dataclass(frozen=True)
class Forest:
    """Averages regression trees fitted on bootstrap samples, with squared-error splits and a minimum leaf size of 1."""

    trees: int = 100
    max_depth: int = 8
    seed: int = 42

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        require_min_months(len(months), 1)
        sample_counts, ranks = self.draws(len(months))
        series_min = quantities.min(axis=1, keepdims=True)
        weights = _to_year_month_grid(months, sample_counts)
        values = (
            _to_year_month_grid(months, quantities - series_min)
            .transpose(1, 2, 0)
            .copy()
        )

        total = np.zeros((12, len(quantities)))
        batch_size = max(1, TREES_PER_BATCH // max(len(quantities), len(values) ** 2))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, self.trees, batch_size)
        ):
            sums = _cumulative_sums(weights[batch, :, :, None] * values)
            for leaf_values in _CandidateSplits(weights[batch], ranks[batch]).grow(
                sums, self.max_depth
            ):
                total += leaf_values
        mean = series_min + total[future.astype(int) % 12].T / self.trees
        return np.clip(mean, series_min, quantities.max(axis=1, keepdims=True))

    def draws(self, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's bootstrap count per row and its random ranks for year, month and quarter.

        Ties between equally good splits go to the feature with the greatest rank.
        """
        rng = np.random.default_rng(self.seed)
        sample_counts = rng.multinomial(
            n_rows, np.full(n_rows, 1 / n_rows), size=self.trees
        )
        return sample_counts, rng.random((self.trees, 3)).argsort(axis=1)


class _CandidateSplits:
    """Splits that leave sampled rows on both sides, indexed by node id (``start * 13 + width``)."""

    def __init__(self, weights: np.ndarray, ranks: np.ndarray) -> None:
        counts = _cumulative_sums(weights)
        splits = [
            np.concatenate(pair)
            for pair in zip(_month_splits(counts, ranks), _year_splits(counts, ranks))
        ]
        order = np.argsort(splits[0], kind="stable")
        parent, self.part, self.rest, rank = (column[order] for column in splits)
        self.counts = counts.ravel()
        self.choices = np.bincount(parent, minlength=counts.size * _NUM_MONTH_EDGES)
        self.first = np.cumsum(self.choices) - self.choices

        n_child, n_parent = (
            self.counts[end] - self.counts[start]
            for start, end in map(_decode_node, (self.part, parent))
        )
        self.share = n_child / n_parent
        self.scale = (1 + 1e-9 * rank) / np.sqrt(n_child * (n_parent - n_child))

    def grow(self, sums: np.ndarray, max_depth: int) -> np.ndarray:
        """Grow the trees for all series breadth-first and return leaf values with shape (tree, calendar month, series)."""
        n_trees, n_years, _, n_series = sums.shape
        sums = sums.ravel()
        child_start, child_end = (
            position * n_series for position in _decode_node(self.part)
        )
        tree, _, month = np.indices((n_trees, n_years, _NUM_MONTH_EDGES)).reshape(3, -1)
        leaf_offsets = (tree * 12 + month) * n_series
        leaf_values = np.full((n_trees, 12, n_series), np.nan)

        node = np.repeat(
            np.arange(n_trees) * n_years * _NUM_MONTH_EDGES**2 + 12, n_series
        )
        series = np.tile(np.arange(n_series), n_trees)
        for depth in range(max_depth + 1):
            start, end = _decode_node(node)
            total = sums[end * n_series + series] - sums[start * n_series + series]
            leaf_values.ravel()[leaf_offsets[start] + series] = total / (
                self.counts[end] - self.counts[start]
            )
            if depth == max_depth:
                break

            # Sort nodes by descending candidate count, so those with an n-th candidate split form a prefix.
            n_candidates = self.choices[node]
            prefix_lengths = len(node) - np.cumsum(
                np.bincount(n_candidates, minlength=1)
            )
            order = np.argsort(-n_candidates.astype(np.int16), kind="stable")[
                : prefix_lengths[0]
            ]
            first_split = self.first[node[order]]
            series = series[order]
            total = total[order]
            best_score = np.zeros(len(order))
            best_idx = np.zeros(len(order), dtype=np.int16)
            for i, n_nodes in enumerate(prefix_lengths[:-1]):
                split = first_split[:n_nodes] + i
                series_idx = series[:n_nodes]
                deviation = (
                    sums[child_end[split] + series_idx]
                    - sums[child_start[split] + series_idx]
                    - total[:n_nodes] * self.share[split]
                )
                score = np.abs(deviation) * self.scale[split]
                np.maximum(
                    best_idx[:n_nodes],
                    (score > best_score[:n_nodes]) * np.int16(i),
                    out=best_idx[:n_nodes],
                )
                np.maximum(best_score[:n_nodes], score, out=best_score[:n_nodes])

            with_gain = np.flatnonzero(best_score > 0)
            split = (first_split + best_idx)[with_gain]
            series = series[with_gain]
            sibling = self.rest[split]
            with_sibling = np.flatnonzero(sibling >= 0)
            node = np.concatenate([self.part[split], sibling[with_sibling]])
            series = np.concatenate([series, series[with_sibling]])

        for month in range(1, 12):
            leaf_values[:, month] = np.where(
                np.isnan(leaf_values[:, month]),
                leaf_values[:, month - 1],
                leaf_values[:, month],
            )
        return leaf_values


def _month_splits(counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the parent, both children and feature rank of each split on month or quarter."""
    # Thresholds lie midway between adjacent sampled values, which determines the side that unsampled months fall on.
    is_sampled = np.diff(counts) > 0
    month = np.arange(12)
    prev_month, next_month = np.zeros((2, *counts.shape), dtype=int)
    prev_month[..., 1:] = np.maximum.accumulate(np.where(is_sampled, month, 0), axis=2)
    next_month[..., :-1] = np.minimum.accumulate(
        np.where(is_sampled, month, 11)[..., ::-1], axis=2
    )[..., ::-1]
    _, month_rank, quarter_rank = ranks.T[..., None, None]
    by_quarter = (prev_month // 3 != next_month // 3) & (quarter_rank > month_rank)
    threshold = np.where(
        by_quarter,
        ((prev_month // 3 + next_month // 3) // 2 + 1) * 3,
        (prev_month + next_month) // 2 + 1,
    )

    start, edge, end = _MONTH_SPLITS
    both_nonempty = (counts[..., start] < counts[..., edge]) & (
        counts[..., edge] < counts[..., end]
    )
    row, split = np.nonzero(
        (both_nonempty & (threshold[..., edge] == edge)).reshape(-1, len(edge))
    )
    start, edge, end = _MONTH_SPLITS[:, split] + row * _NUM_MONTH_EDGES
    rank = np.where(by_quarter, quarter_rank, month_rank).ravel()[edge]
    return (
        _encode_node(start, end),
        _encode_node(start, edge),
        _encode_node(edge, end),
        rank,
    )


def _year_splits(counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like :func:`_month_splits`, but for splits on year. The earlier child is not needed and is returned as -1."""
    n_years = counts.shape[1]
    (start, end), (earlier, later) = np.triu_indices(
        _NUM_MONTH_EDGES, 1
    ), np.triu_indices(n_years, 1)
    sizes = counts[..., end] - counts[..., start]
    tree, split, span = np.nonzero(
        (sizes[:, later] > 0) & (sizes[:, later] < sizes[:, later - 1])
    )
    row_offsets = (
        (tree * n_years + year[split]) * _NUM_MONTH_EDGES for year in (earlier, later)
    )
    parent, child = (
        _encode_node(offset + start[span], offset + end[span]) for offset in row_offsets
    )
    return parent, child, np.full_like(child, -1), ranks[tree, 0]


def _encode_node(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return start * _NUM_MONTH_EDGES + end - start


def _decode_node(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start = node // _NUM_MONTH_EDGES
    return start, start + node - start * _NUM_MONTH_EDGES


def _to_year_month_grid(months: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Reshape ``rows`` to (row, year, calendar month), filling missing months with 0."""
    years, year_idx = np.unique(months.astype(int) // 12, return_inverse=True)
    grid = np.zeros((len(rows), len(years), 12))
    grid[:, year_idx, months.astype(int) % 12] = rows
    return grid


def _cumulative_sums(grid: np.ndarray) -> np.ndarray:
    """Return cumulative sums where ``sums[tree, y, m]`` covers years from ``y`` on and calendar months before ``m``."""
    sums = np.zeros((*grid.shape[:2], _NUM_MONTH_EDGES, *grid.shape[3:]))
    for month in range(12):
        np.add(sums[:, :, month], grid[:, :, month], out=sums[:, :, month + 1])
    for year in range(grid.shape[1] - 2, -1, -1):
        sums[:, year] += sums[:, year + 1]
    return sums
