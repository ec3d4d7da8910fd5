"""Plan sequence packing from a length histogram (Krell et al., 2021). The cost depends only on the capacity."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Above this many patterns, only every n-th length is tried as the shortest of a pattern's three lengths.
MAX_PATTERNS = 500_000

# Using the full repeat counts can leave pieces that pack poorly, so scaled-down counts are tried as well.
_ROUNDING_SCALES = (1, 0.99, 0.97, 0.94, 0.9, 0.8)
_PRICING_PASSES = 12
_STEPS_PER_PASS = 150


class PlacementRun(NamedTuple):
    """Placement of ``count`` equal-length pieces in sequences from ``first_sequence``, at ``first_offset`` in each."""

    length: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray) -> list[PlacementRun]:
    """Pack ``histogram[n]`` pieces of each length ``n`` into sequences of ``len(histogram) - 1`` tokens.

    Repeat counts for patterns that fill a sequence exactly are fitted by non-negative least squares, then rounded
    and capped by the available pieces. The remaining pieces are packed with best-fit decreasing.
    """
    patterns, repeats = fit_repeat_counts(
        enumerate_exact_patterns(histogram), histogram
    )
    return min(
        (
            _round_to_runs(patterns, scale * repeats, histogram)
            for scale in _ROUNDING_SCALES
        ),
        key=sequence_count,
    )


def sequence_count(runs: list[PlacementRun]) -> int:
    return max(
        (run.first_sequence - (-run.count // run.per_sequence) for run in runs),
        default=0,
    )


def _round_to_runs(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PlacementRun]:
    remaining = histogram.tolist()
    runs = []
    next_sequence = 0
    for index in np.argsort(-repeats, kind="stable"):
        lengths = [length for length in patterns[index].tolist() if length]
        count = min(
            round(repeats[index]),
            *(remaining[length] // lengths.count(length) for length in lengths),
        )
        for position, length in enumerate(lengths if count else []):
            runs.append(
                PlacementRun(length, count, next_sequence, 1, sum(lengths[:position]))
            )
            remaining[length] -= count
        next_sequence += count
    return [*runs, *best_fit_decreasing(remaining, next_sequence)]


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """List combinations of up to three observed lengths that fill a sequence exactly, longest first and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    lengths = np.flatnonzero(is_present)
    patterns = []
    for shortest in lengths[3 * lengths <= capacity][
        :: len(lengths) ** 2 // (12 * MAX_PATTERNS) + 1
    ]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        middle = middle[is_present[capacity - shortest - middle]]
        patterns.append(
            np.stack(
                [capacity - shortest - middle, middle, np.full(len(middle), shortest)],
                axis=1,
            )
        )
    return np.concatenate(patterns)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subset of the patterns and the non-negative repeat counts that best approximate the histogram.

    For every length, each pass adds the pattern with the steepest decrease in squared error to the active set, then
    runs gradient descent on that set only. This keeps the solution sparse and the counts large, limiting rounding loss.
    """
    repeats = np.zeros(len(patterns))
    residual = histogram.astype(float)
    for _ in range(_PRICING_PASSES):
        gain = residual[patterns].sum(axis=1)
        best_gain = np.full(len(histogram), 1e-6)
        np.maximum.at(best_gain, patterns.ravel(), gain.repeat(3))
        candidates, positions = np.nonzero(best_gain[patterns] == gain[:, None])
        _, first_per_length = np.unique(
            patterns[candidates, positions], return_index=True
        )
        active_set = np.union1d(np.flatnonzero(repeats), candidates[first_per_length])
        repeats[active_set] = _projected_gradient_descent(
            patterns[active_set], repeats[active_set], histogram
        )
        residual = _histogram_residual(
            patterns[active_set], repeats[active_set], histogram
        )
    return patterns[repeats > 0], repeats[repeats > 0]


def _histogram_residual(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    residual = histogram - np.bincount(
        patterns.ravel(), repeats.repeat(3), len(histogram)
    )
    residual[0] = 0
    return residual


def _projected_gradient_descent(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for patterns whose lengths are widely shared."""
    length_counts = np.bincount(patterns.ravel(), minlength=1)
    length_counts[0] = 0
    step_size = 1 / length_counts[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(_STEPS_PER_PASS):
        updated = np.maximum(
            0,
            lookahead
            + step_size
            * _histogram_residual(patterns, lookahead, histogram)[patterns].sum(axis=1),
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def best_fit_decreasing(
    histogram: list[int], next_sequence: int = 0
) -> Iterator[PlacementRun]:
    """Run best-fit decreasing bin packing on a histogram, filling sequences with identical contents in bulk."""
    capacity = len(histogram) - 1
    open_bins: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        count = histogram[length]
        while count:
            best_fit_index = bisect_left(open_bins, (length,))
            if best_fit_index < len(open_bins):
                free_space, first_sequence, n_sequences = open_bins.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = next_sequence
                n_sequences = -(-count // (capacity // length))
                next_sequence += n_sequences
            per_sequence = free_space // length
            n_placed = min(count, per_sequence * n_sequences)
            yield PlacementRun(
                length, n_placed, first_sequence, per_sequence, capacity - free_space
            )
            count -= n_placed

            n_full, remainder = divmod(n_placed, per_sequence)
            n_used = n_full + (remainder > 0)
            for n_added, start, end in (
                (per_sequence, 0, n_full),
                (remainder, n_full, n_used),
                (0, n_used, n_sequences),
            ):
                if end > start and free_space > n_added * length:
                    insort(
                        open_bins,
                        (
                            free_space - n_added * length,
                            first_sequence + start,
                            end - start,
                        ),
                    )
