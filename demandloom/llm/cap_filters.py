"""Locality-sensitive spherical-cap filters built from random product codes (Becker et al., 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap height. Each direction
concatenates one codeword from each of a few small subcodes, so the filters that a vector passes can be enumerated
without an exhaustive search.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

NUM_SUBCODES = 3
SKETCH_BITS = 128

# Lower-dimensional vectors are padded so that small caps stay wide enough to contain near neighbours.
_MIN_DIMENSION = 64
_VECTORS_PER_DIRECTION = 60
# A vector that passes one direction of a code tends to pass several, so many selective codes outperform a few permissive ones.
_CODE_PASS_RATE = 0.25
_NUM_TRIALS = 4000


class SphericalCapFilters(NamedTuple):
    """A set of ``codes`` independent product codes with ``words`` codewords per subcode, generated from ``seed``."""

    dimension: int
    words: int
    codes: int
    height: float
    max_sketch_distance: int
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimension: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> SphericalCapFilters:
        """Calibrate filters so that a pair with cosine similarity ``threshold`` is missed with probability ``miss_rate``.

        Code size grows with ``num_vectors``, so each filter holds tens of vectors at any scale. The cap height
        and the number of codes are estimated by simulating one code on random pairs at the threshold.
        """
        dimension = -(-max(dimension, _MIN_DIMENSION) // NUM_SUBCODES) * NUM_SUBCODES
        num_codewords = max(
            4, math.ceil((num_vectors / _VECTORS_PER_DIRECTION) ** (1 / NUM_SUBCODES))
        )
        flip_prob = math.acos(threshold) / math.pi
        sketch_distance = (
            math.ceil(
                SKETCH_BITS * flip_prob
                + 5 * math.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
            )
            + 1
        )
        trial = cls(dimension, num_codewords, 1, 0.0, sketch_distance, seed)

        anchors, orthogonal = normalize_rows(
            np.random.default_rng(seed).standard_normal((2, _NUM_TRIALS, dimension))
        )
        orthogonal = normalize_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        height = np.quantile(
            trial.word_scores(anchors, 0).max(axis=2).sum(axis=0), 1 - _CODE_PASS_RATE
        )
        trial = trial._replace(height=float(height))
        collisions = np.intersect1d(
            *(
                filter_ids * _NUM_TRIALS + rows
                for rows, filter_ids in map(trial.decode, (anchors, neighbours))
            )
        )
        hit_rate = max(len(np.unique(collisions % _NUM_TRIALS)), 1) / _NUM_TRIALS
        return trial._replace(
            codes=math.ceil(math.log(miss_rate) / math.log(1 - hit_rate))
        )

    def rotation(self) -> np.ndarray:
        """Return a random rotation matrix, which spreads any vector evenly across the coordinates."""
        return np.linalg.qr(
            np.random.default_rng([self.seed, 0]).standard_normal((self.dimension,) * 2)
        )[0]

    def word_scores(self, rotated: np.ndarray, code_index: int) -> np.ndarray:
        """Return each codeword's contribution to a direction's inner product, indexed by (subcode, vector, codeword)."""
        rng = np.random.default_rng([self.seed, 1, code_index])
        subvectors = rotated[
            :, rng.permutation(self.dimension).reshape(NUM_SUBCODES, -1)
        ].transpose(1, 0, 2)
        codewords = normalize_rows(
            rng.standard_normal((NUM_SUBCODES, self.words, subvectors.shape[2]))
        ) / math.sqrt(NUM_SUBCODES)
        return subvectors @ codewords.transpose(0, 2, 1)

    def decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all passing (row index, filter id) pairs, pruning partial directions that cannot reach the cap height."""
        matches = []
        for code_index in range(self.codes):
            scores = self.word_scores(rotated, code_index)
            max_scores = scores.max(axis=2)
            rows = np.arange(len(rotated))
            filter_ids = np.full(len(rotated), code_index)
            partial_scores = np.zeros(len(rotated))
            for subcode in range(NUM_SUBCODES):
                extended_scores = partial_scores[:, None] + scores[subcode, rows]
                prefix_idx, word_idx = np.nonzero(
                    extended_scores + max_scores[subcode + 1 :].sum(axis=0)[rows, None]
                    >= self.height
                )
                rows = rows[prefix_idx]
                filter_ids = filter_ids[prefix_idx] * self.words + word_idx
                partial_scores = extended_scores[prefix_idx, word_idx]
            matches.append([rows, filter_ids])
        rows, filter_ids = np.concatenate(matches, axis=1)
        return rows, filter_ids

    def sketches(self, rotated: np.ndarray) -> np.ndarray:
        """Return SimHash sketches: one sign bit for each of ``SKETCH_BITS`` random hyperplanes, packed into 64-bit integers."""
        hyperplanes = np.random.default_rng([self.seed, 2]).standard_normal(
            (self.dimension, SKETCH_BITS)
        )
        return np.packbits(rotated @ hyperplanes > 0, axis=1).view(np.int64)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
