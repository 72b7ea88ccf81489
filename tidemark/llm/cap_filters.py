"""Spherical locality-sensitive filters (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a vector passes it if it lies in the spherical cap around that direction. Similar vectors
share filters, while dissimilar ones rarely do if the caps are small. Covering the sphere with small caps requires
billions of directions, so they are structured as a *product code*: all concatenations of one short random codeword per
block of coordinates. The filters that a vector passes can then be enumerated without an exhaustive search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Lower-dimensional vectors are embedded in this many dimensions so that the random codewords are diverse enough.
_MIN_DIMENSIONS = 64

# Fraction of vectors that pass at least one filter of a code. Many sparse codes yield fewer filters than a few dense ones.
_PASS_RATE = 0.3

_CALIBRATION_PAIRS = 2_048
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class SphericalCapFilters:
    """Settings for filters with a false negative rate of about ``miss_rate`` at a cosine similarity of ``threshold``.

    More similar pairs are missed far less often. Each code has ``words ** blocks`` directions. The default of a billion
    gives each vector about one random collision per three million other vectors; for billions of vectors, add a block.
    """

    threshold: float = 0.98
    miss_rate: float = 2e-5
    blocks: int = 3
    words: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and 1 < self.words**self.blocks <= 1 << 50
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < miss_rate < 1, and 2 to 2**50 directions per code."
            )


class Calibration(NamedTuple):
    """The minimum dot product needed to pass a filter (``height``) and the number of independent codes."""

    height: float
    codes: int


class ProductCodes:
    """Filters for vectors of a given dimension. They are determined by the settings, so all tasks build the same ones.

    Computing the ``calibration`` is far more expensive than building the filters, so it is computed once and reused.
    """

    def __init__(
        self,
        settings: SphericalCapFilters,
        dimensions: int,
        calibration: Calibration | None = None,
    ) -> None:
        rng = np.random.default_rng([settings.seed, dimensions])
        block_dim = math.ceil(max(dimensions, _MIN_DIMENSIONS) / settings.blocks)
        total_dim = block_dim * settings.blocks
        codebooks = _l2_normalize(
            rng.standard_normal((settings.blocks, settings.words, block_dim))
        ) / math.sqrt(settings.blocks)
        self._words = np.ascontiguousarray(codebooks.transpose(0, 2, 1), np.float32)
        self._rotation = np.linalg.qr(
            rng.standard_normal((total_dim, dimensions))
        ).Q.T.astype(np.float32)
        self.calibration = calibration or self._calibrate(settings, rng.spawn(1)[0])
        self._orders = [
            rng.permutation(total_dim) for _ in range(self.calibration.codes)
        ]

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every vector-filter pair whose dot product is at least ``height``."""
        rows, filter_ids = [], []
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            rotated = (
                unit_vectors[start : start + _VECTOR_BATCH_SIZE].astype(np.float32)
                @ self._rotation
            )
            for code_id, permutation in enumerate(self._orders):
                batch_rows, direction_ids = _list_decode(
                    self._scores(rotated.take(permutation, axis=1)),
                    self.calibration.height,
                )
                rows.append(start + batch_rows)
                filter_ids.append(direction_ids * len(self._orders) + code_id)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def direction(self, filter_id: int) -> np.ndarray:
        """Return a filter's direction in the coordinate space of the input vectors."""
        direction_id, code_id = divmod(filter_id, len(self._orders))
        codeword_ids = np.unravel_index(
            direction_id, [codebook.shape[1] for codebook in self._words]
        )
        return self._rotation[:, self._orders[code_id]] @ np.concatenate(
            [codebook[:, i] for codebook, i in zip(self._words, codeword_ids)]
        )

    def __len__(self) -> int:
        return len(self._orders) * self._words.shape[2] ** len(self._words)

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each block of each vector with every codeword for that block."""
        return (
            vectors.reshape(len(vectors), len(self._words), -1).transpose(1, 0, 2)
            @ self._words
        )

    def _calibrate(
        self, settings: SphericalCapFilters, rng: np.random.Generator
    ) -> Calibration:
        """Calibrate on random vector pairs. The rotation makes every pair look random, so the result holds for any data."""
        anchors, orthogonal = _l2_normalize(
            rng.standard_normal(
                (2, _CALIBRATION_PAIRS, self._rotation.shape[1]), np.float32
            )
        )
        orthogonal = _l2_normalize(
            orthogonal - anchors * np.vecdot(anchors, orthogonal)[:, None]
        )
        neighbours = (
            settings.threshold * anchors
            + math.sqrt(1 - settings.threshold**2) * orthogonal
        )
        min_score = float(
            np.quantile(self._scores(anchors).max(axis=2).sum(axis=0), 1 - _PASS_RATE)
        )
        decoded = (
            _list_decode(self._scores(vectors), min_score)
            for vectors in (anchors, neighbours)
        )
        collisions = np.intersect1d(
            *(
                direction_ids * _CALIBRATION_PAIRS + rows
                for rows, direction_ids in decoded
            )
        )
        recall_per_code = (
            max(1, len(np.unique(collisions % _CALIBRATION_PAIRS))) / _CALIBRATION_PAIRS
        )
        return Calibration(
            min_score,
            math.ceil(math.log(settings.miss_rate) / math.log1p(-recall_per_code)),
        )


def _list_decode(scores: np.ndarray, min_score: float) -> tuple[np.ndarray, np.ndarray]:
    """List-decode block by block, pruning prefixes that cannot reach ``min_score`` with the best remaining codewords.

    Every retained prefix extends to a matching filter, so the cost is proportional to the output size.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - min_score
    rows = np.flatnonzero(slack >= 0)
    slack = slack[rows]
    direction_ids = np.zeros(len(rows), np.int64)
    for block_scores, block_max in zip(scores, max_scores):
        score_gap = block_max[rows, None] - block_scores[rows]
        prefix_indices, codeword_ids = np.nonzero(score_gap <= slack[:, None])
        rows = rows[prefix_indices]
        slack = slack[prefix_indices] - score_gap[prefix_indices, codeword_ids]
        direction_ids = direction_ids[prefix_indices] * scores.shape[2] + codeword_ids
    return rows, direction_ids


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
