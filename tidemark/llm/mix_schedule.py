"""Assign source blocks to the slots of a data mix. Any task can compute any shard independently from the seed."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tidemark.llm.texts import mix64

_FEISTEL_ROUNDS = 6


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` across sources by weight, capping each source at ``max_epochs`` times its size.

    The excess from capped sources is redistributed by weight. If all are capped, the targets fall short of ``total``.
    """
    targets = [0.0] * len(sizes)
    exact_weights = [Fraction(weight) for weight in weights]
    remaining = Fraction(total)
    remaining_weight = sum(exact_weights)
    for source in sorted(
        np.flatnonzero(weights),
        key=lambda source: sizes[source] / exact_weights[source],
    ):
        target = min(
            remaining * exact_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining, remaining_weight = (
            float(target),
            remaining - target,
            remaining_weight - exact_weights[source],
        )
    return targets


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` selected by its key.

    Uses a Feistel network wide enough for the count, with cycle walking: it is reapplied until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                mix64(key + _FEISTEL_ROUNDS * low + round_index) & mask
            )
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """Plan for sampling ``quotas`` tokens from sources of ``sizes`` tokens into shards of ``shard_blocks`` blocks."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_length: int
    shard_blocks: int
    seed: int

    def shards(self) -> int:
        return math.ceil(self._draws().sum() / self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the ``source_no``, ``epoch``, ``block`` and ``length`` of each ``slot`` in a shard.

        Draws from a source are numbered across all shards. Each epoch uses every block once: the full blocks in a
        per-epoch random order, then the trailing partial block. The last draw is truncated to meet the quota.
        """
        counts, prior_counts = self._counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        draw_indices = (prior_counts - (np.cumsum(counts) - counts))[
            sources
        ] + np.arange(len(sources))
        sizes = self.sizes[sources]
        epochs, positions = np.divmod(draw_indices, -(-sizes // self.block_length))
        remaining_tokens = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - positions * self.block_length
        )

        blocks = positions.copy()
        n_full_blocks = sizes // self.block_length
        keys = mix64(
            mix64(np.array([self.seed], np.uint64))
            + (sources << 32 | epochs).astype(np.uint64)
        )
        is_full = positions < n_full_blocks
        blocks[is_full] = permute(
            positions[is_full], n_full_blocks[is_full], keys[is_full]
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(sources)
            ),
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "length": np.minimum(remaining_tokens, self.block_length),
        }

    def _draws(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_length) - (
            -remainder // self.block_length
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for this shard and for all preceding shards combined.

        The shard range is bisected repeatedly. The first half samples multinomial counts and the second gets the
        remainder, so counts vary between shards but still sum to the quotas.
        """
        counts = self._draws()
        start = 0
        end = self.shards()
        prior_counts = np.zeros_like(counts)
        while end - start > 1:
            mid = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_capped_multinomial(
                rng, (mid - start) * self.shard_blocks, counts
            )
            if shard < mid:
                counts, end = left_counts, mid
            else:
                counts = counts - left_counts
                prior_counts = prior_counts + left_counts
                start = mid
        return counts, prior_counts


def _sample_capped_multinomial(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample counts for ``n_slots`` in proportion to ``available``, resampling any excess over a source's capacity."""
    counts = np.zeros_like(available)
    while n_unfilled := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts
