"""Near-duplicate document detection with b-bit MinHash (Li and König, WWW 2010).

1. Sketch each document in a single pass: shingle set digest, LSH band keys and the low bits of its MinHash values.
2. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
3. Group representatives that share a band key into candidates.
4. Compare packed signatures and drop candidates whose estimated similarity is significantly below the threshold.
5. Join the texts of the remaining candidates only, and verify their edges with exact Jaccard similarity.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import circles
from tidemark.llm.circles import intersection_sizes
from tidemark.llm.frames import deduplicate_by_id
from tidemark.llm.texts import (
    HashedWords,
    combine_hashes,
    mix64,
    rebatch_texts,
    with_computed_columns,
)
from tidemark.session import materialize

_SKETCH_SCHEMA = "n_shingles long, digest binary, bands array<long>, signature binary"

# Apply the permutations to this many shingles at a time so that the products fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. A signature stores ``bits`` bits of each of ``permutations`` MinHash values. LSH banding and the
    signature filter each have a false negative rate of at most ``miss_rate`` for a pair exactly at the threshold, and
    a much lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 5e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
            and 0 < self.bits <= 32
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < miss_rate < 1, a positive shingle size and 1 to 32 bits."
            )
        if (
            self.permutations % 64
            or (1 - self.threshold) ** max(self.permutations, 0) > self.miss_rate
        ):
            raise ValueError(
                "The permutations must be a multiple of 64, and enough to meet the miss rate."
            )

    def band_rows(self) -> int:
        """Return the largest number of rows per LSH band that satisfies ``miss_rate``, to minimise candidates."""
        return max(
            rows
            for rows in range(1, self.permutations + 1)
            if (1 - self.threshold**rows) ** (self.permutations // rows)
            <= self.miss_rate
        )

    def lowest_estimate(self) -> float:
        """Return the estimate cutoff: a pair at the threshold falls below it with probability at most ``miss_rate``."""
        match_prob = self.threshold + (1 - self.threshold) * 2.0**-self.bits
        binomial_pmf = np.ones(1)
        for _ in range(self.permutations):
            binomial_pmf = np.convolve(binomial_pmf, [1 - match_prob, match_prob])
        return float(
            self._corrected(
                np.searchsorted(np.cumsum(binomial_pmf), self.miss_rate, side="right")
            )
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = HashedWords.of(pc.ascii_lower(texts)).padded(self.shingle_words)
        hashes, starts = words.windows(self.shingle_words)
        offsets = np.searchsorted(words.rows[starts], np.arange(len(texts) + 1))
        sorted_hashes = (
            np.sort(hashes[start:end]) for start, end in itertools.pairwise(offsets)
        )
        return [
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
            for values in sorted_hashes
        ]

    def sketch(self, arrays: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        """Compute the shingle count, shingle set digest, LSH band keys and packed signature of each text."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.permutations, dtype=np.uint32
            )
            | 1
        )
        salts = np.arange(self.permutations, dtype=np.uint64) << 32
        n_rows = self.band_rows()
        n_bands = self.permutations // n_rows
        for texts in rebatch_texts(arrays):
            shingle_sets = self.shingle_sets(texts)
            minhashes = mix64(
                np.stack(
                    [
                        _minhash_signature(shingles, multipliers)
                        for shingles in shingle_sets
                    ]
                )
                | salts
            )
            band_keys = combine_hashes(
                minhashes[:, row : n_bands * n_rows : n_rows] for row in range(n_rows)
            ).view(np.int64)
            bit_planes = [
                np.packbits((minhashes >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ]
            columns = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_bands,
                    band_keys.ravel(),
                ),
                "signature": pa.array(row.tobytes() for row in np.hstack(bit_planes)),
            }
            yield pa.record_batch(columns).to_struct_array()

    def estimates(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the ``left`` and ``right`` signatures."""
        left_signatures, right_signatures = (
            np.frombuffer(b"".join(side.to_pylist()), np.uint64)
            .reshape(len(side), self.bits, -1)
            .T
            for side in (left, right)
        )
        matches = np.full((len(left), len(right)), self.permutations, np.int32)
        for left_bits, right_bits in zip(left_signatures, right_signatures):
            matches -= np.bitwise_count(
                np.bitwise_or.reduce(
                    left_bits[:, :, None].copy() ^ right_bits[:, None, :].copy()
                )
            )
        return self._corrected(matches)

    def confirmed(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the text pairs whose exact similarity meets the threshold, using integer arithmetic."""
        left_sets = self.shingle_sets(left)
        right_sets = left_sets if right is left else self.shingle_sets(right)
        intersection = intersection_sizes(left_sets, right_sets)
        union = (
            np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
            - intersection
        )
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return ratio.denominator * intersection >= ratio.numerator * union

    def _corrected(self, matches: np.ndarray) -> np.ndarray:
        """Convert MinHash match counts to similarity estimates, correcting for random b-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (matches / self.permutations - collision_prob) / (1 - collision_prob)


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = circles.BLOCK_ROWS
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is marked
    ``kept``. Full texts are compared after ASCII lowercasing. A text that is null or has no words has no shingles and
    never matches, even against an identical text. Rows with a null id are dropped, duplicate ids keep the text that
    sorts first, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))
    sketches = materialize(
        with_computed_columns(docs, "text", minhash.sketch, _SKETCH_SCHEMA).drop("text")
    )
    digest_groups = (
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id"), F.count("*"))
    )
    duplicate_digests = materialize(
        digest_groups.toDF("digest", "first", "copies").where(F.col("copies") > 1)
    )
    nodes = sketches.join(duplicate_digests, "digest", "left").withColumn(
        "node", F.coalesce("first", "doc_id")
    )
    representatives = nodes.where(
        (F.col("node") == F.col("doc_id")) & (F.col("n_shingles") > 0)
    )

    candidates = circles.candidate_groups_from_buckets(
        representatives.select("node", F.explode("bands").alias("bucket"))
    )
    with_signatures = candidates.hint("merge").join(
        sketches.select("doc_id", "signature").toDF("node", "payload"), "node"
    )
    cutoff = minhash.lowest_estimate()
    candidate_edges = circles.link_candidate_groups(
        with_signatures,
        lambda left, right: minhash.estimates(left, right) >= cutoff,
        block_rows,
    )
    with_texts = (
        circles.candidate_groups_from_stars(candidate_edges)
        .hint("merge")
        .join(docs.toDF("node", "payload"), "node")
    )
    edges = circles.link_candidate_groups(with_texts, minhash.confirmed, block_rows)
    return circles.with_components(nodes, edges, "doc_id").select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each permutation. Multiplying by an odd number permutes the 32-bit integers."""
    minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    values = shingles.astype(np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes
