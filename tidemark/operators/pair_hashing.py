"""Find highly correlated pairs with random-hyperplane locality-sensitive hashing (LSH; Charikar, STOC 2002).

Each coin gets a 512-bit signature per quarter. The fraction of bits that differ between two signatures approximates
the angle between the series divided by pi. A band is a small subset of those bits. To avoid comparing all pairs, only
coins that collide in a band become candidates. A Hamming distance filter on the full signature removes nearly all
false positives, and series are joined and correlated exactly only for the remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import quarter_label
from tidemark.operators.keyed import repartition_by_key
from tidemark.operators.series import compute_log_returns
from tidemark.operators.tile_math import correlate_rows, build_day_matrix
from tidemark.operators.tiles import BLOCK_SIZE, pack_eligible_series
from tidemark.session import materialize

_DAYS_IN_QUARTER = 92
_WORDS, _WORD_BITS = 8, 64
_MIN_BAND_BITS = 8

_BUCKET_KEY = ["time_period", "band", "bucket"]
_PAIR_KEY = ["coin1", "coin2", "time_period"]


def find_correlated_pairs_by_quarter(
    panel: DataFrame,
    threshold: float = 0.9,
    min_days: int = 75,
    recall: float = 0.99,
    bucket_size: int = 32,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find pairs whose return correlation within a quarter is at least ``threshold``, in sub-quadratic time.

    Each qualifying pair is found with probability at least ``recall`` regardless of the number of coins, and all
    reported values are exact. Bands widen with the number of coins to keep the average bucket below ``bucket_size``.
    Oversized buckets are split into blocks of ``block_size``, never truncated.
    """
    returns = compute_log_returns(panel).withColumn(
        "time_period", quarter_label(F.col("date"))
    )
    day_of_quarter = F.datediff("date", F.trunc("date", "quarter"))
    series = pack_eligible_series(
        returns, ["asset", "time_period"], "log_return", min_days, day_of_quarter
    )
    signatures = materialize(_compute_signatures(series, seed))
    num_coins = (
        signatures.groupBy("time_period").count().agg(F.max("count")).first()[0] or 1
    )
    # Non-overlapping days increase the angle between two series, so tune the search for a lower cosine similarity.
    mismatch_rate = (
        math.acos(threshold * math.sqrt(min(1.0, min_days / _DAYS_IN_QUARTER)))
        / math.pi
    )
    masks = build_band_masks(num_coins / bucket_size, mismatch_rate, recall, seed)
    margin = NormalDist().inv_cdf(recall) * math.sqrt(
        mismatch_rate * (1 - mismatch_rate) / (_WORDS * _WORD_BITS)
    )
    candidates = _find_candidate_pairs(
        signatures, masks, mismatch_rate + margin, block_size
    )
    pairs = _correlate_pairs(candidates, series)
    return pairs.where(
        (F.col("shared_days") >= min_days) & (F.col("correlation") >= threshold)
    )


def build_band_masks(
    buckets: float, differing: float, recall: float, seed: int
) -> list[int]:
    """Build enough LSH band masks to reach ``recall`` for pairs whose fraction of mismatched bits is ``differing``.

    Each band has at least ``buckets`` buckets. Band n applies its mask to word n modulo 8 of the signature.
    """
    band_bits = max(_MIN_BAND_BITS, math.ceil(math.log2(buckets)))
    rng = np.random.default_rng(seed)
    band_miss_prob = 1 - (1 - differing) ** band_bits
    num_bands = math.ceil(math.log(1 - recall, band_miss_prob)) if band_miss_prob else 1
    return [
        int(np.sum(1 << rng.choice(_WORD_BITS, band_bits, replace=False)))
        for _ in range(num_bands)
    ]


def _compute_signatures(series: DataFrame, seed: int) -> DataFrame:
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (_DAYS_IN_QUARTER, _WORDS * _WORD_BITS)
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = build_day_matrix(batch, np.arange(_DAYS_IN_QUARTER))
            sign_bits = (
                np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
                @ hyperplanes
                > 0
            )
            words = pa.array(
                list(np.packbits(sign_bits, axis=1).view(np.int64)),
                pa.list_(pa.int64()),
            )
            yield batch.select(["asset", "time_period"]).append_column(
                "signature", words
            )

    return series.mapInArrow(
        hash_batches, "asset string, time_period string, signature array<bigint>"
    )


def _find_candidate_pairs(
    signatures: DataFrame, masks: list[int], max_mismatch_rate: float, block_size: int
) -> DataFrame:
    """Return pairs that collide in a band and whose signatures differ by at most ``max_mismatch_rate``.

    Each pair is emitted once, from the first band in which it collides.
    """

    def get_bucket(signature_col: str, mask: Column, band: Column) -> Column:
        return F.col(signature_col)[band % _WORDS].bitwiseAND(mask)

    def is_earlier_collision(mask: Column, band: Column) -> Column:
        return (band < F.col("band")) & (
            get_bucket("signature1", mask, band) == get_bucket("signature2", mask, band)
        )

    band_masks = F.lit(masks).cast("array<bigint>")
    members = signatures.select("*", F.posexplode(band_masks).alias("band", "mask"))
    members = members.withColumn(
        "bucket", get_bucket("signature", F.col("mask"), F.col("band"))
    )
    oversized = (
        members.groupBy(*_BUCKET_KEY)
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where("blocks > 1")
    )
    members = members.join(materialize(oversized), _BUCKET_KEY, "left").fillna(
        {"blocks": 1}
    )
    tile_key = [*_BUCKET_KEY, "block1", "block2"]

    def build_join_side(side: int, other_side: int) -> DataFrame:
        tiled = members.select(
            *_BUCKET_KEY,
            F.pmod(F.xxhash64("asset"), "blocks").alias(f"block{side}"),
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(
                f"block{other_side}"
            ),
            F.col("asset").alias(f"coin{side}"),
            F.col("signature").alias(f"signature{side}"),
        )
        return repartition_by_key(tiled, *tile_key).hint("merge")

    hamming_distance = sum(
        F.bit_count(F.col("signature1")[i].bitwiseXOR(F.col("signature2")[i]))
        for i in range(_WORDS)
    )
    is_similar = (F.col("coin1") < F.col("coin2")) & (
        hamming_distance <= max_mismatch_rate * _WORDS * _WORD_BITS
    )
    is_first_collision = F.size(F.filter(band_masks, is_earlier_collision)) == 0
    return (
        build_join_side(1, 2)
        .join(build_join_side(2, 1), tile_key)
        .where(is_similar & is_first_collision)
        .select(*_PAIR_KEY)
    )


def _correlate_pairs(pairs: DataFrame, series: DataFrame) -> DataFrame:
    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (
                pa.RecordBatch.from_struct_array(batch[name])
                for name in ("series1", "series2")
            )
            x, y = (
                build_day_matrix(side, np.arange(_DAYS_IN_QUARTER)) for side in sides
            )
            result = batch.select(_PAIR_KEY).append_column(
                "shared_days", pa.array((~np.isnan(x + y)).sum(axis=1))
            )
            yield result.append_column(
                "correlation",
                pa.array(correlate_rows(x, y).clip(-1, 1), from_pandas=True),
            )

    packed = series.select("asset", "time_period", F.struct("days", "values")).hint(
        "merge"
    )
    for side in (1, 2):
        pairs = pairs.join(
            packed.toDF(f"coin{side}", "time_period", f"series{side}"),
            [f"coin{side}", "time_period"],
        )
    schema = "coin1 string, coin2 string, time_period string, shared_days bigint, correlation double"
    return pairs.mapInArrow(correlate, schema)
