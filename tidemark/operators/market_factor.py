"""The market factor: the first principal component of the coins' standardised returns.

With Z as the coins-by-days matrix, the loadings are the leading eigenvector of Z Z', which has one row per coin. They
are computed from the Gram matrix Z' Z instead, whose size depends on the number of days rather than coins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import compute_log_returns
from tidemark.operators.tile_math import iter_z_scores
from tidemark.operators.tiles import pack_eligible_series
from tidemark.session import shuffle_partitions

# Maximum number of cells in the matrix sent to and collected from the tasks (32 MB).
MAX_BASIS_CELLS = 1 << 22

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 500


def compute_market_factor(
    panel: DataFrame, min_returns: int = 30, max_basis_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Compute each coin's ``loading`` on the market factor, and the factor's explained variance ratio.

    Uses subspace iteration. Up to about 2,000 days, the basis spans all days and a single pass is exact.
    """
    series = pack_eligible_series(
        compute_log_returns(panel), ["asset"], "log_return", min_returns
    )
    day_counts = (
        series.select(F.explode("days").alias("day"))
        .groupBy("day")
        .count()
        .toArrow()
        .sort_by("day")
    )
    days = day_counts["day"].to_numpy()
    trace = float(day_counts["count"].to_numpy().sum())
    eigenvalue, eigenvector = (
        _leading_eigenpair(series, days, max_basis_cells)
        if len(days)
        else (1.0, np.empty(0))
    )
    weights = eigenvector / np.sqrt(eigenvalue)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coins, z_scores in iter_z_scores(batches, days):
            return_counts = coins["days"].value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "asset": coins["asset"],
                    "returns": return_counts,
                    "loading": z_scores @ weights,
                }
            )

    loadings = series.mapInArrow(
        compute_loadings, "asset string, returns bigint, loading double"
    )
    return loadings.withColumn("explained_share", F.lit(eigenvalue / max(trace, 1.0)))


def _leading_eigenpair(
    series: DataFrame, days: np.ndarray, max_basis_cells: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue of Z' Z and its eigenvector, signed so the loadings have a non-negative sum."""
    width = min(len(days), max(2, max_basis_cells // len(days)))
    product = np.random.default_rng(0).standard_normal((len(days), width))
    for _ in range(_MAX_ITERATIONS):
        basis = np.eye(width) if width == len(days) else np.linalg.qr(product).Q
        product, day_totals = _apply_gram(series, days, basis)
        eigenvalues, subspace_vectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ subspace_vectors[:, -1]
        if (
            np.linalg.norm(product @ subspace_vectors[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, (
                -eigenvector if day_totals @ eigenvector < 0 else eigenvector
            )
    raise RuntimeError(
        f"The market factor did not settle within {_MAX_ITERATIONS} passes; raise max_basis_cells."
    )


def _apply_gram(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z' Z ``basis`` and the column sums of Z. A square basis is assumed to be the identity and is skipped.

    Each task's partial sum is split into one stripe per reducer, so the load on each reducer stays constant as the
    cluster grows.
    """
    num_partitions = shuffle_partitions(series.sparkSession)
    is_identity = basis.shape[1] == len(days)
    width = basis.shape[1]
    projection = None if is_identity else basis

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros((len(days), width + 1))
        for _, z_scores in iter_z_scores(batches, days):
            acc += z_scores.T @ np.column_stack(
                [
                    z_scores if is_identity else z_scores @ projection,
                    np.ones(len(z_scores)),
                ]
            )
        if acc.any():
            yield pa.record_batch(
                {
                    "stripe": np.arange(num_partitions),
                    "cells": np.array_split(acc.ravel(), num_partitions),
                }
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, cells in zip(batch["stripe"].to_pylist(), batch["cells"]):
                stripes[stripe] = stripes.get(stripe, 0.0) + cells.values.to_numpy()
        if stripes:
            yield pa.record_batch(
                {"stripe": list(stripes), "cells": list(stripes.values())}
            )

    schema = "stripe bigint, cells array<double>"
    partials = series.mapInArrow(compute_partial_sums, schema).repartitionById(
        num_partitions, F.col("stripe").cast("int")
    )
    stripes = partials.mapInArrow(merge_partial_sums, schema).toArrow()
    summed = np.concatenate(stripes.sort_by("stripe")["cells"].to_numpy()).reshape(
        len(days), -1
    )
    return summed[:, :-1], summed[:, -1]
