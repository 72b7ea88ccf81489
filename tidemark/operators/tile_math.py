"""Matrix operations that run within a single task on a bounded block of packed series.

A packed series is an Arrow row with parallel lists ``days`` and ``values``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of elements per intermediate matrix, regardless of tile size.
WORKING_CELLS = 1 << 18

# Correlations are ranked to twelve decimal places to ignore floating-point noise.
RANKING_SCALE = 1e12

# Catastrophic cancellation threshold: results are unreliable below this ratio of centred to raw sum of squares.
_CANCELLATION = 1e-4

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
Selector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_day_matrix(series: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per series and one column per day in sorted ``days``. Missing values are NaN."""
    series_days = pc.list_flatten(series["days"]).to_numpy()
    values = pc.list_flatten(series["values"]).to_numpy(zero_copy_only=False)
    rows = np.repeat(
        np.arange(len(series)),
        pc.list_value_length(series["days"]).fill_null(0).to_numpy(),
    )
    columns = np.searchsorted(days, series_days)
    is_match = np.append(days, np.nan)[columns] == series_days
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[rows[is_match], columns[is_match]] = values[is_match]
    return matrix


def iter_z_scores(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded chunks of series with the row-wise z-scores of their day matrix. Missing days are zero."""
    chunk_size = max(1, WORKING_CELLS // max(1, len(days)))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            matrix = build_day_matrix(chunk, days)
            centred = matrix - np.nanmean(matrix, axis=1, keepdims=True)
            yield chunk, np.nan_to_num(
                centred / np.nanstd(centred, axis=1, keepdims=True)
            )


def iter_tile_pairs(
    tile: pa.Table,
    min_days: int,
    selector: Selector,
    calendar: np.ndarray | None = None,
) -> Iterator[Pairs]:
    """Yield both row indices, the shared day count and the correlation of selected pairs between a tile's two blocks.

    ``selector`` receives two vectors of row indices and their correlation matrix, in which NaN marks too few
    shared days or a constant series. If ``calendar`` is omitted, all days are used.
    """
    if calendar is None:
        days, series_counts = np.unique(
            pc.list_flatten(tile["days"]).to_numpy(), return_counts=True
        )
        calendar = days[series_counts > 1]
    matrix = build_day_matrix(tile, calendar)
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    if not len(right):
        return
    first_days = np.isnan(matrix).cumprod(axis=1, dtype=bool).sum(axis=1)
    left, right = (
        side[np.argsort(first_days[side], kind="stable")] for side in (left, right)
    )
    scaled_right = _ScaledSeries.of(matrix[right])
    chunk_size = max(1, WORKING_CELLS // len(right))
    for start in range(0, len(left), chunk_size):
        # Skip days before the chunk's earliest series and, for a block paired with itself, the upper triangle.
        rows, width = left[start : start + chunk_size], (
            start + chunk_size if low == high else len(right)
        )
        columns, first_day = right[:width], first_days[rows[0]]
        pair_mask = (
            start + np.arange(len(rows))[:, None] > np.arange(len(columns))
        ) | (low != high)
        operands = _ScaledSeries.of(matrix[rows, first_day:]), _ScaledSeries(
            *(part[:width, first_day:] for part in scaled_right)
        )
        shared_days, correlation = _correlate(*operands, pair_mask, min_days)
        i, j = np.nonzero(pair_mask & selector(rows, columns, correlation))
        yield rows[i], columns[j], shared_days[i, j].astype(np.int64), correlation[i, j]


def make_top_k_selector(count: int, tile_size: int) -> Selector:
    """Return a selector for pairs in the running top ``count`` of either series. Ties go to the lower row index."""
    top_keys = np.full((tile_size, count), np.iinfo(np.int64).min)

    def update_top_k(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        top_keys[indices] = np.partition(
            np.hstack([top_keys[indices], keys]), -count, axis=1
        )[:, -count:]
        return keys >= top_keys[indices].min(axis=1, keepdims=True)

    def select(
        rows: np.ndarray, columns: np.ndarray, correlation: np.ndarray
    ) -> np.ndarray:
        score = (
            np.rint(np.fmax(correlation, -2.0) * RANKING_SCALE).astype(np.int64)
            * tile_size
        )
        in_top_k = (
            update_top_k(rows, score - columns)
            | update_top_k(columns, score.T - rows).T
        )
        return in_top_k & ~np.isnan(correlation)

    return select


def build_star_edges(
    nodes: pa.Array, batches: Iterable[tuple[np.ndarray, ...]]
) -> pa.Table:
    """Link the sorted ``nodes`` to the smallest node of their connected component, given edges as row index pairs."""
    root = np.arange(len(nodes))
    for i, j, *_ in batches:
        while (roots_differ := root[i] != root[j]).any():
            i, j = i[roots_differ], j[roots_differ]
            np.minimum.at(
                root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j])
            )
            while (root != root[root]).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "neighbour": nodes.take(root[non_roots])}
    )


def build_pair_table(
    tile: pa.Table, batches: Iterable[Pairs], carried: Iterable[str] = ()
) -> pa.Table:
    """Build one row per pair: ``carried`` tile columns, ``coin1``, ``coin2``, ``shared_days`` and ``correlation``."""
    empty_batch = (np.empty(0, np.int64),) * 3 + (np.empty(0),)
    i, j, shared_days, correlation = map(np.concatenate, zip(empty_batch, *batches))
    columns = {name: tile[name].take(i) for name in carried}
    columns |= {
        "coin1": tile["asset"].take(np.minimum(i, j)),
        "coin2": tile["asset"].take(np.maximum(i, j)),
    }
    return pa.table(
        columns
        | {
            "shared_days": shared_days,
            "correlation": pa.array(correlation, from_pandas=True),
        }
    )


class _ScaledSeries(NamedTuple):
    """The original series and a copy that is median-centred, scaled to [-1, 1] and zero-filled on missing days."""

    original: np.ndarray
    present: np.ndarray
    values: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> _ScaledSeries:
        present = ~np.isnan(matrix)
        values = np.zeros_like(matrix)
        if matrix.size:
            medians = np.take_along_axis(
                np.sort(matrix, axis=1), present.sum(axis=1, keepdims=True) // 2, axis=1
            )
            centred = np.where(present, matrix - medians, 0.0)
            max_abs = np.abs(centred).max(axis=1, keepdims=True)
            np.divide(centred, max_abs, out=values, where=max_abs > 0)
        return cls(matrix, present.astype(float), values, values**2)


def _correlate(
    x: _ScaledSeries, y: _ScaledSeries, mask: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute shared day counts and pairwise-complete Pearson correlations for all pairs, using six matrix products."""
    shared_days = x.present @ y.present.T
    sum_x = x.values @ y.present.T
    sum_y = x.present @ y.values.T
    sum_sq_x = x.squares @ y.present.T
    sum_sq_y = x.present @ y.squares.T
    is_valid = (
        mask & (shared_days >= max(min_days, 2)) & (sum_sq_x > 0) & (sum_sq_y > 0)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x.values @ y.values.T - sum_x * sum_y / shared_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    correlation[~is_valid] = np.nan

    is_unstable = (sum_sq_dev_x <= _CANCELLATION * sum_sq_x) | (
        sum_sq_dev_y <= _CANCELLATION * sum_sq_y
    )
    unstable_pairs = np.argwhere(is_valid & is_unstable)
    chunk_size = max(1, WORKING_CELLS // max(1, x.original.shape[1]))
    for start in range(0, len(unstable_pairs), chunk_size):
        i, j = unstable_pairs[start : start + chunk_size].T
        correlation[i, j] = correlate_rows(x.original[i], y.original[j])
    return shared_days, np.clip(correlation, -1.0, 1.0)


def correlate_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate each row of ``x`` with the matching row of ``y``, centring both over their shared days."""
    missing = np.isnan(x) | np.isnan(y)
    deviations = []
    with np.errstate(divide="ignore", invalid="ignore"):
        for values in (np.where(missing, np.nan, x), np.where(missing, np.nan, y)):
            values = values - np.nanmin(values, axis=1, keepdims=True)
            values = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
            deviations.append(values / np.linalg.norm(values, axis=1, keepdims=True))
    return np.einsum("ij,ij->i", *deviations)
