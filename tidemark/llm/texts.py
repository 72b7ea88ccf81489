"""Work on Arrow arrays of texts inside a task, in slices small enough to keep a worker's memory flat."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.frames import unique_column_name

SLICE_BYTES = 1 << 20

# Every row counts for this much more, which bounds the number of very short texts in a slice.
_ROW_BYTES = 256


def with_computed_columns(
    rows: DataFrame,
    column: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
    schema: str,
) -> DataFrame:
    """``rows`` with the fields that ``compute`` makes of one column. They replace columns of the same names.

    In a text, bytes that are no UTF-8 reach ``compute`` as U+FFFD.
    """
    source = (
        F.make_valid_utf8(column)
        if rows.select(column).dtypes[0][1] == "string"
        else F.col(column)
    )
    fields = StructType.fromDDL(schema)
    name = unique_column_name(rows)

    @F.arrow_udf(fields)
    def computed_fields(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return compute(arrays)

    # Declared deterministic, the function would run once more for a filter on its result.
    computed = rows.withColumn(name, computed_fields.asNondeterministic()(source))
    return computed.withColumns(
        {field: F.col(name)[field] for field in fields.names}
    ).drop(name)


def slices_by_length(lengths: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive runs of whole rows whose lengths add up to about ``size``."""
    ends = np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES)
    cuts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*cuts, len(lengths)]))


def rebatch_texts(
    arrays: Iterator[pa.Array], size: int = SLICE_BYTES, keep_nulls: bool = False
) -> Iterator[pa.Array]:
    """All texts of ``arrays`` in order, in arrays of about ``size`` bytes. Null texts become empty, unless kept."""
    for texts in arrays:
        for rows in slices_by_length(pc.binary_length(texts), size):
            yield texts[rows] if keep_nulls else texts[rows].fill_null("")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls laid end to end, and the offsets at which they start and the last one ends."""
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers in which every bit affects every other (SplitMix64's finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(parts: Iterator[np.ndarray]) -> np.ndarray:
    """One hash of several well-mixed ones, element by element. Their order counts."""
    combined = next(parts).copy()
    for part in parts:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += part
    return mix64(combined)


class HashedWords(NamedTuple):
    """The words of several texts in order, as 64-bit hashes, each with the row of the text that it stands in."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        rows = pc.list_parent_indices(pieces).to_numpy()[is_word]
        return cls(
            hashes[coded.indices.to_numpy()[is_word]],
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def padded(self, width: int) -> HashedWords:
        """The same words, with fillers after those of each text that has some, but fewer than ``width``."""
        missing = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        rows = np.repeat(np.arange(len(missing)), missing)
        places = np.cumsum(self.counts)[rows]
        return HashedWords(
            np.insert(self.hashes, places, 0),
            np.insert(self.rows, places, rows),
            self.counts + missing,
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each run of ``width`` words within one text, and the place of its first word in ``hashes``."""
        count = max(len(self.hashes) - width + 1, 0)
        starts = np.flatnonzero(self.rows[:count] == self.rows[width - 1 :])
        return (
            combine_hashes(self.hashes[at : at + count] for at in range(width))[starts],
            starts,
        )
