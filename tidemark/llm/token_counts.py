"""Count tokens without materializing token ids.

A tokenizer first splits a text into pre-tokens (roughly words), then splits each pre-token into subword pieces
independently. A text's token count is therefore the sum of frequency times piece count over its distinct pre-tokens,
and each piece count only needs to be computed once for the whole corpus.

Word frequencies make the join with piece counts heavily skewed, so it is split in two: the most common pre-tokens are
broadcast and aggregated map-side, and only the rare ones are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import deduplicate_by_id
from tidemark.llm.inputs import read_bytes
from tidemark.llm.pre_tokens import PreTokenizer, count_pieces
from tidemark.llm.texts import slices_by_length
from tidemark.operators.keyed import repartition_by_key
from tidemark.session import materialize, temporary_setting

# Identical segments within a slice of this size are pre-tokenized only once.
_SLICE_BYTES = 2 << 20

# Thresholds for broadcast candidates: maximum pre-token length, minimum occurrences in one slice, and the slice size.
_COMMON_BYTES = 64
_COMMON_REPEATS = 2
_COMMON_WITHIN_BYTES = 3 << 20

# Size of the Arrow batches sent to Python. The JVM holds one in memory, and the worker holds one or sometimes two.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

# Ratio between log-scale frequency bins. Pre-tokens in the same bin tie when the most common ones are selected.
_FREQUENCY_BIN_RATIO = 1.05


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_pre_tokens: int = 200_000
) -> DataFrame:
    """Return one row per document with its ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    Texts are counted without truncation or BOS/EOS tokens; a special token within a text counts as one token.
    At most ``broadcast_pre_tokens`` pre-tokens of up to 64 bytes are broadcast. This limit does not affect the counts.

    Null text is treated as empty. Rows with a null id are dropped, duplicate ids keep the text that sorts first, and
    other columns are ignored.
    """
    tokenizer_bytes = read_bytes(docs.sparkSession, tokenizer_path)
    pre_tokenizer = PreTokenizer(tokenizer_bytes)
    docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
    )
    token_count = F.sum(F.col("frequency") * F.coalesce("pieces", F.lit(1)))

    with temporary_setting(docs.sparkSession, _BATCH_SETTING, str(_BATCH_BYTES)):
        common = _with_piece_counts(
            _most_frequent_pre_tokens(docs, pre_tokenizer, broadcast_pre_tokens),
            tokenizer_bytes,
        )
        joined = pre_token_frequencies(docs, pre_tokenizer).join(
            F.broadcast(common), "pre_token", "left"
        )
        # Aggregate a document's common pre-tokens into one row with a null pre-token and its frequency in pieces.
        rare_pre_token = F.when(F.isnull("pieces"), F.col("pre_token")).alias(
            "pre_token"
        )
        partial_counts = materialize(
            joined.groupBy("doc_id", rare_pre_token).agg(token_count.alias("frequency"))
        )

    rare = partial_counts.where(F.col("pre_token").isNotNull())
    rare = rare.join(
        _with_piece_counts(rare.select("pre_token"), tokenizer_bytes), "pre_token"
    )
    all_counts = rare.unionByName(
        partial_counts.where(F.isnull("pre_token")), allowMissingColumns=True
    )

    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(
        all_counts.groupBy("doc_id").agg(token_count.alias("n_tokens")),
        "doc_id",
        "left",
    ).fillna(0)


def pre_token_frequencies(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Count the occurrences of each ``pre_token`` in each document."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _SLICE_BYTES):
            segments, segment_rows = pre_tokenizer.stretches(
                batch["text"].fill_null("")
            )
            encoded = segments.dictionary_encode()
            pre_token_lists = pre_tokenizer.split(encoded.dictionary)
            pre_tokens = pre_token_lists.flatten().dictionary_encode()
            pre_token_ids = pa.ListArray.from_arrays(
                pre_token_lists.offsets, pre_tokens.indices
            ).take(encoded.indices)
            row_indices = segment_rows[pc.list_parent_indices(pre_token_ids).to_numpy()]
            packed_keys, frequencies = np.unique(
                row_indices << 32 | pre_token_ids.flatten().to_numpy(),
                return_counts=True,
            )
            columns = (
                batch["doc_id"].take(packed_keys >> 32),
                pre_tokens.dictionary.take(packed_keys & 0xFFFFFFFF),
                frequencies,
            )
            yield pa.record_batch(list(columns), ["doc_id", "pre_token", "frequency"])

    return docs.mapInArrow(
        count_frequencies, "doc_id long, pre_token string, frequency long"
    )


def _most_frequent_pre_tokens(
    docs: DataFrame, pre_tokenizer: PreTokenizer, limit: int
) -> DataFrame:
    """Return up to ``limit`` of the most common pre-tokens. A histogram cutoff avoids sorting them all in one task."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _COMMON_WITHIN_BYTES):
            segments, counts = pc.value_counts(
                pre_tokenizer.stretches(batch["text"].fill_null(""))[0]
            ).flatten()
            is_repeated = pc.greater_equal(counts, _COMMON_REPEATS)
            pre_token_lists = pre_tokenizer.split(segments.filter(is_repeated))
            frequencies = counts.filter(is_repeated).take(
                pc.list_parent_indices(pre_token_lists)
            )
            yield pa.record_batch(
                {"pre_token": pre_token_lists.flatten(), "frequency": frequencies}
            )

    candidates = docs.select("text").mapInArrow(
        count_frequencies, "pre_token string, frequency long"
    )
    frequency_bin = F.floor(F.log(_FREQUENCY_BIN_RATIO, F.sum("frequency"))).alias(
        "level"
    )
    binned = materialize(
        candidates.where(F.octet_length("pre_token") <= _COMMON_BYTES)
        .groupBy("pre_token")
        .agg(frequency_bin)
    )
    histogram = (
        binned.groupBy("level").count().toArrow().sort_by([("level", "descending")])
    )
    top_bins = histogram["level"].filter(
        histogram["count"].to_numpy().cumsum() <= limit
    )
    return binned.where(F.col("level") >= pc.min(top_bins).as_py()).select("pre_token")


def _with_piece_counts(pre_tokens: DataFrame, tokenizer_bytes: bytes) -> DataFrame:
    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = count_pieces(
                tokenizer_bytes, batch["pre_token"].to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int32()))

    return materialize(
        repartition_by_key(pre_tokens, "pre_token")
        .distinct()
        .mapInArrow(add_piece_counts, "pre_token string, pieces int")
    )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slices_by_length(
                pc.binary_length(batch["text"]), target_size
            )
        )
