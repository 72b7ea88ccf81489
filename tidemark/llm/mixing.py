"""Mix data sources to target weights in fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples a block
count per source, a permutation per source and epoch selects the blocks, and slots are joined to blocks on the block
index. These steps shuffle only ids and sizes; tokens are not shuffled until they are requested.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind
from tidemark.llm.frames import (
    NOT_SPACE,
    SPACE,
    deduplicate_by_id,
    with_joined_columns,
    split_words,
)
from tidemark.llm.mix_schedule import Schedule, allocate_capped_targets
from tidemark.session import materialize, shuffle_partitions

_SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, length long"
)

# Lanes (hash buckets) are hash-partitioned across tasks. Using several per task reduces skew.
_LANES_PER_TASK = 4


@dataclass(frozen=True)
class Mix:
    """A weighted data mix sampled from ``docs``.

    ``sizes`` has one row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``spans`` has one row per document span in a slot: ``shard``, ``slot``, ``offset`` within the slot's block,
    ``doc_id``, ``epoch``, and the span's ``start`` and ``length`` within the document's ``tokens``.
    """

    docs: DataFrame
    tokens: Column
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with a ``taken`` column: each document's sampled token count, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Return one row per slot with ``shard``, ``slot``, ``source`` and ``tokens``.

        Only the last block of a source's epoch and the last block sampled from that source can be partial.
        """

        def attach_span_tokens(tokens: Column) -> Column:
            def with_tokens(span: Column) -> Column:
                return span.withField("tokens", _slice_tokens(tokens, span))

            return F.transform("spans", with_tokens)

        span = F.struct("shard", "slot", "offset", "start", "length")
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.collect_list(span).alias("spans")
        )
        sampled_docs = self.docs.select(
            "doc_id", "source", self.tokens.alias("tokens")
        ).join(spans_by_doc, "doc_id")
        token_spans = sampled_docs.select(
            "source", F.inline(bind(F.col("tokens"), attach_span_tokens))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        return token_spans.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def write_shards(self, path: str) -> None:
        """Write the blocks to a new Parquet table, partitioned by shard and sorted by slot."""
        sorted_blocks = (
            self.blocks().repartition("shard").sortWithinPartitions("shard", "slot")
        )
        sorted_blocks.write.parquet(path, partitionBy="shard")

    def documents(self) -> DataFrame:
        """Return a word-level mix as documents, with one row per document and ``epoch`` in which it was sampled.

        Fully sampled texts are unchanged. Other texts keep only the sampled words and their trailing whitespace.
        """

        def build_output_columns(sample: Column) -> dict[str, Column]:
            def concat_spans(words: Column) -> Column:
                return F.array_join(
                    F.flatten(
                        F.transform(
                            sample["spans"], lambda span: _slice_tokens(words, span)
                        )
                    ),
                    "",
                )

            partial_text = bind(
                F.regexp_extract_all("text", F.lit(f"{NOT_SPACE}+{SPACE}*"), 0),
                concat_spans,
            )
            return {
                "text": F.when(sample["is_whole"], F.col("text")).otherwise(
                    partial_text
                ),
                "epoch": sample["epoch"],
            }

        spans_with_size = self.spans.join(self.sizes.select("doc_id", "size"), "doc_id")
        samples = spans_with_size.groupBy("doc_id", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"),
            (F.sum("length") == F.max("size")).alias("is_whole"),
        )
        return with_joined_columns(
            self.docs, samples, ["doc_id"], build_output_columns, "inner"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    tokens: Column | None = None,
    block_length: int = 1_024,
    shard_blocks: int = 8_192,
    seed: int = 0,
) -> Mix:
    """Sample ``docs`` (``doc_id``, ``source``) so that per-source token counts are proportional to ``weights``.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is cycled over the sources in code point order,
    nulls last. The mix has ``share`` times as many tokens as the input. No token is sampled more than ``max_epochs``
    times, and a capped source's shortfall is redistributed to the others by weight. Each source contributes its target
    rounded to a whole token. ``tokens`` can be any array column and defaults to the words of ``text``. The result
    depends on ``seed`` but not on input partitioning. One row per source is collected to the driver for scheduling.

    A null source is treated as a regular source. A null or empty text has size 0 and is never sampled. Rows with a
    null id are dropped, and duplicate ids keep the source that sorts first.
    """
    if min(block_length, shard_blocks, max_epochs) < 1 or min(share, seed) < 0:
        raise ValueError(
            "Lengths and epochs must be positive, and neither share nor seed negative."
        )
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, content="source")
    tokens = split_words("text") if tokens is None else tokens
    size = F.coalesce(F.array_size(tokens), F.lit(0)).cast("long")
    sizes = materialize(
        docs.select("doc_id", F.col("source").cast("string"), size.alias("size"))
    )

    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .toArrow()
        .sort_by("source")
    )
    names, source_sizes = (column.to_pylist() for column in sources.columns)
    targets = allocate_capped_targets(
        source_sizes,
        _resolve_source_weights(names, weights),
        share * sum(source_sizes),
        max_epochs,
    )
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    sources = spark.createDataFrame(
        sources.append_column("source_no", pa.array(range(len(names)), pa.int64()))
    )
    sizes = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop(
        sources["source"]
    )

    quotas = np.rint(targets).astype(np.int64)
    schedule = Schedule(
        np.array(source_sizes, np.int64), quotas, block_length, shard_blocks, seed
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(schedule.slots(shard))
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    # Materialize for accurate size statistics. Otherwise Spark estimates one row per shard and broadcasts the slots.
    slots = materialize(
        spark.range(schedule.shards()).mapInArrow(generate_slots, _SLOTS_SCHEMA)
    )
    spans = _build_spans(
        _assign_token_offsets(sizes.where(F.col("size") > 0), seed), slots, block_length
    )
    return Mix(docs, tokens, sizes.drop("source_no"), spans)


def _resolve_source_weights(
    sources: list[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> list[float]:
    if isinstance(weights, Mapping):
        resolved = [weights.get(source, 0) for source in sources]
    else:
        resolved = list(itertools.islice(itertools.cycle(weights), len(sources)))
    if len(resolved) < len(sources) or min(resolved, default=0) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    return resolved


def _assign_token_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Compute each document's token offset (``first``) within its source, ordering documents by a hash of their id.

    To avoid sorting a whole source in one task, it is split into buckets (``lane``) by the leading bits of the hash.
    A document's offset is the total size of the preceding buckets plus that of the preceding documents in its bucket.
    """
    bucket_bits = (
        _LANES_PER_TASK * shuffle_partitions(sizes.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    bucketed = sizes.select(
        "doc_id",
        "source_no",
        "size",
        F.shiftright(sort_key, 64 - bucket_bits).alias("lane"),
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    buckets = bucketed.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "lane_first", sum_preceding(Window.partitionBy("source_no").orderBy("lane"))
    ).drop("size")
    offset = F.col("lane_first") + sum_preceding(
        Window.partitionBy("source_no", "lane").orderBy(sort_key, "doc_id")
    )
    return bucketed.join(buckets, ["source_no", "lane"]).select(
        "doc_id", "source_no", "size", offset.alias("first")
    )


def _build_spans(
    doc_offsets: DataFrame, slots: DataFrame, block_length: int
) -> DataFrame:
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("size")
    block_start = F.col("block") * block_length
    overlapping_blocks = F.sequence(
        F.floor(doc_start / block_length), F.floor((doc_end - 1) / block_length)
    )
    joined = doc_offsets.withColumn("block", F.explode(overlapping_blocks)).join(
        slots, ["source_no", "block"]
    )
    span_start = F.greatest(doc_start, block_start)
    spans = joined.select(
        "shard",
        "slot",
        (span_start - block_start).alias("offset"),
        "doc_id",
        "epoch",
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + F.col("length")) - span_start).alias("length"),
    )
    return spans.where(F.col("length") > 0)


def _slice_tokens(tokens: Column, span: Column) -> Column:
    return F.slice(tokens, (span["start"] + 1).cast("int"), span["length"].cast("int"))
