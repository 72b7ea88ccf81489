"""Pairwise comparison of rows that share a bucket, without materializing pairs or sending a large bucket to one task.

A *candidate group* (the ``circle`` column) is a set of nodes that must be compared with each other. It is identified by
its leader, the node with the smallest hash, which is therefore an unbiased pick however the ids were assigned. Groups
are split into blocks of bounded size. The unit of work is a *tile*, a pair of blocks: its node pairs exist only as a
matrix inside a task, and it emits about one row per node.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.keyed import repartition_by_key
from tidemark.operators.tile_math import build_star_edges
from tidemark.session import materialize

# A block holds about this many rows, or fewer if their payloads reach this many bytes first.
BLOCK_ROWS, BLOCK_BYTES = 1_024, 4 << 20

_MATRIX_CELLS = 1 << 22
_TILES_PER_OUTPUT = 256
_TILE = ("circle", "low", "high")

# Both take the two blocks of a tile, and receive the same object twice when a block is compared with itself.
TileFunction = Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table]
PairPredicate = Callable[[pa.Array, pa.Array], np.ndarray]


def min_hash_leader(node_column: str) -> Column:
    """Aggregate: return the node with the smallest hash."""
    return F.min_by(node_column, F.xxhash64(node_column))


def candidate_groups_from_buckets(buckets: DataFrame) -> DataFrame:
    """Build candidate groups (``circle``, ``node``) so that any two nodes sharing a ``bucket`` also share a group.

    Similar nodes share many buckets. Buckets with the same leader are merged, so a node belongs to few groups however
    many buckets it has. A node that appears only in singleton buckets is dropped.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        min_hash_leader("node").alias("circle"), F.count("*").alias("size")
    )
    leaders = materialize(bucket_stats.where(F.col("size") > 1).drop("size"))
    return (
        buckets.join(leaders.hint("merge"), "bucket")
        .select("circle", "node")
        .distinct()
    )


def candidate_groups_from_stars(stars: DataFrame) -> DataFrame:
    """Convert star edges from ``link_candidate_groups`` to candidate groups, for refinement by a stricter predicate."""
    return (
        stars.select("neighbour", F.explode(F.array("node", "neighbour")))
        .toDF("circle", "node")
        .distinct()
    )


def row_block_weight(payload_bytes: Column, block_rows: int) -> Column:
    """Return a row's weight in a block, whose total capacity is ``BLOCK_BYTES``."""
    return (
        F.greatest(payload_bytes, F.lit(BLOCK_BYTES // block_rows))
        .cast("long")
        .alias("share")
    )


def link_candidate_groups(
    members: DataFrame, predicate: PairPredicate, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return star edges (``node``, ``neighbour``) linking matching ``members`` (``circle``, ``node``, ``payload``).

    Any two members of a group whose payloads satisfy ``predicate`` share a star, and the nodes of each star are
    transitively connected by matches. Each block is first compared with itself and the leader. Members connected to the
    leader need no further comparison with each other, so a group of near-duplicates takes one pass regardless of size.
    Only the remaining members are compared with all other blocks.
    """

    def link_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.Table:
        payloads = left["payload"]
        return tile_star_edges(
            left,
            right,
            predicate(payloads, payloads if right is left else right["payload"]),
        )

    members = materialize(
        members.select("*", row_block_weight(F.octet_length("payload"), block_rows))
    )
    block_counts = members.groupBy("circle").agg(
        _block_count(F.col("share")).alias("blocks")
    )
    large_groups = materialize(block_counts.where(F.col("blocks") > 1))
    blocks = F.coalesce("blocks", F.lit(1))
    is_leader = F.col("node") == F.col("circle")
    block_ids = F.when(is_leader, F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(_assign_block(blocks))
    )
    tiled_df = members.join(large_groups, "circle", "left").withColumn(
        "block", F.explode(block_ids)
    )
    tiled_df = tiled_df.withColumns({"low": F.col("block"), "high": F.col("block")})
    intra_block_edges = materialize(
        _map_tiles(tiled_df, link_tile, "node long, neighbour long")
    )
    if large_groups.isEmpty():
        return intra_block_edges

    linked_to_leader = intra_block_edges.select(
        "node", F.col("neighbour").alias("circle"), F.lit(True).alias("chained")
    ).distinct()
    second_pass_df = members.join(large_groups, "circle", "left_semi").join(
        linked_to_leader, ["circle", "node"], "left"
    )
    second_pass_df = materialize(
        second_pass_df.withColumn(
            "settled", is_leader | F.col("chained").isNotNull()
        ).drop("chained")
    )
    tiled_df = _replicate_to_tiles(second_pass_df, F.col("settled"))
    relabelled_df = tiled_df.withColumn(
        "node", F.when(F.col("settled"), F.col("circle")).otherwise(F.col("node"))
    )
    return intra_block_edges.union(
        _map_tiles(relabelled_df, link_tile, "node long, neighbour long")
    )


def map_all_tiles(
    members: DataFrame, settled: Column, work: TileFunction, schema: str
) -> DataFrame:
    """Apply ``work`` to tiles that cover each pair of ``members`` (``circle``, ``node``, ``share``) in a group once.

    Pairs in which both members are ``settled`` are skipped.
    """
    return _map_tiles(_replicate_to_tiles(materialize(members), settled), work, schema)


def with_components(rows: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id`` and ``kept`` by joining ``rows`` to the connected components of ``edges`` on ``node``."""
    joined_df = rows.join(materialize(connected_components(edges)), "node", "left")
    component = F.coalesce("component", "node")
    return joined_df.withColumns(
        {"component_id": component, "kept": component == F.col(id_column)}
    )


def tile_star_edges(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> pa.Table:
    """Return an edge from each node in a tile to the leader of its connected component in ``adjacency``."""
    nodes, hashes = (
        np.concatenate([left[name].to_numpy(), right[name].to_numpy()])
        for name in ("node", "hash")
    )
    _, unique_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    i, j = np.nonzero(adjacency)
    return build_star_edges(
        pa.array(nodes[unique_indices]), [(inverse[i], inverse[len(left) + j])]
    )


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each left set with each right set. Self-intersection entries are not valid."""
    sets = left if right is left else left + right
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = np.diff(values[order]) == 0
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(left), len(right)))
    chunk_width = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        counts += incidence[: len(left)] @ incidence[-len(right) :].T
    return counts.astype(np.int64)


def _block_count(share: Column) -> Column:
    return F.ceil(F.coalesce(F.sum(share), F.lit(0)) / BLOCK_BYTES).cast("int")


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks).cast("int")


def _replicate_to_tiles(members: DataFrame, settled: Column) -> DataFrame:
    """Replicate each member to every tile of its block. Settled members get separate blocks, never paired together."""
    block_counts = members.groupBy("circle").agg(
        _block_count(F.when(~settled, F.col("share"))).alias("open_blocks"),
        _block_count(F.when(settled, F.col("share"))).alias("settled_blocks"),
    )
    non_default_counts = materialize(
        block_counts.where((F.col("open_blocks") != 1) | (F.col("settled_blocks") != 0))
    )
    open_blocks = F.coalesce("open_blocks", F.lit(1))
    settled_blocks = F.coalesce("settled_blocks", F.lit(0))
    block_id = F.when(settled, open_blocks + _assign_block(settled_blocks)).otherwise(
        _assign_block(open_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(settled, open_blocks).otherwise(open_blocks + settled_blocks) - 1,
    )
    members_with_counts = members.join(non_default_counts, "circle", "left").where(
        open_blocks > 0
    )
    tiled_df = members_with_counts.select(
        *members.columns,
        block_id.alias("block"),
        F.explode(paired_block_ids).alias("other"),
    )
    return tiled_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")


def _map_tiles(tiled_df: DataFrame, work: TileFunction, schema: str) -> DataFrame:
    """Apply ``work`` to each tile. Most tiles have two rows, so they share Arrow batches to avoid a UDF call per tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = itertools.starmap(work, _iter_tiles(batches))
        while tables := list(itertools.islice(results, _TILES_PER_OUTPUT)):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    sorted_df = repartition_by_key(tiled_df, *_TILE).sortWithinPartitions(
        *_TILE, "block"
    )
    return sorted_df.withColumn("hash", F.xxhash64("node")).mapInArrow(
        process_partition, schema
    )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the two blocks of each tile from batches sorted by tile key and block."""
    for (_, low, high), runs in itertools.groupby(
        _iter_key_runs(batches), key=lambda run: run[0]
    ):
        chunks = [rows for _, rows in runs]
        tile = chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
        if low == high:
            yield tile, tile
        elif (
            0
            < (split_index := int(np.searchsorted(tile["block"].to_numpy(), high)))
            < len(tile)
        ):
            yield tile[:split_index], tile[split_index:]


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:end]
