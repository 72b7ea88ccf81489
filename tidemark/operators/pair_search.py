"""Pairwise coin correlations, computed in tiles to avoid materialising a row per pair and day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import connected_components
from tidemark.operators.keyed import first_per_key, salted_join, top_n_per_key
from tidemark.operators.series import compute_log_returns
from tidemark.operators.tile_math import (
    RANKING_SCALE,
    make_top_k_selector,
    build_pair_table,
    build_star_edges,
    iter_tile_pairs,
)
from tidemark.operators.tiles import (
    BLOCK_SIZE,
    assign_blocks,
    map_tiles,
    pack_series,
    pack_eligible_series,
    with_fingerprint,
)
from tidemark.session import checkpoint_dataframe

_PAIR_COLUMNS = "coin1 string, coin2 string, shared_days bigint, correlation double"


def find_top_peers(
    panel: DataFrame, count: int = 5, min_days: int = 30, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each coin's top ``count`` peers by price correlation over their shared days.

    The search is exact: it evaluates every pair of blocks with enough shared days, but each tile returns only the top
    candidates per coin. Among identical series, only the first ``count`` + 1 are searched. Later duplicates can never
    rank as a peer, and they have the same peers as the last one searched.
    """

    def find_top_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("asset")
        return build_pair_table(
            tile, iter_tile_pairs(tile, min_days, make_top_k_selector(count, len(tile)))
        )

    series = with_fingerprint(pack_eligible_series(panel, ["asset"], "price", min_days))
    representatives = checkpoint_dataframe(
        top_n_per_key(series, ["fingerprint"], count + 1, "asset")
    )
    pairs = map_tiles(
        assign_blocks(representatives, block_size, min_days),
        [],
        find_top_pairs,
        _PAIR_COLUMNS,
    )
    symmetric_pairs = F.stack(F.lit(2), "coin1", "coin2", "coin2", "coin1").alias(
        "asset", "peer"
    )
    candidates = pairs.select(symmetric_pairs, "shared_days", "correlation")
    top_peers = top_n_per_key(
        candidates,
        ["asset"],
        count,
        F.rint(F.col("correlation") * RANKING_SCALE).desc(),
        "peer",
    )
    coins = _with_representative(series, representatives.where(F.col("place") > count))
    top_peers = salted_join(
        coins,
        top_peers.withColumnRenamed("asset", "stand_in"),
        ["stand_in"],
        salt_by="asset",
    )
    return top_peers.select("asset", "place", "peer", "shared_days", "correlation")


def find_comovement_clusters(
    panel: DataFrame,
    threshold: float = 0.9,
    min_days: int = 60,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster coins into connected components, linking pairs whose return correlation is at least ``threshold``.

    ``cluster`` is the smallest asset ID in the component. Identical series are searched once and each tile emits at
    most one edge per coin, so large numbers of duplicates are cheap.
    """

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("asset")
        return build_star_edges(
            tile["asset"],
            iter_tile_pairs(
                tile, min_days, lambda rows, columns, corr: corr >= threshold
            ),
        )

    series = with_fingerprint(
        pack_eligible_series(
            compute_log_returns(panel), ["asset"], "log_return", min_days
        )
    )
    representatives = checkpoint_dataframe(
        first_per_key(series, ["fingerprint"], "asset")
    )
    edges = map_tiles(
        assign_blocks(representatives, block_size, min_days),
        [],
        find_edges,
        "node string, neighbour string",
    )
    edges = edges.union(
        _with_representative(series, representatives).where(
            F.col("asset") != F.col("stand_in")
        )
    )
    members = connected_components(edges).withColumnRenamed("node", "asset")
    members_with_size = salted_join(
        members, members.groupBy("component").count(), ["component"], salt_by="asset"
    )
    coins = panel.select("asset").distinct().join(members_with_size, "asset", "left")
    cluster = F.coalesce("component", "asset")
    size = F.coalesce("count", F.lit(1))
    return coins.select("asset", cluster.alias("cluster"), size.alias("cluster_size"))


def correlate_within_lists(
    members: DataFrame, panel: DataFrame, block_size: int = 512
) -> DataFrame:
    """Compute pairwise price correlations within each list, over the dates on which its first coin has a row.

    ``members`` must have ``list_id``, ``asset`` and a consecutive, 1-based ``ordinal``.
    """

    def correlate_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("ordinal")
        anchor_days = np.sort(tile["days"][0].as_py() or [])
        return build_pair_table(
            tile, iter_tile_pairs(tile, 2, lambda *_: True, anchor_days), ["list_id"]
        )

    block = F.floor((F.col("ordinal") - 1) / block_size)
    partner_blocks = F.sequence(
        F.lit(0), F.max(block).over(Window.partitionBy("list_id"))
    )
    assignments = members.select(
        "list_id",
        "ordinal",
        "asset",
        block.alias("block"),
        partner_blocks.alias("partners"),
    )
    series = pack_series(
        panel.join(members.select("asset").distinct(), "asset"), ["asset"], "price"
    )
    member_series = salted_join(
        assignments, series, ["asset"], salt_by="list_id", how="left"
    )
    return map_tiles(
        member_series,
        ["list_id"],
        correlate_tile,
        f"list_id bigint, {_PAIR_COLUMNS}",
        in_all=F.col("ordinal") == 1,
    )


def _with_representative(series: DataFrame, representatives: DataFrame) -> DataFrame:
    """Map each ``asset`` to its representative, returned as ``stand_in``.

    This is the asset in ``representatives`` with the same fingerprint if it sorts first, otherwise the asset itself.
    """
    lookup = representatives.select("fingerprint", F.col("asset").alias("stand_in"))
    coins = salted_join(
        series.select("asset", "fingerprint"),
        lookup,
        ["fingerprint"],
        salt_by="asset",
        how="left",
    )
    return coins.select("asset", F.least("asset", "stand_in").alias("stand_in"))
