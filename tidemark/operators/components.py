"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The iteration count is logarithmic in the longest path length, and the edge count never increases. Between
iterations each task also contracts its local subgraphs, which usually leaves little work for later iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import salted_join
from tidemark.operators.tile_math import build_star_edges
from tidemark.session import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``neighbour``) edge list with the smallest node in its component."""
    edges = _contract_local_edges(edges.select("node", "neighbour").distinct())
    while not _is_star_forest(edges):
        edges = _contract_local_edges(_small_star(_large_star(edges)))
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).toDF("node", "component")


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract the components within each Arrow batch into stars, with edges from larger to smaller nodes."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            endpoints = tuple(
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            yield from build_star_edges(nodes, [endpoints]).to_batches()

    return checkpoint_dataframe(edges.mapInArrow(contract_batches, edges.schema))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(
        edges, min_neighbours, ["neighbour"], salt_by="node", how="left"
    )
    return joined.select(
        "node", F.coalesce("lowest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    joined = salted_join(edges, _min_neighbours(edges), ["node"], salt_by="neighbour")
    return joined.select(
        child.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "neighbour", F.lit(False)).alias(
            "node", "hangs"
        )
    )
    is_non_leaf_child = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("misplaced"))
        .where("misplaced")
        .isEmpty()
    )
