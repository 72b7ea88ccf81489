"""Near-duplicate embedding detection, using spherical-cap filters for candidates and exact cosine to verify them."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import circles
from tidemark.llm.cap_filters import SphericalCapFilters, ProductCodes
from tidemark.llm.circles import intersection_sizes, tile_star_edges
from tidemark.llm.frames import deduplicate_by_id
from tidemark.operators.keyed import repartition_by_key
from tidemark.session import materialize

# Safety margin, well above the floating-point error of a cosine similarity.
_COSINE_TOLERANCE = 1e-12


def find_near_duplicate_vectors(
    vectors: DataFrame,
    filters: SphericalCapFilters = SphericalCapFilters(),
    block_rows: int = circles.BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked if they have the same ``label`` and dimension, pass a common filter, and the double-precision
    cosine similarity of their ``embedding`` values is at least the filters' threshold. ``component_id`` is the smallest
    id in the connected component, and only that vector is marked ``kept``.

    Identical vectors are compared only once. Vectors within half the threshold angle of a common leader form a clique,
    whose links are counted without pairwise comparison. Counting links in a looser cluster takes quadratic time; the
    work is distributed across tiles, and no pairs are emitted.

    A vector has no links if it has no label, is null, empty or all zeros, or has a null or non-finite element. Rows
    with a null id are dropped, duplicate ids keep the vector that sorts first, and other columns are ignored.
    """
    columns = F.col("vec_id").cast("long"), "embedding", "label"
    vectors = deduplicate_by_id(vectors.select(*columns), "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digest_parts = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("upper", "lower")
    )
    vectors = vectors.withColumn("digest", F.when(is_valid, F.struct(*digest_parts)))

    grouped = vectors.where(F.col("digest").isNotNull()).groupBy(
        "digest", "label", "embedding"
    )
    unique_vectors = materialize(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    members = materialize(
        circles.candidate_groups_from_buckets(_assign_buckets(unique_vectors, filters))
    )
    candidates = materialize(
        _with_cliques(
            unique_vectors.drop("digest", "label"), members, filters.threshold
        )
    )
    matches = materialize(
        _link_across_cliques(candidates, members, filters.threshold, block_rows).union(
            _link_within_cliques(candidates)
        )
    )

    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_stats = unique_vectors.select("digest", "node", "copies").join(
        match_counts, "node", "left"
    )
    nodes = vectors.join(node_stats, "digest", "left").select(
        "vec_id",
        F.coalesce("node", "vec_id").alias("node"),
        (F.coalesce("partners", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
    )
    edges = matches.where(F.col("neighbour").isNotNull())
    return circles.with_components(nodes, edges, "vec_id").select(
        "vec_id", "n_links", "component_id", "kept"
    )


def _assign_buckets(
    unique_vectors: DataFrame, filters: SphericalCapFilters
) -> DataFrame:
    """Return one row per ``node`` and filter it passes. A ``bucket`` is keyed by label, dimension and filter."""
    dimensions = unique_vectors.agg(F.collect_set(F.size("embedding"))).first()[0]
    calibrations = {dim: ProductCodes(filters, dim).calibration for dim in dimensions}

    def apply_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_codes = functools.lru_cache(maxsize=4)(
            lambda dim: ProductCodes(filters, dim, calibrations[dim])
        )
        for batch in _batch_by_dimension(batches):
            matrix, norms = _to_scaled_matrix(batch["embedding"])
            row_indices, filter_ids = get_codes(matrix.shape[1]).passed(
                matrix / norms[:, None]
            )
            yield batch.select(["node", "space"]).take(row_indices).append_column(
                "filter", pa.array(filter_ids)
            )

    keyed_vectors = unique_vectors.withColumn(
        "space", F.xxhash64("label", F.size("embedding"))
    )
    partitioned = repartition_by_key(
        keyed_vectors.select("node", "space", "embedding"), "node"
    )
    assignments = partitioned.mapInArrow(
        apply_filters, "node long, space long, filter long"
    )
    return materialize(
        assignments.select("node", F.struct("space", "filter").alias("bucket"))
    )


def _with_cliques(
    vectors: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Return the vectors that belong to a candidate group (``circle``), with a ``clique`` id added.

    The id is that of the first group leader, in hash order, within half the threshold angle, or else the vector's own.
    """

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            (matrix, norms), (leaders, leader_norms) = _to_scaled_matrix(
                batch["embedding"]
            ), _to_scaled_matrix(batch["leader"])
            cosine = np.vecdot(matrix, leaders) / (norms * leader_norms)
            yield batch.select(["node", "circle"]).append_column(
                "cosine", pa.array(cosine)
            )

    embeddings = vectors.select("node", "embedding")
    leader_pairs = members.join(embeddings, "node").join(
        embeddings.toDF("circle", "leader"), "circle"
    )
    similarities = leader_pairs.mapInArrow(
        compute_cosines, "node long, circle long, cosine double"
    )
    # Triangle inequality: vectors within half the threshold angle of a leader are within the full angle of each other.
    close_leader = F.when(
        F.col("cosine") >= math.sqrt((1 + threshold) / 2) + _COSINE_TOLERANCE,
        F.col("circle"),
    )
    first_close_leader = F.min_by(
        close_leader, F.when(close_leader.isNotNull(), F.xxhash64(close_leader))
    )
    cliques = similarities.groupBy("node").agg(first_close_leader.alias("clique"))
    return vectors.join(cliques, "node").withColumn(
        "clique", F.coalesce("clique", "node")
    )


def _link_within_cliques(vectors: DataFrame) -> DataFrame:
    """Link the vectors within each clique, where every pair matches. Uses the schema of ``_link_across_cliques``."""
    clique_sizes = materialize(
        vectors.groupBy("clique").agg(F.sum("copies").alias("size"))
    )
    match_count = (F.col("size") - F.col("copies")).alias("partners")
    return vectors.join(clique_sizes, "clique").select(
        "node", match_count, F.nullif("clique", "node").alias("neighbour")
    )


def _link_across_cliques(
    vectors: DataFrame, members: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compare vectors in different cliques, returning one row per tile and linked ``node``.

    ``partners`` counts the node's matches in other cliques, and ``neighbour`` is its edge for connected components.
    """

    def compare_tile(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.Table:
        (left_matrix, left_norms), (right_matrix, right_norms) = _to_scaled_matrix(
            left["embedding"]
        ), _to_scaled_matrix(right["embedding"])
        adjacency = (
            left_matrix @ right_matrix.T / np.outer(left_norms, right_norms)
            >= threshold
        )
        adjacency &= left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
        # Avoid double counting: a pair that shares several candidate groups counts only in the first.
        prior_groups = _to_numpy_arrays(left["earlier"])
        adjacency &= (
            intersection_sizes(
                prior_groups,
                prior_groups if right is left else _to_numpy_arrays(right["earlier"]),
            )
            == 0
        )
        if right is left:
            adjacency = np.triu(adjacency, 1)
        nodes = pa.concat_arrays([left["node"], right["node"]])
        match_counts = np.concatenate(
            [
                adjacency @ right["copies"].to_numpy(),
                left["copies"].to_numpy() @ adjacency,
            ]
        )
        star_edges = tile_star_edges(left, right, adjacency)
        neighbours = star_edges["neighbour"].take(
            pc.index_in(nodes, star_edges["node"])
        )
        return pa.table(
            {"node": nodes, "partners": match_counts, "neighbour": neighbours}
        ).filter(match_counts > 0)

    # The window size is bounded: a node belongs to at most one candidate group per filter it passes.
    prior_window = (
        Window.partitionBy("node")
        .orderBy("circle")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    member_vectors = members.withColumn(
        "earlier", F.collect_list("circle").over(prior_window)
    ).join(vectors, "node")
    member_vectors = member_vectors.join(
        vectors.select("node", "clique").toDF("circle", "leaders_clique"), "circle"
    )
    weighted = member_vectors.select(
        "*", circles.row_block_weight(4 * F.size("embedding"), block_rows)
    )
    in_leader_clique = F.col("clique") == F.col("leaders_clique")
    return circles.map_all_tiles(
        weighted,
        in_leader_clique,
        compare_tile,
        "node long, partners long, neighbour long",
    )


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into batches whose embeddings all have the same dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        yield from (
            batch.filter(pc.equal(dimensions, dim)) for dim in pc.unique(dimensions)
        )


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert embeddings of the same dimension to a matrix and its row norms.

    Each row is first scaled by a power of two to avoid overflow and underflow when squaring.
    """
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(
        lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]
    )
