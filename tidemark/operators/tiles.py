"""Block partitioning of coin series for pairwise computation.

Each coin's series is packed into one row, bounded by the calendar length. Coins are assigned to blocks of bounded size,
and a *tile*, a pair of blocks, is the unit of work: a task computes its correlations with a few matrix products and
emits only the pairs the job selects. Groups of any size are split into tiles, so no task has to hold a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dataframe, shuffle_partitions

# Coins per block. Two blocks with ten years of history each use about 2 GB of task memory.
BLOCK_SIZE = 4_096

# Below this size a block is not worth splitting just to increase parallelism.
_SMALL_BLOCK_SIZE = 128

_COHORT_DAYS = 30


def pack_series(
    df: DataFrame, keys: Sequence[str], value_column: str, day: Column | None = None
) -> DataFrame:
    """Collect each key's series into one row with parallel arrays ``days`` (day numbers) and ``values``."""
    point = F.struct(
        (F.unix_date("date") if day is None else day).alias("day"),
        F.col(value_column).alias("value"),
    )
    points = df.groupBy(*keys).agg(F.collect_list(point).alias("points"))
    return points.select(
        *keys, F.col("points.day").alias("days"), F.col("points.value").alias("values")
    )


def pack_eligible_series(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    min_days: int,
    day: Column | None = None,
) -> DataFrame:
    """Pack and checkpoint the series that can be correlated: non-constant, with at least ``min_days`` values."""
    series = pack_series(
        df.where(F.col(value_column).isNotNull()), keys, value_column, day
    )
    return checkpoint_dataframe(
        series.where(
            (F.size("days") >= min_days)
            & (F.array_min("values") < F.array_max("values"))
        )
    )


def with_fingerprint(series: DataFrame) -> DataFrame:
    """Add a 128-bit ``fingerprint`` hash that is equal for series with the same days and values."""
    points = F.sort_array(F.arrays_zip("days", "values"))
    return series.withColumn(
        "fingerprint", F.array(*(F.xxhash64(F.lit(seed), points) for seed in range(2)))
    )


def assign_blocks(series: DataFrame, block_size: int, min_days: int) -> DataFrame:
    """Assign each series a ``block`` and its ``partners``, the blocks that overlap it by at least ``min_days``.

    All series form one group, blocked by start and end month so that non-overlapping blocks can be pruned. Fewer,
    larger blocks minimise replication, but a small market is still split enough to use the available cores.
    """
    first_day = F.array_min("days")
    last_day = F.array_max("days")
    spark = series.sparkSession
    cohort_keys = {
        "born": F.floor(first_day / _COHORT_DAYS),
        "ended": F.floor(last_day / _COHORT_DAYS),
    }
    series = series.withColumns(cohort_keys)
    # Collects only one row per (start month, end month) pair.
    cohorts = (
        series.groupBy(*cohort_keys)
        .agg(F.count("*").alias("coins"), F.min(first_day), F.max(last_day))
        .toArrow()
    )
    cohorts = cohorts.sort_by([(name, "ascending") for name in cohort_keys])
    sizes, cohort_starts, cohort_ends = (
        column.to_numpy() for column in cohorts.columns[len(cohort_keys) :]
    )
    num_coins = int(sizes.sum())
    num_cores = spark.sparkContext.defaultParallelism
    offsets = np.cumsum(sizes) - sizes
    num_blocks = max(
        1,
        math.ceil(num_coins / block_size),
        min(num_coins // _SMALL_BLOCK_SIZE, math.isqrt(8 * num_cores)),
    )
    coins_per_block = max(1, math.ceil(num_coins / num_blocks))

    block_starts = np.full(num_blocks, math.inf)
    block_ends = np.full(num_blocks, -math.inf)
    for offset, count, start, end in zip(offsets, sizes, cohort_starts, cohort_ends):
        span = slice(
            offset // coins_per_block, (offset + count - 1) // coins_per_block + 1
        )
        block_starts[span], block_ends[span] = np.minimum(
            block_starts[span], start
        ), np.maximum(block_ends[span], end)

    def overlaps(other: Column) -> Column:
        starts = F.lit(block_starts)
        ends = F.lit(block_ends)
        block = F.col("block")
        return (
            F.least(ends[block], ends[other])
            - F.greatest(starts[block], starts[other])
            + 1
            >= min_days
        )

    offset_lookup = spark.createDataFrame(
        cohorts.select([*cohort_keys, "coins"]).append_column(
            "offset", pa.array(offsets)
        )
    )
    block = F.floor(
        (F.col("offset") + F.pmod(F.xxhash64("asset"), "coins")) / coins_per_block
    )
    assigned = series.join(F.broadcast(offset_lookup), list(cohort_keys)).select(
        "asset", "days", "values", block.alias("block")
    )
    return assigned.withColumn(
        "partners",
        F.filter(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)), overlaps),
    )


def map_tiles(
    series: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    in_all: Column | None = None,
) -> DataFrame:
    """Apply ``func`` to each tile of each group. Tiles pair a series' ``block`` with each of its ``partners``.

    Series matching the ``in_all`` predicate are replicated to every tile of their group, not only those of their block.
    """

    def tiles_for_block(block: Column) -> Column:
        def make_tile_key(other: Column) -> Column:
            return F.struct(
                F.least(block, other).alias("low"),
                F.greatest(block, other).alias("high"),
            )

        return F.transform("partners", make_tile_key)

    tiles = tiles_for_block(F.col("block"))
    if in_all is not None:
        tiles = F.when(
            in_all,
            F.array_distinct(F.flatten(F.transform("partners", tiles_for_block))),
        ).otherwise(tiles)

    # Tiles are few and expensive, so distribute each group's tiles round-robin. Hash partitioning would cause skew.
    num_partitions = shuffle_partitions(series.sparkSession)
    tile_index = (
        F.hash(F.lit(0), *group_keys)
        + F.shiftright(F.col("high") * (F.col("high") + 1), 1)
        + F.col("low")
    )
    tiled = series.select("*", F.inline(tiles)).drop("partners")
    tiled = tiled.withColumn(
        "task", F.pmod(tile_index, F.lit(num_partitions)).cast("int")
    )
    return (
        tiled.repartitionById(num_partitions, "task")
        .groupBy("task", *group_keys, "low", "high")
        .applyInArrow(func, schema)
    )
