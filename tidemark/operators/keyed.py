"""Per-key operations that keep partitions balanced under data skew."""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shuffle_partitions

# Quantile bands are hash-partitioned, so several bands per task are needed to balance the load.
_BANDS_PER_TASK, _MAX_BANDS = 8, 4_096


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the per-key limit within each input task before the shuffle, so a heavily duplicated key shuffles
    at most one row per task.
    """
    return top_n_per_key(df, key_cols, 1, *order_by, place="_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    count: int,
    *order_by: Column | str,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows per key in the given order, with a 1-based row number in column ``place``."""
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.where(F.col(place) <= count)


def repartition_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols`` to the full shuffle partition count before a row-expanding or expensive step.

    Otherwise adaptive query execution would coalesce partitions based on the small input and leave cores idle.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *key_cols)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting on ``salt_by`` to spread hot keys in ``df`` across all tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys need just one copy.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def rank_and_share(
    df: DataFrame, group_col: str, value_col: str, salt_by: str
) -> DataFrame:
    """Add each row's ``rank`` by descending ``value_col`` within its group, and its ``share`` of the group total.

    To avoid sorting a whole group in one task, values are bucketed into quantile bands of roughly equal size. A row's
    rank is its rank within its band plus the number of rows in higher bands. Each split value gets its own band, in
    which all rows tie and can safely be salted, so heavily repeated values are also spread across tasks.
    """
    num_bands = min(_BANDS_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_BANDS)
    splits = [-math.inf]
    for quantile in df.approxQuantile(
        value_col, [i / num_bands for i in range(num_bands)], 0.25 / num_bands
    ) or [0.0]:
        if splits[-1] < quantile < sys.float_info.max:
            splits += [quantile, math.nextafter(quantile, math.inf)]
    banded = Bucketizer(
        splits=[*splits, math.inf], inputCol=value_col, outputCol="_band"
    ).transform(df)
    band = F.col("_band").cast("int")
    is_split_value = band % 2 == 1
    salt = F.when(
        is_split_value, F.pmod(F.xxhash64(salt_by), F.lit(num_bands))
    ).otherwise(0)
    banded = banded.withColumns({"_band": band, "_salt": salt})

    partition_cols = [group_col, "_band", "_salt"]
    group_window = Window.partitionBy(group_col)
    higher_bands_window = group_window.orderBy(F.desc("_band")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    band_totals = banded.groupBy(*partition_cols).agg(
        F.count("*").alias("_rows"), F.sum(value_col).alias("_sum")
    )
    offsets = band_totals.select(
        *partition_cols,
        F.coalesce(F.sum("_rows").over(higher_bands_window), F.lit(0)).alias("_above"),
        F.sum("_sum").over(group_window).alias("_total"),
    )
    rank_in_band = F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc(value_col))
    )
    return banded.join(offsets, partition_cols).select(
        *df.columns,
        (F.col("_above") + rank_in_band).alias("rank"),
        F.try_divide(value_col, "_total").alias("share"),
    )
