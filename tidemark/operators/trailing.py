"""Linear-time sums over long trailing windows. Spark's sliding frames recompute each window from scratch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_trailing_sums(
    df: DataFrame,
    time: Column,
    width: int,
    sum_exprs: Mapping[str, Column],
    recentred: Sequence[str] = (),
) -> DataFrame:
    """Add per-coin sums of ``sum_exprs`` over the window of ``width`` units of ``time`` ending at each row.

    Time is split into buckets of ``width`` units, so a window is a suffix of one bucket plus a prefix of the next.
    Each row goes to its own bucket and the next one, where a forward and a backward running sum cover every
    window. Sums are never subtracted, and no task needs more than two buckets of a coin at once.

    ``recentred`` columns are first shifted by their value in the bucket's first row. That row is in all of the bucket's
    windows, so sums of squares are numerically stable, and exactly 0 for constant values.
    """
    is_original = F.col("_is_own")
    replicated = df.withColumn("_is_own", F.explode(F.lit([True, False]))).withColumns(
        {
            "_slot": F.floor(time / width) + F.when(is_original, 0).otherwise(1),
            "_offset": F.pmod(time, F.lit(width)),
        }
    )
    bucket_window = Window.partitionBy("asset", "_slot")
    full_window = bucket_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for name in recentred:
        replicated = replicated.withColumn(
            f"_first_{name}",
            F.first(F.when(is_original, F.col(name)), True).over(full_window),
        )
    replicated = replicated.withColumns(
        {name: F.col(name) - F.col(f"_first_{name}") for name in recentred}
    )

    prefix_window = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = bucket_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def window_sum(expr: Column) -> Column:
        current_sum = F.sum(F.when(is_original, expr))
        previous_sum = F.sum(F.when(~is_original, expr))
        return F.zeroifnull(current_sum.over(prefix_window)) + F.zeroifnull(
            previous_sum.over(suffix_window)
        )

    summed = replicated.withColumns(
        {name: window_sum(expr) for name, expr in sum_exprs.items()}
    )
    return summed.where(is_original).select(*df.columns, *sum_exprs)
