"""Single-pass aggregate statistics, each partially aggregated map-side before any shuffle."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import round_to_bits, round_to_bits_sql

# Nearly equal values round to the same number at one of two adjacent precisions, because each rounding
# boundary of the coarser precision lies midway between two boundaries of the finer one.
_SHARED_BITS = (24, 25)


def is_constant(value: Column) -> Column:
    """Check whether all non-null values in the group are equal; null if there are none."""
    return F.min(value) == F.max(value)


def variance(value: Column, sample: bool = False) -> Column:
    """Compute population or sample variance: exactly 0 for constants, and stable for large, nearly equal values.

    When all values in a group share their leading digits, that common offset is subtracted first. This leaves
    the variance unchanged and avoids catastrophic cancellation.
    """
    variance_func = F.var_samp if sample else F.var_pop
    result = F.when(is_constant(value) & variance_func(value).isNotNull(), 0.0)
    for bits in _SHARED_BITS:
        has_common_offset = round_to_bits(F.min(value), bits) == round_to_bits(
            F.max(value), bits
        )
        result = result.when(
            has_common_offset, variance_func(value - round_to_bits(value, bits))
        )
    return result.otherwise(variance_func(value))


def sample_variance_sql(value: str) -> str:
    """Return the sample ``variance`` of a column as a SQL expression, for use in persistent views."""
    offset_cases = (
        f"WHEN {round_to_bits_sql(f'min({value})', bits)} = {round_to_bits_sql(f'max({value})', bits)} "
        f"THEN var_samp({value} - {round_to_bits_sql(value, bits)})"
        for bits in _SHARED_BITS
    )
    constant_case = f"WHEN min({value}) = max({value}) AND count({value}) > 1 THEN 0D"
    return f"CASE {constant_case} {' '.join(offset_cases)} ELSE var_samp({value}) END"


def mean_error_bound(value: Column) -> Column:
    """Return an upper bound on the mean's rounding error for any summation order; 0 for a single value."""
    return (F.count(value) - 1) * sys.float_info.epsilon * F.avg(F.abs(value))


def volatility(value: Column) -> Column:
    """Compute the population coefficient of variation: exactly 0 for constants, null for no values or a zero mean."""
    mean = F.avg(value)
    return F.when(is_constant(value) & (mean != 0), 0.0).otherwise(
        F.try_divide(F.stddev_pop(value), mean)
    )


def pearson(left: Column, right: Column) -> Column:
    """Compute Pearson correlation over non-null pairs; null if there are fewer than two or either side is constant."""
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    both_vary = ~is_constant(x) & ~is_constant(y)
    return F.when(
        both_vary,
        correlation_from_covariance(
            F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)
        ),
    )


def correlation_from_covariance(
    covariance: Column, left_stddev: Column, right_stddev: Column
) -> Column:
    """Convert a covariance to a correlation, clamped to [-1, 1]; null if either standard deviation is 0."""
    correlation = F.try_divide(covariance, left_stddev * right_stddev)
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)
