"""SQL UDFs for array min/max and safe division, for users who query the published views."""

from __future__ import annotations

from pyspark.sql import SparkSession

_MIN_NONZERO_SQL = "array_min(array_remove(figures, 0D))"

SQL_FUNCTIONS = {
    "safe_division(numerator DOUBLE, denominator DOUBLE, fallback DOUBLE) RETURNS DOUBLE": (
        "coalesce(try_divide(numerator, denominator), fallback)"
    ),
    "nonzero_least(figures ARRAY<DOUBLE>) RETURNS DOUBLE": f"coalesce({_MIN_NONZERO_SQL}, 0D)",
    "greatest_coin(coins ARRAY<STRING>, figures ARRAY<DOUBLE>) RETURNS STRING": (
        "get(coins, int(array_position(figures, array_max(figures))) - 1)"
    ),
    "least_coin(coins ARRAY<STRING>, figures ARRAY<DOUBLE>) RETURNS STRING": (
        f"get(coins, int(array_position(figures, {_MIN_NONZERO_SQL})) - 1)"
    ),
    "greatest_named(pairs ARRAY<STRUCT<coin: STRING, figure: DOUBLE>>) RETURNS STRING": (
        "get(pairs.coin, int(array_position(pairs.figure, array_max(pairs.figure))) - 1)"
    ),
}


def register_sql_functions(spark: SparkSession, database: str | None = None) -> None:
    """Register the UDFs in ``database``, or as temporary functions if none is given. Spark inlines every call."""
    function_prefix = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE {function_prefix}{signature} RETURN {body}")
