"""Publish tables, views and functions to the Spark catalog for SQL users. They persist as long as the catalog does."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tidemark.functions.arithmetic import RANKING_PRECISION_BITS, round_to_bits_sql
from tidemark.functions.sql_functions import register_sql_functions
from tidemark.functions.statistics import sample_variance_sql
from tidemark.sources.outputs import overwrite_table

_YEARLY_STATS_SQL = f"""
CREATE OR REPLACE VIEW {{database}}.yearly_stats AS
SELECT asset, year(date) AS analysis_date, count(*) AS record_count,
       avg(current_price_usd) AS avg_current_price_usd,
       {sample_variance_sql("current_price_usd")} AS current_price_variance,
       avg(market_cap_usd) AS avg_market_cap_usd,
       {sample_variance_sql("market_cap_usd")} AS market_cap_variance
FROM {{database}}.daily_history
GROUP BY asset, year(date)
ORDER BY asset, analysis_date
"""

_YEARLY_OVERVIEW_SQL = """
WITH years AS (
    SELECT analysis_date, count(*) AS coins, sum(record_count) AS record_count
    FROM {database}.yearly_stats GROUP BY analysis_date
), watched AS (
    SELECT asset, ordinal, explode(years) AS analysis_date
    FROM (SELECT *, (SELECT collect_list(analysis_date) FROM years) AS years FROM {{watchlist}})
), figures AS (
    SELECT analysis_date, ordinal, asset, avg_market_cap_usd AS cap,
           {database}.safe_division(sqrt(current_price_variance), avg_current_price_usd, 0) AS volatility
    FROM watched LEFT JOIN {database}.yearly_stats USING (asset, analysis_date)
), in_order AS (
    SELECT analysis_date,
           sort_array(collect_list(struct(ordinal, asset, cap, volatility, {ranked} AS ranked))) AS listed
    FROM figures GROUP BY analysis_date
)
SELECT analysis_date, coins, record_count,
       {database}.greatest_named(arrays_zip(listed.asset, listed.cap)) AS largest_coin,
       {database}.greatest_coin(listed.asset, listed.ranked) AS most_volatile_coin,
       {database}.least_coin(listed.asset, listed.ranked) AS least_volatile_coin,
       {database}.nonzero_least(listed.volatility) AS least_volatility
FROM years LEFT JOIN in_order USING (analysis_date)
"""


def publish(history_df: DataFrame, database: str, location: str) -> None:
    """Publish the ``daily_history`` table (stored under ``location``), the ``yearly_stats`` view and SQL functions.

    Previously published objects are replaced. The view automatically reflects rows added to the table later.
    """
    spark = history_df.sparkSession
    database = _validate_and_quote(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}", folder=location
    )
    table = f"{database}.daily_history"
    path = f"{location}/daily_history"
    schema = overwrite_table(history_df, path).schema
    # The table is external, so dropping it removes only its entry in the catalog.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path, "parquet", schema)
    spark.sql(_YEARLY_STATS_SQL.format(database=database))
    register_sql_functions(spark, database)


def yearly_overview(watchlist: DataFrame, database: str) -> DataFrame:
    """Return yearly coin and record counts with the watchlist's largest, most volatile and least volatile coins.

    Uses the view and SQL functions published to ``database``.
    """
    query = _YEARLY_OVERVIEW_SQL.format(
        database=_validate_and_quote(database),
        ranked=round_to_bits_sql("volatility", RANKING_PRECISION_BITS),
    )
    return watchlist.sparkSession.sql(query, watchlist=watchlist)


def _validate_and_quote(database: str) -> str:
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name has only letters, digits and underscores, unlike {database!r}."
        )
    return f"`{database}`"
