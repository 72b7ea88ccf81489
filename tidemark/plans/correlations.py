"""Jobs that analyse correlations between coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import coin_lists, correlation, pair_hashing, pair_search, wide
from tidemark.operators.market_factor import compute_market_factor
from tidemark.sources.inputs import read_panel, read_table
from tidemark.warehouse import Warehouse


def correlation_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of price correlations between all watchlist coins: overall, per year and per quarter."""
    coins = wide.collect_ordered_assets(read_table(spark, data_dir, "watchlist"))
    return Warehouse(spark, out_dir).publish_correlations(
        wide.to_wide(read_panel(spark, data_dir), coins)
    )


def list_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise price correlations within each user's coin list, aligned to the dates of its first coin."""
    members_df = coin_lists.explode_coin_lists(
        read_table(spark, data_dir, "coin_lists")
    )
    return pair_search.correlate_within_lists(members_df, read_panel(spark, data_dir))


def market_watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every coin with each watchlist coin per quarter, and include the previous quarter's correlation."""
    return correlation.compute_benchmark_correlations(
        read_panel(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def rolling_anchor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling price correlation between each coin in the universe and the anchor coin."""
    universe_df = read_table(spark, data_dir, "coin_universe")
    return correlation.compute_rolling_anchor_correlation(
        read_panel(spark, data_dir), universe_df
    )


def developer_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each coin's price with its forks, stars and web traffic rank per year."""
    return correlation.compute_signal_correlations(read_panel(spark, data_dir))


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's top five peers by price correlation, using an exact search over the whole market."""
    return pair_search.find_top_peers(read_panel(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of coins with highly correlated daily returns, such as wrapped and bridged tokens."""
    return pair_search.find_comovement_clusters(read_panel(spark, data_dir))


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs per quarter using an approximate search.

    Intended for markets too large for an all-pairs comparison. A small fraction of pairs may be missed.
    """
    return pair_hashing.find_correlated_pairs_by_quarter(read_panel(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the common market factor and each coin's factor loading."""
    return compute_market_factor(read_panel(spark, data_dir))
