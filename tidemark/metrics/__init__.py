"""The metrics layer: 15 per-coin and 18 market-wide metrics, at any time grain from day to year."""

from tidemark.metrics.definitions import COIN_METRICS, MARKET_METRICS, Basis
from tidemark.metrics.market import Market, TimeRange
from tidemark.metrics.per_coin import Fill, coin_metrics
from tidemark.metrics.query import query_metrics

__all__ = [
    "COIN_METRICS",
    "MARKET_METRICS",
    "Basis",
    "Fill",
    "Market",
    "TimeRange",
    "coin_metrics",
    "query_metrics",
]
