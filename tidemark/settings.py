"""Example configuration, used as the default when the built-in jobs are called from Python.

Only ``tidemark.plans`` reads it. The CLI passes today's date and the watchlist instead.
"""

from datetime import date

# The business date of a run.
AS_OF_DATE = date(2024, 3, 13)

# Coins included in the wide panels, in column order. The first is the anchor coin.
CONFIGURED_COINS = (
    "quorvane",
    "brumvik",
    "pellin_dollar",
    "wrapped_brumvik",
    "dulmarrow",
    "fenwhistle",
    "jorvathi",
    "kelbrune",
    "lumbrax",
    "mirvolt",
    "nethquill",
    "obrizant",
    "pravnook",
    "rilgathe",
    "sorvex_finance",
    "thandrel",
    "ulmbrack",
    "vornisk",
    "wexlume",
    "yarthume",
    "zelkavar",
    "azmorrin",
    "credvane_protocol",
)

# Metrics for the weekly overview: a mix of simple, cumulative and cross-coin metrics.
OVERVIEW_METRICS = (
    "quorvane_average_price_usd",
    "brumvik_price_volatility",
    "brumvik_price_moving_average_7d",
    "max_price_all_coins",
    "wrapped_brumvik_last_market_cap_usd",
)

# Metrics for the large-coin report, which covers the full time spine.
LARGE_COIN_METRICS = (
    "max_price_all_coins",
    "brumvik_last_price_usd",
    "max_price_growth_rate",
)
