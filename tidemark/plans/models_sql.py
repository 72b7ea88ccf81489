"""DuckDB SQL equivalents of the jobs in ``models``."""

from tidemark.plans.charts_sql import CHART_TICKS_LOAD
from tidemark.plans.common_sql import (
    ENTRIES,
    TYPED_RAW,
    anchored,
    laggard,
    leader,
    trunc_date,
    pivot_columns,
)
from tidemark.settings import CONFIGURED_COINS

_IS_ANCHOR = f"asset = '{CONFIGURED_COINS[0]}'"

LONG_PANEL_BUILD = """
SELECT date, asset AS token, current_price_usd AS price, market_cap_usd AS market_cap
FROM daily_history JOIN coin_universe USING (asset)
"""

WIDE_PANEL_BUILD = f"""
SELECT date,
       {pivot_columns(CONFIGURED_COINS, {"current_price_usd": "_current_price_usd", "market_cap_usd": "_market_cap_usd"})}
FROM daily_history GROUP BY date HAVING bool_or({_IS_ANCHOR})
"""

WIDE_PANEL_INCREMENTAL = f"""
WITH {TYPED_RAW},
sources AS (
    SELECT 'stored' AS source, * FROM daily_history
    UNION ALL SELECT 'raw', * FROM typed WHERE date > ALL (SELECT date FROM daily_history WHERE {_IS_ANCHOR})
)
SELECT date, {pivot_columns(CONFIGURED_COINS, {"current_price_usd": "_price", "market_cap_usd": "_market_cap"})}
FROM sources GROUP BY source, date HAVING bool_or({_IS_ANCHOR})
"""

ALIGNED_PANEL = f"""
WITH {anchored()}
SELECT asset, date, price, cap AS market_cap, present FROM aligned
"""

TIME_SPINE_BUILD = f"""
SELECT latest + CAST(shift AS INTEGER) AS date_day, date_day AS metric_time,
       {trunc_date("quarter", "date_day")} AS almost_fiscal_quarter
FROM (SELECT max(date) AS latest FROM daily_history), range(-3650, 31) AS days(shift)
WHERE latest IS NOT NULL
"""

YEARLY_STATS_VIEW = """
WITH shifted AS (
    SELECT *, current_price_usd - min(current_price_usd) OVER coin_year AS price_above_low,
           market_cap_usd - min(market_cap_usd) OVER coin_year AS cap_above_low
    FROM daily_history WINDOW coin_year AS (PARTITION BY asset, year(date))
)
SELECT asset, CAST(year(date) AS INTEGER) AS analysis_date, count(*) AS record_count,
       avg(current_price_usd) AS avg_current_price_usd, var_samp(price_above_low) AS current_price_variance,
       avg(market_cap_usd) AS avg_market_cap_usd, var_samp(cap_above_low) AS market_cap_variance
FROM shifted GROUP BY ALL ORDER BY asset, analysis_date
"""

COIN_IDENTITY_SPANS = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date)
              - row_number() OVER (PARTITION BY asset, symbol, name ORDER BY date) AS run
    FROM daily_history WHERE symbol IS NOT NULL OR name IS NOT NULL
)
SELECT asset, min(date) AS valid_from, lead(min(date)) OVER (PARTITION BY asset ORDER BY min(date)) AS valid_to,
       symbol, name, count(*) AS days
FROM runs GROUP BY asset, symbol, name, run
"""

CATALOG_PUBLISH = f"""
WITH years AS (
    SELECT CAST(year(date) AS INTEGER) AS analysis_date, count(DISTINCT asset) AS coins, count(*) AS record_count
    FROM daily_history GROUP BY ALL
),
watched AS (
    SELECT analysis_date, w.asset, ordinal, avg(market_cap_usd) AS cap,
           CASE WHEN min(current_price_usd) < max(current_price_usd) AND avg(current_price_usd) <> 0
                THEN stddev_samp(current_price_usd) / avg(current_price_usd) ELSE 0 END AS volatility
    FROM years CROSS JOIN watchlist w LEFT JOIN daily_history h ON h.asset = w.asset AND year(date) = analysis_date
    GROUP BY analysis_date, w.asset, ordinal
)
SELECT analysis_date, coins, record_count, {leader("cap")} AS largest_coin,
       {leader("volatility")} AS most_volatile_coin, {laggard("volatility")} AS least_volatile_coin,
       coalesce(min(volatility) FILTER (volatility <> 0), 0) AS least_volatility
FROM years LEFT JOIN watched USING (analysis_date) GROUP BY analysis_date, coins, record_count
"""

PRICE_SOURCES_MERGE = f"""
WITH {ENTRIES},
observations AS (
    SELECT asset, date, 1 AS turn, 'history' AS source, current_price_usd AS price, market_cap_usd AS market_cap
    FROM daily_history WHERE current_price_usd > 0
    UNION ALL
    SELECT asset, CAST(ts AS DATE) AS day, 2, 'chart', price, market_cap FROM ({CHART_TICKS_LOAD}) WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY asset, day ORDER BY ts) = 1
    UNION ALL
    SELECT replace(coin_id, '-', '_') AS asset, CAST(make_timestamp(epoch_us(pulled_at)) AS DATE) AS day, 3, 'listing',
           current_price, market_cap
    FROM entries WHERE current_price > 0 AND coin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, day ORDER BY pulled_at, pull_id, entry_no) = 1
)
SELECT asset, date, source, price, market_cap, CAST(count(*) OVER that_day AS INTEGER) AS sources,
       min(price) OVER that_day AS low_price, max(price) OVER that_day AS high_price
FROM observations WINDOW that_day AS (PARTITION BY asset, date) QUALIFY turn = min(turn) OVER that_day
"""
