"""DuckDB SQL equivalents of the ``streams`` output tables after all input has been processed."""

from tidemark.plans.common_sql import (
    ACCEPTED,
    ENTRIES,
    TICKS,
    TYPED_MEASURES,
    trunc_date,
    volatility,
)

STREAM_TYPED_HISTORY = f"""
WITH {ACCEPTED}
SELECT fetch_id, asset, date, id, symbol, name, {TYPED_MEASURES} FROM accepted
"""

# ``stream_snapshot_dedupe`` keeps one arbitrary row per (asset, date) from these candidates.
ACCEPTED_ANSWERS = f"""
SELECT DISTINCT asset, date, fetch_id, current_price_usd AS price_usd FROM ({STREAM_TYPED_HISTORY})
"""

STREAM_HISTORY_UPSERT = f"""
SELECT asset, date, fetch_id, current_price_usd, market_cap_usd
FROM (FROM daily_history UNION ALL BY NAME FROM ({STREAM_TYPED_HISTORY}))
QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY fetch_id DESC NULLS LAST) = 1
"""

STREAM_MONTHLY_VOLATILITY = f"""
SELECT asset, {trunc_date("month")} AS metric_time__month, count(*) AS days, avg(current_price_usd) AS average_price_usd,
       {volatility("current_price_usd")} AS price_volatility,
       coalesce({volatility("market_cap_usd")}, 0) AS market_cap_volatility
FROM daily_history GROUP BY ALL
"""

STREAM_MOVING_AVERAGE = """
SELECT h.asset, h.date, CAST(count(e.current_price_usd) AS INTEGER) AS prices,
       avg(e.current_price_usd) AS price_moving_average_7d
FROM daily_history h JOIN daily_history e ON e.asset = h.asset AND e.date BETWEEN h.date - 6 AND h.date GROUP BY ALL
"""

STREAM_TICK_HOURS = f"""
WITH {TICKS}
SELECT asset, date_trunc('hour', ts) AS hour_start, count(*) AS ticks, avg(price) AS mean_price,
       min(price) AS low_price, max(price) AS high_price
FROM ticks WHERE price IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_LISTING = f"""
WITH {ENTRIES}
SELECT coin_id, pull_id, pulled_at, coin_name, current_price, market_cap, price_change_7d
FROM entries WHERE coin_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY pulled_at DESC, pull_id DESC, entry_no) = 1
"""
