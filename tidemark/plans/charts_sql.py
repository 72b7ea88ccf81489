"""DuckDB reference queries for the ``charts`` jobs."""

from tidemark.plans.common_sql import TICKS

CHART_TICKS_LOAD = f"""
WITH {TICKS}
SELECT t.asset, ts, price, c.value AS market_cap, v.value AS total_volume
FROM ticks t
LEFT JOIN (FROM points WHERE figure = 'cap') c USING (batch_id, place)
LEFT JOIN (FROM points WHERE figure = 'volume') v USING (batch_id, place)
"""

TICK_DAILY_BARS = f"""
WITH {TICKS}
SELECT asset, CAST(ts AS DATE) AS date, count(*) AS ticks, first(price ORDER BY ts) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY ts) AS close_price,
       avg(price) AS mean_price
FROM ticks WHERE price IS NOT NULL GROUP BY ALL
"""

TICK_MOVING_AVERAGE = f"""
WITH {TICKS}
SELECT asset, ts, price, count(price) OVER week AS prices, avg(price) OVER week AS price_moving_average_7d
FROM ticks
WINDOW week AS (PARTITION BY asset ORDER BY epoch(ts) RANGE BETWEEN 604799 PRECEDING AND CURRENT ROW)
"""
