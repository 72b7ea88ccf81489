"""DuckDB reference queries for the ``coin_reports`` jobs."""

from tidemark.plans.common_sql import (
    anchored,
    growth_rate,
    periods,
    running_means_cte,
    trunc_date,
    volatility,
)
from tidemark.settings import AS_OF_DATE

_GROWTH_COLUMNS = f"""
       first_price AS first_price_usd, last_price AS last_price_usd, {growth_rate("price")} AS price_growth_rate,
       first_cap AS first_market_cap_usd, last_cap AS last_market_cap_usd, {growth_rate("cap")} AS market_cap_growth_rate"""

COIN_MOMENTS = f"""
WITH {anchored()},
shifted AS (
    SELECT *, price - min(price) OVER coin_month AS price_above_low, cap - min(cap) OVER coin_month AS cap_above_low
    FROM aligned WINDOW coin_month AS (PARTITION BY asset, {trunc_date("month")})
)
SELECT asset, {trunc_date("month")} AS metric_time__month,
       avg(price) AS average_price_usd, avg(price * price) AS average_price_usd_sq,
       avg(cap) AS average_market_cap_usd, avg(cap * cap) AS average_market_cap_usd_sq,
       var_pop(price_above_low) AS price_variance, var_pop(cap_above_low) AS market_cap_variance
FROM shifted GROUP BY ALL
"""

COIN_VOLATILITY = f"""
WITH {anchored()}
SELECT asset, {trunc_date("week")} AS metric_time__week, {volatility("price")} AS price_volatility,
       coalesce({volatility("cap")}, 0) AS market_cap_volatility
FROM aligned GROUP BY ALL
"""

COIN_GROWTH = f"""
WITH {anchored()}, {running_means_cte("month")}
SELECT asset, opening AS metric_time__month, {_GROWTH_COLUMNS} FROM ends
"""

COIN_GROWTH_OBSERVED = f"""
WITH {anchored()}, {periods("week")},
ends AS (
    SELECT u.asset, opening,
           coalesce(arg_min(price, date), 0) AS first_price, coalesce(arg_max(price, date), 0) AS last_price,
           coalesce(arg_min(cap, date), 0) AS first_cap, coalesce(arg_max(cap, date), 0) AS last_cap
    FROM coin_universe u CROSS JOIN periods
    LEFT JOIN aligned a ON a.asset = u.asset AND date BETWEEN opening AND closing
    GROUP BY ALL
)
SELECT asset, opening AS metric_time__week, {_GROWTH_COLUMNS} FROM ends
"""

EXPANDING_AVERAGES = f"""
WITH {anchored()}, {running_means_cte("day")}
SELECT asset, opening AS metric_time, last_price AS cumulative_price_usd, last_cap AS cumulative_market_cap_usd
FROM ends
"""

MOVING_AVERAGE_DAILY = f"""
WITH {anchored()}
SELECT asset, date + CAST(ahead AS INTEGER) AS metric_time, avg(price) AS price_moving_average_7d,
       CAST(count(*) AS INTEGER) AS prices
FROM aligned, range(7) AS days(ahead) WHERE price IS NOT NULL GROUP BY ALL
"""

MOVING_AVERAGE_MONTHLY = f"""
WITH {anchored()}, {periods("month")}
SELECT asset, opening AS metric_time__month,
       avg(price) FILTER (date BETWEEN opening - 6 AND opening) AS price_moving_average_7d,
       avg(price) FILTER (date BETWEEN closing - 6 AND closing) AS month_end_average_7d
FROM aligned CROSS JOIN periods GROUP BY ALL
"""

SPINE_FILLED_PRICES = f"""
WITH {anchored()},
spine AS (SELECT DATE '{AS_OF_DATE}' + CAST(shift AS INTEGER) AS date FROM range(-3650, 31) AS days(shift))
SELECT asset, {trunc_date("month")} AS metric_time__month, coalesce(avg(price), 0) AS average_price_usd,
       count(price) = 0 AS filled
FROM coin_universe CROSS JOIN spine LEFT JOIN aligned USING (asset, date) GROUP BY ALL
"""

METRICS_ALL_GRAINS = f"""
WITH {anchored()}
SELECT asset, grain, CAST(date_trunc(grain, date) AS DATE) AS metric_time, count(*) AS days,
       avg(price) AS average_price_usd, avg(cap) AS average_market_cap_usd, {volatility("price")} AS price_volatility
FROM aligned, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grains(grain) WHERE present GROUP BY ALL
"""

METRICS_BY_SYMBOL_NAME = f"""
WITH {anchored()},
quarters AS (
    SELECT asset, symbol, name, {trunc_date("quarter")} AS metric_time__quarter, avg(price) AS average_price_usd,
           avg(cap) AS average_market_cap_usd
    FROM aligned WHERE present GROUP BY ALL
)
SELECT q.*, coalesce(avg(price), 0) AS last_price_usd
FROM quarters q JOIN aligned a
  ON a.asset = q.asset AND a.symbol IS NOT DISTINCT FROM q.symbol AND a.name IS NOT DISTINCT FROM q.name
 AND date < metric_time__quarter + INTERVAL 3 MONTH
GROUP BY ALL
"""

METRICS_FILTERED = f"""
WITH {anchored()},
kept AS (FROM aligned WHERE cap >= 1000000 AND date <= DATE '2024-01-15'),
months AS (
    SELECT asset, {trunc_date("month")} AS metric_time__month, avg(price) AS average_price_usd
    FROM kept WHERE date >= DATE '2023-07-15' GROUP BY ALL
)
SELECT months.*,
       coalesce(avg(price) FILTER (date <= greatest(metric_time__month, DATE '2023-07-15')), 0) AS first_price_usd,
       coalesce(avg(price) FILTER (date <= last_day(metric_time__month)), 0) AS last_price_usd
FROM months JOIN kept USING (asset) GROUP BY ALL
"""
