"""DuckDB SQL equivalents of the jobs in ``market_reports``."""

from tidemark.plans.common_sql import (
    LIST_MEMBERS,
    TYPED_RAW,
    anchored,
    growth_rate,
    laggard,
    leader,
    periods,
    running_means_cte,
    trunc_date,
    volatility,
)

_COIN_AGGREGATES = f"""
           asset, ordinal, avg(price) AS mean, {volatility("price")} AS of_price,
           coalesce({volatility("cap")}, 0) AS of_cap"""

_MONTHS = f"months AS (SELECT {trunc_date('month')} AS metric_time__month, {_COIN_AGGREGATES} FROM aligned GROUP BY ALL)"

_MIN_CAP_VOLATILITY = "coalesce(min(of_cap) FILTER (of_cap <> 0), 0) AS min_market_cap_volatility_all_coins"

_CAP_EXTREMES = f"""
       max(of_cap) AS max_market_cap_volatility_all_coins, {leader("of_cap")} AS coin_with_max_market_cap_volatility,
       {_MIN_CAP_VOLATILITY}, {laggard("of_cap")} AS coin_with_min_market_cap_volatility"""

_PRICE_EXTREMES = f"""
       max(of_price) AS max_price_volatility_all_coins, {leader("of_price")} AS coin_with_max_price_volatility,
       min(of_price) AS min_price_volatility_all_coins, {laggard("of_price")} AS coin_with_min_price_volatility"""

VOLATILITY_REPORT = f"""
WITH {anchored()}, {_MONTHS}
SELECT metric_time__month, {_CAP_EXTREMES}, {_PRICE_EXTREMES}
FROM months GROUP BY ALL ORDER BY metric_time__month DESC LIMIT 10
"""

GROWTH_REPORT = f"""
WITH {anchored()}, {running_means_cte("week")}
SELECT opening AS metric_time__week,
       {leader("rate")} AS coin_with_max_price_growth_rate, max(rate) AS max_price_growth_rate,
       {laggard("rate")} AS coin_with_min_price_growth_rate, min(rate) AS min_price_growth_rate
FROM (SELECT *, {growth_rate("price")} AS rate FROM ends) GROUP BY ALL ORDER BY metric_time__week DESC LIMIT 24
"""

METRIC_QUERY = f"""
WITH {anchored()}, {periods("week")},
coins AS (
    SELECT opening, asset, avg(price) FILTER (date >= opening) AS mean,
           {volatility("CASE WHEN date >= opening THEN price END")} AS of_price,
           avg(price) FILTER (date BETWEEN opening - 6 AND opening) AS moving_mean, avg(cap) AS last_cap
    FROM periods JOIN aligned ON date <= closing GROUP BY ALL
)
SELECT opening AS metric_time__week,
       max(mean) FILTER (asset = 'quorvane') AS quorvane_average_price_usd,
       max(of_price) FILTER (asset = 'brumvik') AS brumvik_price_volatility,
       max(moving_mean) FILTER (asset = 'brumvik') AS brumvik_price_moving_average_7d,
       max(mean) AS max_price_all_coins,
       coalesce(max(last_cap) FILTER (asset = 'wrapped_brumvik'), 0) AS wrapped_brumvik_last_market_cap_usd
FROM coins GROUP BY ALL ORDER BY metric_time__week DESC LIMIT 52
"""

SPINE_METRIC_QUERY = f"""
WITH {anchored()},
spine AS (
    SELECT CAST(unnest(generate_series(max(date) - 3650, max(date) + 30, INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily_history
),
periods AS (
    SELECT {trunc_date("week")} AS week, {trunc_date("month")} AS month, min(date) AS opening, max(date) AS closing
    FROM spine GROUP BY ALL
),
kept AS (FROM aligned SEMI JOIN spine USING (date) WHERE cap >= 100000000),
coins AS (
    SELECT week, month, u.asset, avg(price) FILTER (date >= opening) AS mean,
           coalesce(favg(price) FILTER (date <= opening), 0) AS first_price, coalesce(favg(price), 0) AS last_price
    FROM periods CROSS JOIN coin_universe u LEFT JOIN kept k ON k.asset = u.asset AND date <= closing GROUP BY ALL
)
SELECT week AS metric_time__week, month AS metric_time__month, max(mean) AS max_price_all_coins,
       max(last_price) FILTER (asset = 'brumvik') AS brumvik_last_price_usd,
       max({growth_rate("price")}) AS max_price_growth_rate
FROM coins GROUP BY ALL
"""

MARKET_CAP_GROWTH_LEADERS = f"""
WITH {anchored()}, {running_means_cte("month")}
SELECT opening AS metric_time__month,
       max(rate) AS max_market_cap_growth_rate, {leader("rate")} AS coin_with_max_market_cap_growth_rate,
       min(rate) AS min_market_cap_growth_rate, {laggard("rate")} AS coin_with_min_market_cap_growth_rate
FROM (SELECT *, {growth_rate("cap")} AS rate FROM ends) GROUP BY ALL
"""

METRICS_WITHOUT_KEYS = f"""
WITH {anchored()}
SELECT max(mean) AS max_price_all_coins, min(mean) AS min_price_all_coins, {_CAP_EXTREMES}, {_PRICE_EXTREMES}
FROM (SELECT {_COIN_AGGREGATES} FROM coin_universe LEFT JOIN aligned USING (asset, ordinal) GROUP BY ALL)
"""

EXTREMES_NULL_AS_ZERO = f"""
WITH {anchored()}, {_MONTHS}
SELECT metric_time__month, max(coalesce(mean, 0)) AS max_price_all_coins, min(coalesce(mean, 0)) AS min_price_all_coins,
       max(coalesce(of_price, 0)) AS max_price_volatility_all_coins,
       min(coalesce(of_price, 0)) AS min_price_volatility_all_coins,
       max(of_cap) AS max_market_cap_volatility_all_coins
FROM months GROUP BY ALL
"""

PRICE_EXTREMES = f"""
WITH {anchored()}
SELECT metric_time__week, max(mean) AS max_price_all_coins, min(mean) AS min_price_all_coins,
       count(mean) AS priced_coins
FROM (SELECT {trunc_date("week")} AS metric_time__week, {_COIN_AGGREGATES} FROM aligned GROUP BY ALL) GROUP BY ALL
"""

VOLATILITY_EXPORT = f"""
WITH {anchored()}, {_MONTHS}
SELECT metric_time__month, max(of_price) AS max_price_volatility_all_coins,
       min(of_price) AS min_price_volatility_all_coins, max(of_cap) AS max_market_cap_volatility_all_coins,
       {_MIN_CAP_VOLATILITY}
FROM months GROUP BY ALL
"""

DAILY_LEADERS = """
SELECT date, max(cap) AS max_market_cap, first(asset ORDER BY cap DESC, ordinal) FILTER (cap IS NOT NULL) AS leader,
       coalesce(min(cap) FILTER (cap <> 0), 0) AS min_market_cap,
       first(asset ORDER BY cap, ordinal) FILTER (cap <> 0) AS laggard
FROM (SELECT *, market_cap_usd AS cap FROM daily_history) JOIN coin_universe USING (asset) GROUP BY date
"""

RAW_VOLATILITY_LEADERS = f"""
WITH {TYPED_RAW}, {anchored(history="typed")}, {_MONTHS}
SELECT metric_time__month, {_PRICE_EXTREMES} FROM months GROUP BY ALL
"""

LIST_VOLATILITY_LEADERS = f"""
WITH {LIST_MEMBERS},
dates AS (SELECT list_id, date FROM members JOIN daily_history USING (asset) WHERE ordinal = 1),
months AS (
    SELECT list_id, {trunc_date("month")} AS metric_time__month, asset, ordinal,
           {volatility("current_price_usd")} AS of_price
    FROM members JOIN dates USING (list_id) JOIN daily_history USING (asset, date) GROUP BY ALL
)
SELECT list_id, metric_time__month, {_PRICE_EXTREMES} FROM months GROUP BY ALL
"""
