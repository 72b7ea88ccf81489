"""DuckDB reference queries for the ``listings`` jobs."""

from tidemark.plans.common_sql import CHANGES, ENTRIES, LIST_MEMBERS

TOP_COINS_LISTING = f"""
WITH {ENTRIES},
coins AS (
    FROM entries WHERE coin_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, coin_id ORDER BY entry_no) = 1
)
SELECT pull_id,
       CAST(row_number() OVER (PARTITION BY pull_id ORDER BY market_cap DESC NULLS LAST, entry_no) AS INTEGER) AS place,
       pulled_at, coin_id, coin_name, current_price, market_cap, price_change_7d
FROM coins QUALIFY place <= 5
"""

LISTING_CHANGE_LEADER = f"""
SELECT coin_name, count(*) AS listings, avg(price_change_7d) AS coin_price_change_7d,
       coalesce(avg(price_change_7d) = max(avg(price_change_7d)) OVER (), false) AS is_leader
FROM ({TOP_COINS_LISTING}) GROUP BY coin_name
"""

LISTING_EXTREMES = f"""
WITH {ENTRIES}
SELECT pull_id, max(change) AS greatest_change,
       first(coin_id ORDER BY change DESC, entry_no) FILTER (change IS NOT NULL) AS greatest_coin,
       coalesce(min(change) FILTER (change <> 0), 0) AS nonzero_least_change,
       first(coin_id ORDER BY change, entry_no) FILTER (change <> 0) AS least_coin
FROM listing_pulls LEFT JOIN (SELECT *, price_change_7d AS change FROM entries) USING (pull_id) GROUP BY pull_id
"""

TOP_COINS_AS_OF = f"""
WITH {CHANGES},
latest AS (FROM changes WHERE date <= DATE '2024-02-29' QUALIFY date = max(date) OVER (PARTITION BY asset)),
scoped AS (
    SELECT 'all' AS scope, * FROM latest UNION ALL SELECT 'watchlist', * FROM latest SEMI JOIN watchlist USING (asset)
)
SELECT scope,
       CAST(row_number() OVER (PARTITION BY scope ORDER BY market_cap_usd DESC NULLS LAST, asset) AS INTEGER) AS place,
       asset, id AS coin_id, name AS coin_name, current_price_usd AS current_price, market_cap_usd AS market_cap,
       change AS price_change_7d
FROM scoped QUALIFY place <= 5
"""

RECOMMENDATION_BACKTEST = f"""
WITH {LIST_MEMBERS},
prices AS (SELECT asset, date, current_price_usd AS price, market_cap_usd AS cap FROM daily_history WHERE price > 0),
mondays AS (
    SELECT p.asset, p.date AS week_start, p.cap, 100 * (p.price - e.price) / e.price AS change,
           arg_max(l.price, l.date) / p.price AS factor
    FROM prices p JOIN prices e ON e.asset = p.asset AND e.date = p.date - 7
    JOIN prices l ON l.asset = p.asset AND l.date BETWEEN p.date AND p.date + 7
    WHERE isodow(p.date) = 1 GROUP BY p.asset, p.date, p.cap, p.price, e.price
),
baskets AS (
    FROM members JOIN coin_lists USING (list_id) JOIN mondays USING (asset) WHERE week_start + 7 <= run_date
    QUALIFY row_number() OVER (PARTITION BY list_id, week_start ORDER BY cap DESC NULLS LAST, ordinal) <= 5
),
weeks AS (
    SELECT list_id, week_start, first(asset ORDER BY change DESC, ordinal) AS pick, max(change) AS price_change_7d,
           first(factor ORDER BY change DESC, ordinal) AS pick_factor, avg(factor) AS basket_factor
    FROM baskets GROUP BY list_id, week_start
)
SELECT *, product(pick_factor) OVER so_far AS pick_wealth, product(basket_factor) OVER so_far AS basket_wealth
FROM weeks WINDOW so_far AS (PARTITION BY list_id ORDER BY week_start)
"""
