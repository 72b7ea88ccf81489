"""DuckDB reference queries for the ``correlations`` jobs."""

from tidemark.plans.common_sql import (
    LIST_MEMBERS,
    PRICES,
    QUARTER_LABEL,
    RETURNS,
    anchored,
    pearson,
    trunc_date,
)

CORRELATION_TABLE_BUILD = f"""
WITH {anchored("watchlist")},
labelled AS (
    SELECT date, unnest(['overall', 'yearly', 'quarterly']) AS time_period_type,
           unnest([NULL, CAST(year(date) AS VARCHAR), {QUARTER_LABEL}]) AS time_period
    FROM dates
)
SELECT a.asset || '_current_price_usd' AS coin1, b.asset || '_current_price_usd' AS coin2,
       {pearson("a.price", "b.price")} AS correlation, time_period_type, time_period
FROM labelled JOIN aligned a USING (date) JOIN aligned b USING (date) GROUP BY ALL
"""

LIST_CORRELATIONS = f"""
WITH {LIST_MEMBERS}, {PRICES},
dates AS (SELECT list_id, date FROM members JOIN daily_history USING (asset) WHERE ordinal = 1)
SELECT a.list_id, a.asset AS coin1, b.asset AS coin2, count(x.price + y.price) AS shared_days,
       {pearson("x.price", "y.price")} AS correlation
FROM members a JOIN members b ON a.list_id = b.list_id AND a.ordinal < b.ordinal
LEFT JOIN dates d ON d.list_id = a.list_id
LEFT JOIN prices x ON x.asset = a.asset AND x.date = d.date
LEFT JOIN prices y ON y.asset = b.asset AND y.date = d.date
GROUP BY ALL
"""

MARKET_WATCHLIST_CORRELATIONS = f"""
WITH {PRICES},
quarters AS (
    SELECT a.asset, b.asset AS benchmark_coin, {QUARTER_LABEL} AS time_period, count(*) AS shared_days,
           {pearson("a.price", "b.price")} AS correlation, {trunc_date("quarter")} AS opening
    FROM prices a JOIN (FROM prices SEMI JOIN watchlist USING (asset)) b USING (date)
    WHERE a.asset <> b.asset GROUP BY ALL HAVING count(*) >= 2
)
SELECT q.* EXCLUDE (opening), e.correlation AS previous_correlation
FROM quarters q LEFT JOIN quarters e
  ON e.asset = q.asset AND e.benchmark_coin = q.benchmark_coin AND e.opening + INTERVAL 3 MONTH = q.opening
"""

ROLLING_ANCHOR_CORRELATION = f"""
WITH {PRICES},
shared AS (
    SELECT p.asset, date, p.price AS x, a.price AS y
    FROM prices p JOIN prices a USING (date)
    WHERE a.asset = (SELECT arg_min(asset, ordinal) FROM coin_universe) AND p.asset <> a.asset
      AND p.asset IN (SELECT asset FROM coin_universe)
)
SELECT s.asset, s.date, CAST(count(*) AS INTEGER) AS shared_days, {pearson("e.x", "e.y")} AS correlation
FROM shared s JOIN shared e ON e.asset = s.asset AND e.date BETWEEN s.date - 29 AND s.date GROUP BY ALL
"""

DEVELOPER_ACTIVITY_CORRELATION = f"""
SELECT asset, CAST(year(date) AS INTEGER) AS year, signal, count(*) AS shared_days,
       {pearson("current_price_usd", "value")} AS correlation
FROM daily_history UNPIVOT (value FOR signal IN (forks, stars, alexa_rank))
WHERE current_price_usd IS NOT NULL GROUP BY ALL
"""

TOP_CORRELATED_PEERS = f"""
WITH {PRICES},
pairs AS (
    SELECT a.asset, b.asset AS peer, count(*) AS shared_days, {pearson("a.price", "b.price")} AS correlation
    FROM prices a JOIN prices b ON a.date = b.date AND a.asset <> b.asset GROUP BY ALL
)
SELECT asset, CAST(row_number() OVER best_first AS INTEGER) AS place, peer, shared_days, correlation
FROM pairs WHERE shared_days >= 30 AND correlation IS NOT NULL
WINDOW best_first AS (PARTITION BY asset ORDER BY round(correlation, 12) DESC, peer)
QUALIFY place <= 5
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE {RETURNS},
links AS MATERIALIZED (
    SELECT a.asset, b.asset AS other FROM returns a JOIN returns b USING (date)
    GROUP BY ALL HAVING count(*) >= 60 AND {pearson("a.value", "b.value")} >= 0.9
),
reached AS (
    SELECT DISTINCT asset, asset AS other FROM daily_history
    UNION SELECT r.asset, l.other FROM reached r JOIN links l ON l.asset = r.other
)
SELECT asset, min(other) AS cluster, count(*) AS cluster_size FROM reached GROUP BY asset
"""

# Exact baseline for ``correlated_pairs_approx``, which may miss a small fraction of these pairs.
ALL_CORRELATED_PAIRS = f"""
WITH {RETURNS}
SELECT a.asset AS coin1, b.asset AS coin2, {QUARTER_LABEL} AS time_period, count(*) AS shared_days,
       {pearson("a.value", "b.value")} AS correlation
FROM returns a JOIN returns b USING (date) WHERE a.asset < b.asset
GROUP BY ALL HAVING shared_days >= 75 AND correlation >= 0.9
"""
