"""DuckDB SQL equivalents of the jobs in ``trends``."""

from tidemark.plans.common_sql import (
    CHANGES,
    PRICES,
    trunc_date,
    round_to_twelve_digits,
)

PRICE_CHANGE_7D = f"""
WITH {CHANGES}
SELECT asset, date, current_price_usd AS current_price, change AS price_change_7d FROM changes
"""

AVERAGE_CHANGE_7D = f"""
WITH {CHANGES},
months AS (
    SELECT asset, {trunc_date("month")} AS month_start, count(*) AS changes, avg(change) AS average_change_7d
    FROM changes WHERE change IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER best_first = 1 AS is_leader
FROM months WINDOW best_first AS (PARTITION BY month_start ORDER BY {round_to_twelve_digits("average_change_7d")} DESC, asset)
"""

MARKET_CAP_RANKS = """
WITH ranks AS (
    SELECT date, asset, CAST(rank() OVER (PARTITION BY date ORDER BY market_cap_usd DESC) AS INTEGER) AS cap_rank,
           market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY date) AS market_share
    FROM daily_history WHERE market_cap_usd > 0
)
SELECT r.*, e.cap_rank - r.cap_rank AS rank_change_7d
FROM ranks r LEFT JOIN ranks e ON e.asset = r.asset AND e.date = r.date - 7
"""

MOVING_AVERAGE_CROSSINGS = f"""
WITH {PRICES},
means AS (
    SELECT p.*, avg(e.price) AS mean
    FROM prices p JOIN prices e ON e.asset = p.asset AND e.date BETWEEN p.date - 6 AND p.date GROUP BY ALL
)
SELECT asset, date, CASE WHEN price > mean THEN 'above' ELSE 'below' END AS side, price, mean AS price_moving_average_7d
FROM means WHERE abs(price - mean) > 1e-10 * abs(mean)
QUALIFY side <> lag(side) OVER (PARTITION BY asset ORDER BY date)
"""

MAX_DRAWDOWN = f"""
WITH {PRICES},
peaks AS (SELECT *, max(price) OVER (PARTITION BY asset ORDER BY date) AS peak FROM prices WHERE price > 0)
SELECT asset, (peak - price) / peak AS max_drawdown, min(date) OVER (PARTITION BY asset, peak) AS peak_date,
       date AS trough_date
FROM peaks QUALIFY row_number() OVER (PARTITION BY asset ORDER BY max_drawdown DESC, date) = 1
"""

PRICE_TREND_FIT = f"""
WITH {PRICES},
points AS (
    SELECT asset, {trunc_date("quarter")} AS quarter_start, date - quarter_start AS t, ln(price) AS y
    FROM prices WHERE price > 0
)
SELECT asset, quarter_start, count(*) AS days, CASE WHEN min(y) < max(y) THEN regr_slope(y, t) ELSE 0 END AS slope,
       regr_intercept(y, t) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, t) END AS r_squared
FROM points GROUP BY ALL HAVING count(*) >= 3
"""
