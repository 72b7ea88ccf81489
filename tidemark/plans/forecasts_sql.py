"""DuckDB reference queries for the model-independent output of the ``forecasts`` jobs."""

from tidemark.plans.common_sql import RETURNS, trunc_date, volatility
from tidemark.plans.forecasts import HOLDOUT_START

_MEASURED_MONTHS = f"""
months AS (
    SELECT asset, {trunc_date("month")} AS month_start, {volatility("current_price_usd")} AS actual_volatility
    FROM daily_history WHERE current_price_usd > 0 GROUP BY ALL HAVING count(*) >= 10
)"""

BACKTEST_DAYS = f"""
WITH {RETURNS}
SELECT p.asset, p.date, e.price AS previous_price, p.price AS actual_price
FROM returns JOIN prices p USING (asset, date) JOIN prices e ON e.asset = p.asset AND e.date = p.date - 1
WHERE p.date >= DATE '{HOLDOUT_START}'
  AND p.asset IN (SELECT asset FROM returns WHERE date < DATE '{HOLDOUT_START}' GROUP BY asset HAVING count(*) >= 60)
"""

FORECAST_DAYS = """
SELECT DISTINCT asset, (SELECT max(date) FROM daily_history) + CAST(ahead AS INTEGER) AS date
FROM daily_history, range(1, 31) AS days(ahead) WHERE current_price_usd > 0
"""

PREDICTED_MONTHS = f"""
WITH {_MEASURED_MONTHS}
SELECT m.* FROM months m JOIN months e ON e.asset = m.asset AND e.month_start + INTERVAL 1 MONTH = m.month_start
WHERE m.month_start >= DATE '{HOLDOUT_START}'
"""

MEDIAN_TRAINING_VOLATILITY = f"""
WITH {_MEASURED_MONTHS}
SELECT median(actual_volatility) FROM months WHERE month_start < DATE '{HOLDOUT_START}'
"""

RISK_PROFILES = f"""
WITH {RETURNS}
FROM (SELECT asset, avg(value) AS mean_return, stddev_pop(value) AS return_stddev
      FROM returns GROUP BY asset HAVING count(*) >= 30)
JOIN (SELECT asset, ln(avg(market_cap_usd)) AS log_cap FROM daily_history WHERE market_cap_usd > 0 GROUP BY asset)
USING (asset)
"""
