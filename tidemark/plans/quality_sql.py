"""DuckDB SQL equivalents of the jobs in ``quality``."""

from tidemark.plans.common_sql import (
    CHART_POINTS,
    ENTRIES,
    TICKS,
    TYPED_RAW,
    json_double,
    trunc_date,
    json_text,
    volatility,
)

ENTITY_KEY_AUDIT = """
SELECT concat(id, '_', date) AS entity_key, count(*) AS row_count, count(DISTINCT asset) AS assets,
       min(row_id) AS first_row_id
FROM raw_history GROUP BY entity_key HAVING count(*) > 1
"""

LOAD_HIGH_WATER = """
SELECT asset, high_water, max(date) AS raw_latest,
       count(DISTINCT date) FILTER (high_water IS NULL OR date > high_water) AS pending_days,
       count(DISTINCT date) FILTER (date < high_water AND NOT list_contains(loaded, date)) AS skipped_days
FROM raw_history
FULL JOIN (SELECT asset, max(date) AS high_water, list(date) AS loaded FROM daily_history GROUP BY asset) USING (asset)
GROUP BY ALL
"""

RAW_QUALITY_PROFILE = f"""
WITH classed AS (
    SELECT asset, {trunc_date("month")} AS month_start, {json_double("market_data", "current_price.usd")} AS price,
           CASE WHEN market_data IS NULL THEN 1 WHEN NOT json_valid(market_data) THEN 2
                WHEN {json_text("market_data", "current_price.usd")} IS NULL THEN 3
                WHEN price IS NULL THEN 4 WHEN price <= 0 THEN 5 ELSE 6 END AS class
    FROM raw_history
)
SELECT asset, month_start, count(*) AS row_count,
       count(*) FILTER (class = 1) AS missing, count(*) FILTER (class = 2) AS malformed,
       count(*) FILTER (class = 3) AS no_price, count(*) FILTER (class = 4) AS not_numeric,
       count(*) FILTER (class = 5) AS not_positive, count(*) FILTER (class = 6) AS usable
FROM classed GROUP BY ALL
"""

RAW_TYPED_RECONCILE = f"""
WITH {TYPED_RAW}
SELECT asset, date,
       CASE WHEN h.asset IS NULL THEN 'raw_only' WHEN r.asset IS NULL THEN 'typed_only'
            WHEN (r.current_price_usd IS NULL) <> (h.current_price_usd IS NULL) THEN 'null_mismatch'
            WHEN abs(r.current_price_usd - h.current_price_usd) > 0.01 * abs(h.current_price_usd) THEN 'restated'
       END AS finding,
       r.current_price_usd AS raw_price, h.current_price_usd AS typed_price
FROM typed r FULL JOIN daily_history h USING (asset, date)
WHERE finding IS NOT NULL
"""

CHART_ALIGNMENT_AUDIT = f"""
WITH {CHART_POINTS},
lengths AS (
    SELECT batch_id, asset,
           CAST(max(len(elements)) FILTER (figure = 'price') AS INTEGER) AS price_points,
           CAST(max(len(elements)) FILTER (figure = 'cap') AS INTEGER) AS cap_points,
           CAST(max(len(elements)) FILTER (figure = 'volume') AS INTEGER) AS volume_points
    FROM arrays GROUP BY ALL
),
agreeing AS (
    SELECT batch_id, count(*) AS places
    FROM (SELECT batch_id FROM points GROUP BY batch_id, place, millis HAVING count(millis) = 3) GROUP BY ALL
)
SELECT lengths.*, CAST(coalesce(price_points, 0) - coalesce(places, 0) AS INTEGER) AS misaligned_points,
       coalesce(price_points = cap_points AND cap_points = volume_points AND misaligned_points = 0, false) AS aligned
FROM lengths LEFT JOIN agreeing USING (batch_id)
"""

LISTING_TICK_CHECK = f"""
WITH {TICKS}, {ENTRIES}
SELECT pull_id, entry_no, e.asset, ts AS tick_ts, price AS tick_price,
       100 * (current_price - price) / nullif(price, 0) AS deviation_pct
FROM (SELECT *, replace(coin_id, '-', '_') AS asset FROM entries WHERE coin_id IS NOT NULL) e
ASOF LEFT JOIN (FROM ticks WHERE price IS NOT NULL) t ON e.asset = t.asset AND epoch_us(pulled_at) >= epoch_us(ts)
"""

PRICE_SPIKE_QUARANTINE = f"""
WITH prices AS (SELECT asset, date, current_price_usd AS price FROM daily_history WHERE current_price_usd IS NOT NULL),
screened AS (
    SELECT p.asset, p.date, p.price,
           CASE WHEN p.price <= 0 THEN 'not_positive'
                WHEN count(w.price) >= 3 AND (p.price > 10 * median(w.price) OR p.price < median(w.price) / 10)
                THEN 'spike' ELSE 'kept' END AS outcome
    FROM prices p LEFT JOIN prices w ON w.asset = p.asset AND w.date BETWEEN p.date - 3 AND p.date + 3 AND w.price > 0
    GROUP BY p.asset, p.date, p.price
)
SELECT asset, {trunc_date("month")} AS month_start, count(*) FILTER (outcome = 'kept') AS kept,
       count(*) FILTER (outcome = 'not_positive') AS not_positive, count(*) FILTER (outcome = 'spike') AS spikes,
       {volatility("price")} AS volatility_before,
       {volatility("CASE WHEN outcome = 'kept' THEN price END")} AS volatility_after
FROM screened GROUP BY asset, month_start
"""
