"""The results of ``loads`` in DuckDB SQL."""

from tidemark.plans.common_sql import (
    ACCEPTED,
    NEW_SNAPSHOTS,
    TYPED_MEASURES,
    TYPED_RAW,
    json_double,
    parse_double,
    json_int,
)
from tidemark.settings import AS_OF_DATE

_IS_ABOVE_HIGH_WATER_MARK = (
    "NOT EXISTS (FROM daily_history h WHERE h.asset = t.asset AND h.date >= t.date)"
)

WAREHOUSE_REFRESH = f"""
WITH {TYPED_RAW}, {NEW_SNAPSHOTS},
candidates AS (FROM typed UNION ALL SELECT asset, date, id, symbol, name, {TYPED_MEASURES} FROM new_snapshots),
refreshed AS (FROM daily_history UNION ALL FROM candidates t WHERE {_IS_ABOVE_HIGH_WATER_MARK})
SELECT date, asset AS token, current_price_usd AS price, market_cap_usd AS market_cap
FROM refreshed SEMI JOIN coin_universe USING (asset)
"""

# The JSON columns agree with the job's in content; numbers may be spelled differently.
SNAPSHOT_INGEST = f"""
WITH {NEW_SNAPSHOTS}
SELECT asset, date, fetch_id, id, symbol, name, market_data, developer_data, public_interest_stats,
       CAST(list_count([market_data, developer_data, public_interest_stats]) AS INTEGER) AS sections
FROM new_snapshots
"""

RAW_HISTORY_UPSERT = f"""
WITH {ACCEPTED},
candidates AS (FROM accepted QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY fetch_id DESC) = 1),
replacing AS (FROM candidates SEMI JOIN raw_history USING (asset, date) WHERE date >= DATE '{AS_OF_DATE}' - 1),
merged AS (
    SELECT 'kept' AS origin, * FROM raw_history ANTI JOIN replacing USING (asset, date)
    UNION ALL SELECT 'replaced', * FROM replacing
    UNION ALL SELECT 'inserted', * FROM candidates ANTI JOIN raw_history USING (asset, date)
)
SELECT origin, row_id AS source_id, asset, date, id, symbol, name,
       {json_double("market_data", "current_price.usd")} AS price_usd
FROM merged
"""

RAW_HISTORY_COMPACT = """
SELECT asset, date, min(row_id) AS kept_row_id, count(*) AS copies,
       count(DISTINCT (id, symbol, name, market_data, developer_data, public_interest_stats)) AS versions
FROM raw_history GROUP BY asset, date HAVING count(*) > 1
"""

TYPED_HISTORY_FULL_LOAD = f"WITH {TYPED_RAW} FROM typed"

TYPED_HISTORY_INCREMENTAL = f"""
WITH {TYPED_RAW}
SELECT *, false AS added FROM daily_history
UNION ALL SELECT *, true FROM typed t WHERE {_IS_ABOVE_HIGH_WATER_MARK}
"""

TYPED_HISTORY_BACKFILL = f"""
WITH {TYPED_RAW}
SELECT t.*, NOT ({_IS_ABOVE_HIGH_WATER_MARK}) AS late FROM typed t ANTI JOIN daily_history USING (asset, date)
"""

CUSTOM_FIELD_EXTRACT = f"""
SELECT row_id, asset, date, id, symbol, name,
       {json_double("market_data", "current_price.eur")} AS current_price_eur,
       {json_double("market_data", "total_volume.usd")} AS total_volume_usd,
       {json_int("developer_data", "subscribers")} AS subscribers,
       {json_int("public_interest_stats", "search_matches")} AS search_matches
FROM raw_history
"""

CURRENCY_QUOTES = f"""
WITH {TYPED_RAW},
documents AS (SELECT asset, date, CASE WHEN json_valid(market_data) THEN market_data END AS body FROM first_raw),
quotes AS (SELECT *, unnest(list_distinct(json_keys(body, '$.current_price'))) AS currency FROM documents)
SELECT asset, date, currency,
       {parse_double("json_extract_string(body, '/current_price/' || currency)")} AS price,
       {parse_double("json_extract_string(body, '/market_cap/' || currency)")} AS market_cap,
       {parse_double("json_extract_string(body, '/total_volume/' || currency)")} AS total_volume
FROM quotes
"""

VOLUME_TURNOVER = f"""
WITH {TYPED_RAW}
SELECT asset, date, coalesce(volume / nullif(market_cap_usd, 0), 0) AS turnover,
       coalesce(market_cap_usd / nullif(current_price_usd, 0), 0) AS implied_supply
FROM (SELECT asset, date, {json_double("market_data", "total_volume.usd")} AS volume, {TYPED_MEASURES} FROM first_raw)
"""

CUSTOM_FIELD_LOAD = f"""
WITH {TYPED_RAW},
first_run AS (FROM first_raw SEMI JOIN daily_history USING (asset, date)),
loaded AS (
    SELECT *, false AS added FROM first_run
    UNION ALL
    SELECT *, true FROM first_raw r WHERE NOT EXISTS (FROM first_run f WHERE f.asset = r.asset AND f.date >= r.date)
)
SELECT asset, date, id, symbol, name, {json_double("market_data", "current_price.eur")} AS current_price_eur,
       {json_double("market_data", "total_volume.usd")} AS total_volume_usd,
       {json_int("developer_data", "subscribers")} AS subscribers, added
FROM loaded
"""
