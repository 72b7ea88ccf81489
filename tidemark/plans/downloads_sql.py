"""DuckDB reference queries for the ``downloads`` jobs."""

from tidemark.plans.common_sql import IS_USABLE, LIST_MEMBERS

COIN_LIST_PARSE = f"""
WITH {LIST_MEMBERS}
SELECT *, asset IN (SELECT asset FROM coin_universe) AS known FROM members
"""

DOWNLOAD_PLAN = f"""
WITH {LIST_MEMBERS},
wanted AS (
    SELECT DISTINCT coin_id, run_date - CAST(back AS INTEGER) AS date, replace(coin_id, '-', '_') AS asset
    FROM mentions, range(366) AS days(back)
)
SELECT *, strftime(date, '%d-%m-%Y') AS request_date
FROM wanted w
WHERE NOT EXISTS (FROM raw_history r WHERE r.asset = w.asset AND r.date = w.date AND r.id = w.coin_id)
"""

DOWNLOAD_RUNS = f"""
WITH {LIST_MEMBERS},
wanted AS (SELECT DISTINCT list_id, coin_id, run_date, run_date - CAST(back AS INTEGER) AS date
           FROM mentions, range(366) AS days(back)),
looked_up AS (
    SELECT *, EXISTS (FROM raw_history r WHERE r.asset = replace(w.coin_id, '-', '_') AND r.date = w.date
                                               AND r.id = w.coin_id) AS held,
           EXISTS (FROM snapshot_responses s WHERE s.coin_id = w.coin_id AND s.date = w.date AND {IS_USABLE}
                                                   AND epoch(fetched_at) < epoch(w.run_date + 1)) AS offered
    FROM wanted w
),
played AS (
    SELECT *, held OR coalesce(bool_or(offered) OVER earlier_runs, false) AS is_skipped FROM looked_up
    WINDOW earlier_runs AS (
        PARTITION BY coin_id, date ORDER BY run_date, list_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT list_id, coin_id, run_date, CAST(count(*) FILTER (is_skipped) AS INTEGER) AS skipped,
       CAST(count(*) FILTER (offered AND NOT is_skipped) AS INTEGER) AS stored,
       CAST(count(*) FILTER (NOT offered AND NOT is_skipped) AS INTEGER) AS missing
FROM played GROUP BY ALL
"""

FETCH_OUTCOMES = f"""
SELECT coin_id, date, count(*) AS attempts, count(*) FILTER (status = 429) AS throttled,
       CASE WHEN bool_or(usable) THEN 'fetched'
            ELSE arg_max(CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'bad_payload'
                              WHEN status = 429 THEN 'throttled' ELSE 'http_error' END, fetch_id) END AS outcome,
       min(fetched_at) FILTER (usable) AS first_fetched_at
FROM (SELECT DISTINCT *, {IS_USABLE} AS usable FROM snapshot_responses)
GROUP BY coin_id, date
"""

HISTORY_GAPS = """
WITH spans AS (
    SELECT asset, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM raw_history GROUP BY asset
),
missing AS (
    SELECT asset, date, date - CAST(row_number() OVER (PARTITION BY asset ORDER BY date) AS INTEGER) AS run
    FROM spans ANTI JOIN raw_history USING (asset, date)
)
SELECT asset, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS missing_days
FROM missing GROUP BY asset, run
"""

# Exact baseline for the counts that ``download_coverage_approx`` estimates.
EXACT_DOWNLOAD_COVERAGE = """
SELECT coalesce(month, year, 'overall') AS period, count(*) AS row_count, count(DISTINCT asset) AS coins,
       count(DISTINCT (asset, date)) AS coin_days
FROM (SELECT asset, date, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month FROM raw_history)
GROUP BY ROLLUP (year, month)
"""
